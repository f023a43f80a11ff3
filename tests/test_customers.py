"""Customer records and return chances, on the tables and on customers made up for the test."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from possum.plans import analytics, customers, reports
from possum.sources import tables
from tests.builders import DAY, line, order, write_tables
from tests.conftest import DATA_DIR
from tests.plain import current


@pytest.fixture(params=["odd", "sf001"])
def location(request):
    return request.getfixturevalue(request.param)


def _details(r):
    name = None if None in (r.customer_first_name, r.customer_last_name) else f"{r.customer_first_name} {r.customer_last_name}"
    return (name and name.strip(" "), r.customer_email and r.customer_email.strip(" ").lower(),
            r.customer_phone_number and "".join(c for c in r.customer_phone_number if c in "0123456789"))


def test_one_record_per_person(spark, location):
    person = {r.customer_id: r.person_id for r in analytics.customer_identity_resolution(spark, location).collect()}
    newest = defaultdict(lambda: [None] * 3)
    for r in tables.orders(spark, location).where("customer_id is not null").drop("order_details").collect():
        own = newest[person[r.customer_id]]
        for k, value in enumerate(_details(r)):
            if value:
                own[k] = min(own[k] or (math.inf,), (-r.order_date.timestamp(), -r.synced_at.timestamp(), value))
    bought = defaultdict(lambda: [0, 0.0])
    for r in reports.customer_summary(spark, location).collect():
        b = bought[person[r.customerRefId]]
        b[0], b[1] = b[0] + r.orders, b[1] + (r.spend or 0.0)
    rows = customers.customer_master(spark, location).collect()
    assert sorted(r.person_id for r in rows) == sorted(set(person.values()))
    assert sum(r.customer_ids for r in rows) == len(person)
    for r in rows:
        assert (r.customer_name, r.email, r.phone) == tuple(v and v[2] for v in newest[r.person_id])
        assert r.orders == bought[r.person_id][0] and math.isclose(r.spend, bought[r.person_id][1], abs_tol=1e-6)
        assert (r.first_order is None) == (r.last_order is None) == (r.orders == 0)


def test_newest_details_of_a_person_with_two_ids(spark, tmp_path):
    day = dt.timedelta(days=1)
    phone = {"customer_phone_number": "+62 1"}
    orders = [order("1", customer_id="b", customer_email=" Old@x ", total_order_amount=5.0, **phone),
              order("2", customer_id="a", customer_email="new@x", order_date=DAY + day, total_order_amount=None, **phone),
              order("3", customer_id="a", customer_email=" ", order_date=DAY + 2 * day, status="cancelled",
                    customer_first_name=" Ann", customer_last_name="Lee ", customer_phone_number="none"),
              order("4", customer_id="c", status="cancelled")]
    rows = customers.customer_master(spark, write_tables(spark, str(tmp_path), orders, [line("x", "1")])).collect()
    found = {r.person_id: tuple(r)[1:7] for r in rows}
    assert found == {"a": (2, "Ann Lee", "new@x", "621", 2, 5.0), "c": (1, None, None, None, 0, 0.0)}
    assert {r.person_id: r.last_order and r.last_order - r.first_order for r in rows} == {"a": day, "c": None}


def test_return_chances_beat_any_single_value(spark):
    where, start = os.path.join(DATA_DIR, "sf0.1"), dt.datetime(2026, 3, 1)
    chances = {r.customer_id: r.return_chance for r in customers.customer_return_model(spark, where).collect()}
    rows = tables.orders(spark, where).select("order_id", "synced_at", "order_date", "status", "customer_id").collect()
    assert chances.keys() == {r.customer_id for r in rows if r.customer_id is not None and max(r.order_date, r.synced_at) < start}
    back = {r.customer_id for r in current(rows).values()
            if r.status != "cancelled" and start <= r.order_date < start + dt.timedelta(days=30)}
    share = sum(c in back for c in chances) / len(chances)
    assert all(0 <= p <= 1 for p in chances.values())
    assert sum((p - (c in back)) ** 2 for c, p in chances.items()) / len(chances) < 0.9 * share * (1 - share)


def test_return_chances_use_known_rows_only(spark, odd, tmp_path):
    """Orders placed or synced from the date on change nothing, nor do repeated rows."""
    rows = [r.asDict() for r in tables.orders(spark, odd).collect()]
    start = dt.datetime(2026, 3, 1)
    known = [r for r in rows if max(r["order_date"], r["synced_at"]) < start]
    where = write_tables(spark, str(tmp_path), known + known[:50], [line("x", "1")])
    a, b = ({r.customer_id: r.return_chance for r in customers.customer_return_model(spark, w).collect()} for w in (odd, where))
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], abs_tol=1e-6) for k in a)


def test_everyone_gets_the_same_chance_without_a_difference_to_learn_from(spark, tmp_path):
    early = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    orders = [order(str(n), customer_id=f"c{n}", order_date=early, synced_at=early) for n in range(3)] + [order("late", customer_id="z")]
    found = customers.customer_return_model(spark, write_tables(spark, str(tmp_path), orders, [line("x", "1")])).collect()
    assert {r.customer_id: r.return_chance for r in found} == {f"c{n}": 0.2 for n in range(3)}
    assert customers.customer_return_model(spark, str(tmp_path), as_of="2025-01-01").collect() == []
