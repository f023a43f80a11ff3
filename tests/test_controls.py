"""Controls over the export against plain versions in Python, on the tables and on orders made up for the test."""

import datetime as dt
import json
import math
from collections import defaultdict

import pytest

from possum.plans import controls, facts
from possum.sources import tables
from tests.builders import DAY, adjustments, line, order, write_tables
from tests.plain import array, completed, current, near, number


@pytest.fixture(params=["odd", "sf001"])
def location(request):
    return request.getfixturevalue(request.param)


def _restatements(rows):
    """Every order's standing at the end of every day, compared with the day before."""
    versions = defaultdict(dict)
    for r in rows:
        versions[r.order_id][r.synced_at] = r
    changes, figures = defaultdict(lambda: [0, 0.0]), {}
    for own in versions.values():
        before = None
        for day in sorted({t.date() for t in own}):
            r = own[max(t for t in own if t.date() <= day)]
            now = (r.order_date.date(), r.total_amount or 0.0) if completed(r) else None
            if now != before:
                for standing, sign in ((before, -1), (now, 1)):
                    if standing:
                        c = changes[standing[0], day]
                        c[0], c[1] = c[0] + sign, c[1] + sign * standing[1]
            before = now
    for date, day in changes:
        known = [c for (d, k), c in changes.items() if d == date and k <= day]
        figures[date, day] = (*changes[date, day], sum(c[0] for c in known), sum(c[1] for c in known))
    return figures


def test_restated_sales(spark, location):
    rows = tables.orders(spark, location).select("order_id", "synced_at", "order_date", "status", "payment_status",
                                                 "total_amount").collect()
    found = {(r.local_date, r.known_on): tuple(r)[2:] for r in controls.sales_restatement_history(spark, location).collect()}
    near(found, _restatements(rows))
    now = defaultdict(float)
    for r in current(rows).values():
        if completed(r):
            now[r.order_date.date()] += r.total_amount or 0.0
    for date in {d for d, _ in found}:
        assert math.isclose(sum(v[1] for (d, _), v in found.items() if d == date), now[date], abs_tol=1e-3)


def test_restatements_of_moved_cancelled_and_unchanged_orders(spark, tmp_path):
    day = dt.timedelta(days=1)
    rows = [order("A", total_amount=5.0), order("A", total_amount=7.0, synced_at=DAY + day, order_date=DAY - day),
            order("A", total_amount=7.0, synced_at=DAY + 2 * day, order_date=DAY - day),
            order("A", total_amount=7.0, synced_at=DAY + 3 * day, order_date=DAY - day, payment_status="refunded"),
            order("B", total_amount=None), order("B", total_amount=None)]
    where = write_tables(spark, str(tmp_path), rows, [line("x", "A")])
    found = {((r.local_date - DAY.date()).days, (r.known_on - DAY.date()).days): tuple(r)[2:]
             for r in controls.sales_restatement_history(spark, where).collect()}
    assert found == {(0, 0): (2, 5.0, 2, 5.0), (0, 1): (-1, -5.0, 1, 0.0), (-1, 1): (1, 7.0, 1, 7.0), (-1, 3): (-1, -7.0, 0, 0.0)}


def test_payments(spark, location, tmp_path):
    rows = tables.orders(spark, location).drop("order_details").collect()
    expected, orders, unbalanced = defaultdict(lambda: [0, 0, 0, 0.0, 0.0]), defaultdict(set), {}
    for r in current(rows).values():
        if not completed(r):
            continue
        payments = [(p.get("payment_type_name"), number(p.get("amount"))) if isinstance(p, dict) else (None, None)
                    for p in array(r.transactions) or []]
        paid, due = sum(a or 0.0 for _, a in payments), r.total_amount or 0.0
        off = abs(paid - due) > 0.001
        if off:
            unbalanced[r.order_id] = (due, paid, len(payments))
        for name, amount in payments:
            key = (r.order_date.date(), r.outlet_id, name)
            orders[key].add(r.order_id)
            e = expected[key]
            e[0], e[1], e[2] = e[0] + 1, len(orders[key]), e[2] + (amount is None)
            e[3], e[4] = e[3] + (amount or 0.0), e[4] + (amount or 0.0) * off
    found = controls.payment_settlement(spark, location, str(tmp_path / "unbalanced")).collect()
    near({tuple(r)[:3]: tuple(r)[3:] for r in found}, {k: tuple(v) for k, v in expected.items()})
    for table in (spark.read.parquet(str(tmp_path / "unbalanced")), controls.unbalanced_orders(spark, location)):
        near({r.order_id: (r.due, r.paid, r.payments) for r in table.collect()}, unbalanced)
    assert any(n == 0 for _, _, n in unbalanced.values())


def _line_differences(headers, lines):
    embedded, stored, known = {}, {}, set()
    for r in headers.values():
        elements = array(r.order_details)
        if elements is None:
            continue
        known.add(r.order_id)
        for e in elements:
            if isinstance(e, dict) and e.get("order_detail_id") is not None:
                embedded.setdefault((r.order_id, e["order_detail_id"]), (e.get("sku"), number(e.get("base_price"))))
    for r in lines:
        if r.order_id in known:
            sku = r.sku if r.modifier_product_sku is None else r.modifier_product_sku
            stored[r.order_id, r.order_detail_id] = (sku, r.base_price)
    out = {}
    for k in embedded.keys() | stored.keys():
        (a, x), (b, y) = embedded.get(k, (None, None)), stored.get(k, (None, None))
        same = a == b and (x is None and y is None or None not in (x, y) and abs(x - y) <= 0.001)
        if k not in stored or k not in embedded or not same:
            kind = "only_embedded" if k not in stored else "only_line" if k not in embedded else "differs"
            out[k] = (kind, a, b, x, y)
    return out


def test_embedded_lines(spark, location):
    headers = current(tables.orders(spark, location).select("order_id", "synced_at", "order_details").collect())
    expected = _line_differences(headers, tables.lines(spark, location).collect())
    found = controls.embedded_line_reconciliation(spark, location).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def test_every_kind_of_line_difference(spark, tmp_path):
    details = [{"order_detail_id": "same", "sku": "S", "base_price": "2.5"}, {"order_detail_id": "same", "sku": "later"},
               {"order_detail_id": "sku", "sku": None, "base_price": 1}, {"order_detail_id": "price", "sku": "S", "base_price": "x"},
               {"order_detail_id": "gone", "sku": "S", "base_price": 1}, {"sku": "nameless"}, 3]
    where = write_tables(spark, str(tmp_path), [order("A", order_details=json.dumps(details)), order("B", order_details="[{"),
                                                order("C")],
                         [line("same", "A", sku="x", modifier_product_sku="S", base_price=2.5005),
                          line("sku", "A", sku="S", base_price=1.0), line("price", "A", sku="S", base_price=0.0),
                          line("b", "B"), line("c", "C", sku="S", base_price=None), line("gone", "C", sku="S", base_price=1.0)])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in controls.embedded_line_reconciliation(spark, where).collect()}
    assert found == {("A", "sku"): ("differs", None, "S", 1.0, 1.0), ("A", "price"): ("differs", "S", "S", None, 0.0),
                     ("A", "gone"): ("only_embedded", "S", None, 1.0, None), ("C", "c"): ("only_line", None, "S", None, None),
                     ("C", "gone"): ("only_line", None, "S", None, 1.0)}


def test_each_cause_of_an_anomaly(spark, tmp_path):
    """One order per cause; its other amounts agree."""
    gap = adjustments("discount", ("Member", 3))
    orders = [order("fine", total_order_amount=10.0), order("conflict", total_order_amount=10.0, payment_status="refunded"),
              order("taxed", total_order_amount=10.0, total_tax_amount=1.0),
              order("null", total_order_amount=10.0, total_additional_final_amount=None),
              order("dropped", total_order_amount=15.0), order("orphan", total_order_amount=15.0),
              order("charge", total_order_amount=10.0, total_additional_final_amount=2.0),
              order("bundle", total_order_amount=10.0), order("master", total_order_amount=10.0),
              order("lines", total_order_amount=12.0), order("discount", total_order_amount=10.0),
              order("bare", total_order_amount=10.0)]
    ls = [line(f"{o['order_id']}-1", o["order_id"], total_order_amount=10.0, tax_amount=1.0) for o in orders[:-1]]
    by_id = {x["order_id"]: x for x in ls}
    by_id["bundle"]["sku"], by_id["master"]["sku"], by_id["discount"]["discounts"] = "BND0001", "COF0001", gap
    ls += [line("m1", "dropped", product_modifier_id="m", parent_order_detail_id="dropped-1", sku="other", total_order_amount=5.0),
           line("m2", "orphan", product_modifier_id="m", parent_order_detail_id="nowhere", total_order_amount=5.0)]
    master = [{"sic": s, "sic_category_1": c, "country": "ID"} for s, c in (("COF0001", "a"), ("COF0001", "b"), ("FOD0001", "c"))]
    where = write_tables(spark, str(tmp_path), orders, ls, master)
    rows = {r.RefId: r.asDict() for r in controls.anomaly_causes(spark, where).collect()}
    found = {k: (r["missing_side"], {c for c, v in r.items() if v is True}) for k, r in rows.items()}
    assert found == {
        "conflict": ("items", {"status_conflict"}), "taxed": (None, {"taxed"}), "null": (None, {"null_amount"}),
        "dropped": (None, {"dropped_modifiers"}), "orphan": (None, {"dropped_modifiers"}), "charge": (None, {"lost_header_amount"}),
        "bundle": (None, {"lost_bundle"}), "master": (None, {"repeated_master"}), "lines": (None, {"line_gap"}),
        "discount": (None, {"discount_gap"}), "bare": ("items", {"line_gap"})}


def test_causes_are_found_without_reading_the_lines_again(spark, location):
    read = controls.anomaly_causes(spark, location).inputFiles()
    assert read and not [f for f in read if "pos_orders" in f or "pos_order_lines" in f]


def test_every_anomaly_has_a_row(spark, location):
    anomalies = facts.reconcile_facts(spark, location).where("Is_Anomaly").select("RefId", "LocalDate").collect()
    found = controls.anomaly_causes(spark, location).collect()
    assert sorted(tuple(r)[:2] for r in found) == sorted(map(tuple, anomalies))
    assert all(v is not None for r in found for v in tuple(r)[3:])
