"""Reports behind the sales figures against plain versions in Python, on the tables and on orders made up for the test."""

import datetime as dt
import math
from collections import defaultdict
from statistics import mean, median

import pytest

from possum.plans import insights
from possum.sources import tables
from tests.builders import DAY, adjustments, line, order, write_tables
from tests.plain import array, completed, current, near, number


@pytest.fixture(params=["odd", "sf001"])
def location(request):
    return request.getfixturevalue(request.param)


def _orders(spark, location):
    return current(tables.orders(spark, location).drop("order_details").collect())


def _lines(spark, location):
    return {r.order_detail_id: r for r in tables.lines(spark, location).collect()}


def _month(r):
    return r.order_date.strftime("%Y-%m")


def _keyed(df, keys):
    rows = df.collect()
    found = {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}
    assert len(found) == len(rows)
    return found


def _rounded(found, expected, places=0.011):
    """Equal but for the last of two places, which floating-point error may turn."""
    assert found.keys() == expected.keys()
    for k, row in found.items():
        assert all(a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=places))
                   for a, b in zip(row, expected[k], strict=True)), (k, row, expected[k])


# --- revenue per product -------------------------------------------------------------------

def test_product_revenue(spark, location):
    lines, of_order = _lines(spark, location), defaultdict(list)
    for r in lines.values():
        of_order[r.order_id].append(r)
    orders, revenue, received = defaultdict(set), defaultdict(float), 0.0
    for o in _orders(spark, location).values():
        if not completed(o):
            continue
        own, amount = of_order[o.order_id], o.total_amount or 0.0
        received += amount
        weights = [max(r.total_order_amount or 0.0, 0.0) for r in own]
        if not sum(weights):
            weights = [1.0] * len(own)
        shares = [(None, amount)] if not own else []
        for r, w in zip(own, weights):
            parent = lines.get(r.parent_order_detail_id)
            shares.append((parent.sku if parent and parent.order_id == r.order_id else r.sku, amount * w / sum(weights)))
        for sku, share in shares:
            key = (o.outlet_id, _month(o), sku)
            orders[key].add(o.order_id)
            revenue[key] += share
    found = _keyed(insights.product_revenue(spark, location), 3)
    _rounded(found, {k: (len(orders[k]), revenue[k]) for k in orders})
    assert math.isclose(sum(r[1] for r in found.values()), received, abs_tol=0.01 * len(found) + 0.01)


def test_revenue_of_modifiers_free_orders_and_orders_without_lines(spark, tmp_path):
    orders = [order("drink", total_amount=90.0), order("free", total_amount=10.0), order("bare", total_amount=5.0),
              order("gone", total_amount=7.0, payment_status="refunded"), order("unpaid", total_amount=None)]
    lines = [line("d1", "drink", sku="LATTE", total_order_amount=20.0), line("d3", "drink", sku="CAKE", total_order_amount=15.0),
             line("d2", "drink", sku="MILK", parent_order_detail_id="d1", total_order_amount=10.0),
             line("d4", "drink", sku="REBATE", total_order_amount=-5.0),
             line("f1", "free", sku="CAKE"), line("f2", "free", sku="MILK", parent_order_detail_id="d1", total_order_amount=None),
             line("g1", "gone"), line("u1", "unpaid", sku="CAKE", total_order_amount=1.0)]
    found = _keyed(insights.product_revenue(spark, write_tables(spark, str(tmp_path), orders, lines + lines[:1])), 3)
    assert {k[2]: v for k, v in found.items()} == {
        "LATTE": (1, 60.0), "CAKE": (3, 35.0), "REBATE": (1, 0.0), "MILK": (1, 5.0), None: (1, 5.0)}


# --- promotions ----------------------------------------------------------------------------

def _adjustments(o):
    found = []
    for e in (array(o.discounts) or []) + (array(o.promotions) or []):
        e = e if isinstance(e, dict) else {}
        name = e.get("discount_name") if e.get("discount_name") is not None else e.get("promotion_name")
        amounts = [a for a in (number(e.get("discount_amount")), number(e.get("promotion_amount"))) if a is not None]
        found.append((name, amounts[0] if amounts else 0.0))
    return found


def test_promotion_effect(spark, location):
    plain, used = defaultdict(list), defaultdict(list)
    for o in _orders(spark, location).values():
        if o.status == "cancelled" or o.total_order_amount is None:
            continue
        channel = None if None in (o.channel_detail, o.order_type) else (o.channel_detail + o.order_type).lower()
        market = channel is not None and any(m in channel for m in ("grabfood", "shopeefood", "gofood"))
        group, own = (o.outlet_id, market, _month(o)), _adjustments(o)
        if not own:
            plain[group].append(o.total_order_amount)
        for name in {n for n, _ in own}:
            used[name].append((group, o.total_order_amount, sum(a for n, a in own if n == name)))
    usual, expected = {g: mean(v) for g, v in plain.items()}, {}
    for name, rows in used.items():
        known = [(a, usual[g], c) for g, a, c in rows if g in usual]
        money = (mean(a for a, _, _ in known), mean(u for _, u, _ in known), sum(a - u for a, u, _ in known),
                 sum(c for _, _, c in known)) if known else (None,) * 4
        expected[name,] = (len(rows), len(known), *money)
    _rounded(_keyed(insights.promotion_effect(spark, location), 1), expected)


def test_promotions_with_and_without_comparable_orders(spark, tmp_path):
    twice = adjustments("discount", ("Member", 2), ("Member", "3"), ("Staff", 1))
    orders = [order("p1", total_order_amount=10.0), order("p2", total_order_amount=20.0, discounts="[{"),
              order("a", total_order_amount=18.0, discounts=twice), order("b", total_order_amount=None, discounts=twice),
              order("c", total_order_amount=50.0, outlet_id=None, discounts=adjustments("discount", ("Staff", 4), ("Alone", 4)))]
    found = _keyed(insights.promotion_effect(spark, write_tables(spark, str(tmp_path), orders, [line("x", "a")])), 1)
    assert found == {("Member",): (1, 1, 18.0, 15.0, 3.0, 5.0), ("Staff",): (2, 1, 18.0, 15.0, 3.0, 1.0),
                     ("Alone",): (1, 0, None, None, None, None)}


# --- changes between months ----------------------------------------------------------------

def _promotions(r):
    return sum(number(e.get(f"{kind}_amount")) or 0.0 for kind in ("discount", "promotion")
               for e in array(getattr(r, f"{kind}s")) or [] if isinstance(e, dict))


def test_sales_change_drivers(spark, location):
    orders, sales = _orders(spark, location), defaultdict(lambda: [0.0, 0.0])
    for r in _lines(spark, location).values():
        o = orders.get(r.order_id)
        if o and completed(o) and r.product_modifier_id is None:
            s = sales[o.outlet_id, o.order_date.year * 12 + o.order_date.month - 1, r.sku]
            s[0] += r.quantity or 0.0
            s[1] += (r.total_order_amount or 0.0) - _promotions(r)
    months = {m for _, m, _ in sales}
    by_month = defaultdict(dict)
    for (outlet, month, sku), s in sales.items():
        by_month[outlet, month][sku] = s
    expected = {}
    for outlet in {o for o, _, _ in sales}:
        for m in range(min(months) + 1, max(months) + 1):
            now, old = by_month.get((outlet, m), {}), by_month.get((outlet, m - 1), {})
            if now or old:
                both = now.keys() & old.keys()
                units = sum((now[s][0] - old[s][0]) * old[s][1] / old[s][0] for s in both if old[s][0])
                expected[outlet, f"{m // 12}-{m % 12 + 1:02d}"] = (
                    sum(x for _, x in old.values()), sum(x for _, x in now.values()),
                    sum(now[s][1] for s in now.keys() - both), -sum(old[s][1] for s in old.keys() - both), units,
                    sum(now[s][1] - old[s][1] for s in both) - units)
    found = _keyed(insights.sales_change_drivers(spark, location), 2)
    _rounded(found, expected)
    assert all(math.isclose(sum(r[2:]), r[1] - r[0], abs_tol=0.04) for r in found.values())


def test_each_driver_and_a_month_without_sales(spark, tmp_path):
    day = {m: dt.datetime(2025 + m // 13, (m - 1) % 12 + 1, 5, tzinfo=dt.timezone.utc) for m in (11, 12, 13, 14)}
    orders = [order(str(m), order_date=d) for m, d in day.items() if m != 13] + [order("o", outlet_id="otl-2", order_date=day[13])]
    lines = [line("a", "11", sku="A", quantity=2.0, total_order_amount=20.0), line("b", "11", sku="B", total_order_amount=5.0),
             line("c", "12", sku="A", quantity=3.0, total_order_amount=36.0, discounts=adjustments("discount", ("x", 3))),
             line("d", "12", sku="C", total_order_amount=7.0), line("e", "14", sku="C", total_order_amount=1.0),
             line("f", "o", sku=None, quantity=None, total_order_amount=4.0)]
    found = _keyed(insights.sales_change_drivers(spark, write_tables(spark, str(tmp_path), orders, lines)), 2)
    assert found == {("otl-1", "2025-12"): (25.0, 40.0, 7.0, -5.0, 10.0, 3.0), ("otl-1", "2026-01"): (40.0, 0.0, 0.0, -40.0, 0.0, 0.0),
                     ("otl-1", "2026-02"): (0.0, 1.0, 1.0, 0.0, 0.0, 0.0), ("otl-2", "2026-01"): (0.0, 4.0, 4.0, 0.0, 0.0, 0.0),
                     ("otl-2", "2026-02"): (4.0, 0.0, 0.0, -4.0, 0.0, 0.0)}


# --- unusual days --------------------------------------------------------------------------

def test_unusual_sales_days(spark, location):
    rows = insights.daily_outlet_sales(spark, location).where("storeId is not null").collect()
    sales = {(r.storeId, r.localDate): r.total or 0.0 for r in rows}
    last, expected = max(d for _, d in sales), {}
    for outlet in {s for s, _ in sales}:
        first = min(d for s, d in sales if s == outlet)
        for n in range((last - first).days + 1):
            day = first + dt.timedelta(days=n)
            past = [sales.get((outlet, day - dt.timedelta(weeks=w)), 0.0) for w in range(1, 9) if 7 * w <= n]
            if len(past) >= 4:
                usual, now = median(past), sales.get((outlet, day), 0.0)
                distance = median(abs(x - usual) for x in past)
                expected[outlet, day] = (now, usual, distance, abs(now - usual) > 6 * distance)
    found = _keyed(insights.unusual_sales_days(spark, location), 2)
    near({k: v[:3] for k, v in found.items()}, {k: v[:3] for k, v in expected.items()})
    clear = [k for k, (now, usual, distance, _) in expected.items() if abs(abs(now - usual) - 6 * distance) > 1e-3]
    assert all(found[k][3] == expected[k][3] for k in clear)


def test_a_day_without_orders_is_unusual(spark, tmp_path):
    week = dt.timedelta(weeks=1)
    orders = [order(f"w{n}", order_date=DAY + n * week, total_order_amount=100.0 + n) for n in range(5)]
    orders.append(order("other", outlet_id="otl-2", order_date=DAY + 5 * week, total_order_amount=1.0))
    found = _keyed(insights.unusual_sales_days(spark, write_tables(spark, str(tmp_path), orders, [line("x", "w0")])), 2)
    judged = {(d - DAY.date()).days: v for (s, d), v in found.items() if d.weekday() == DAY.weekday()}
    assert judged == {28: (104.0, 101.5, 1.0, False), 35: (0.0, 102.0, 1.0, True)}
    assert not any(v[3] for (_, d), v in found.items() if d.weekday() != DAY.weekday())
