"""Analytics jobs checked against brute-force computations over the same tables."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from possum.plans import analytics
from tests.frames import duck

BASKETS_SQL = """
SELECT order_id, list(DISTINCT left(sku, 7)) AS items
FROM (SELECT DISTINCT ON (order_detail_id) * FROM pos_order_lines)
WHERE product_modifier_id IS NULL AND sku IS NOT NULL GROUP BY order_id
"""


@pytest.fixture(scope="module")
def baskets(sf001):
    return [frozenset(b) for b in duck(sf001).sql(BASKETS_SQL).df()["items"]]


def test_frequent_itemsets_are_complete_and_exact(spark, sf001, baskets):
    n = len(baskets)
    min_count = math.ceil(0.005 * n - 1e-9)
    expected = {}
    level = {frozenset([i]) for b in baskets for i in b}
    while level:
        counts = {s: sum(1 for b in baskets if s <= b) for s in level}
        frequent = {s: c for s, c in counts.items() if c >= min_count}
        expected.update(frequent)
        keys = list(frequent)
        level = {a | b for a, b in itertools.combinations(keys, 2) if len(a | b) == len(a) + 1}
    got = {frozenset(r["items"]): r["baskets"] for r in analytics.frequent_itemsets(spark, sf001).collect()}
    assert got == expected


def test_pair_affinity_matches_pair_counts(spark, sf001, baskets):
    n = len(baskets)
    single = Counter(i for b in baskets for i in b)
    pairs = Counter(p for b in baskets for p in itertools.permutations(sorted(b), 2))
    expected = {p: c for p, c in pairs.items() if c >= 20}
    rows = analytics.product_pair_affinity(spark, sf001).collect()
    got = {(r.item_a, r.item_b): r for r in rows}
    assert set(got) == set(expected)
    for (a, b), c in expected.items():
        r = got[(a, b)]
        assert r.together == c
        assert r.support == pytest.approx(c / n)
        assert r.confidence == pytest.approx(c / single[a])
        assert r.lift == pytest.approx((c / single[a]) / (single[b] / n))


def test_pair_affinity_of_few_and_of_wide_baskets(spark, monkeypatch):
    def rows(n, width):
        items = [f"sku{i:04d}" for i in range(width)]
        return lambda *_: spark.createDataFrame([(str(i), items) for i in range(n)], "order_id string, items array<string>")

    monkeypatch.setattr(analytics, "baskets", rows(2, 3))
    assert analytics.product_pair_affinity(spark, "").collect() == []
    monkeypatch.setattr(analytics, "baskets", rows(25, 40))
    found = analytics.product_pair_affinity(spark, "").collect()
    assert len(found) == 40 * 39
    assert {(r.together, r.support, r.confidence, r.lift) for r in found} == {(25, 1.0, 1.0, 1.0)}


def test_identity_resolution_matches_union_find(spark, sf001):
    rows = duck(sf001).sql("""
        SELECT customer_id, nullif(lower(trim(customer_email)), '') AS e,
               nullif(regexp_replace(customer_phone_number, '[^0-9]', '', 'g'), '') AS p
        FROM pos_orders WHERE customer_id IS NOT NULL""").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid, e, p in rows:
        find(cid)
        for key in (("e", e), ("p", p)):
            if key[1] is not None:
                a, b = find(cid), find(key)
                if a != b:
                    parent[b] = a
    groups = defaultdict(list)
    for cid in {r[0] for r in rows}:
        groups[find(cid)].append(cid)
    expected = {}
    for members in groups.values():
        for m in members:
            expected[m] = (min(members), len(members))
    got = {r.customer_id: (r.person_id, r.group_size)
           for r in analytics.customer_identity_resolution(spark, sf001).collect()}
    assert got == expected


def test_connected_labels_follow_a_long_chain(spark):
    # Made-up graph: a chain of 300 nodes with shuffled ids, each linked to the next by a shared
    # attribute, plus a separate triangle and a node with no attribute at all.
    import random
    ids = list(range(300))
    random.Random(5).shuffle(ids)
    edges = [(ids[i], f"a{i}") for i in range(299)] + [(ids[i + 1], f"a{i}") for i in range(299)]
    edges += [(1000, "t"), (1001, "t"), (1002, "t")]
    nodes = ids + [1000, 1001, 1002, 2000]
    got = {r.node: r.label for r in analytics.connected_labels(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "node long, attr string")).collect()}
    expected = {**{n: 0 for n in ids}, 1000: 1000, 1001: 1000, 1002: 1000, 2000: 2000}
    assert got == expected


def test_distinct_customer_estimates_are_within_bounds(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in duck(sf001).sql("""
        SELECT outlet_id, CAST(order_date AT TIME ZONE 'UTC' AS DATE), count(DISTINCT customer_id)
        FROM (SELECT * FROM pos_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1)
        WHERE customer_id IS NOT NULL AND outlet_id IS NOT NULL GROUP BY ALL""").fetchall()}
    got = analytics.approx_daily_distinct_customers(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.storeId, r.localDate)]
        if e < 100:
            assert r.approx_customers == e
        else:
            assert abs(r.approx_customers - e) <= 0.05 * e


def test_order_value_quantiles_have_ranks_near_target(spark, sf001):
    from possum.plans.facts import order_fact
    f = order_fact(spark, sf001).where("paymentStatus = 'COMPLETED' AND total IS NOT NULL AND storeId IS NOT NULL")
    totals = defaultdict(list)
    for r in f.select("storeId", "total").collect():
        totals[r.storeId].append(r.total)
    for r in analytics.approx_order_value_quantiles(spark, sf001).collect():
        values = sorted(totals[r.storeId])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
        assert r.p50 <= r.p90 <= r.p99


def test_top_skus_cover_every_heavy_sku(spark, sf001):
    counts = dict(duck(sf001).sql("SELECT sku, count(*) FROM pos_order_lines WHERE sku IS NOT NULL GROUP BY sku")
                  .fetchall())
    n = sum(counts.values())
    got = {r.sku: r.approx_lines for r in analytics.approx_top_skus(spark, sf001).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.009 * n for s in got)
    assert all(abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def test_forecast_beats_repeating_last_week(spark, sf001):
    import datetime as dt
    units = analytics.daily_units(spark, sf001).collect()
    actual = defaultdict(float)
    for r in units:
        actual[(r.outlet_id, r.sku, r.day)] += r.units
    start = dt.date(2026, 3, 18)
    fc = analytics.demand_forecast_outlet_sku(spark, sf001).collect()
    pairs = {(r.outlet_id, r.sku) for r in units if r.day < start and r.units != 0}
    assert len(fc) == 14 * len(pairs)
    assert all(r.forecast_units >= 0 for r in fc)
    err_model = err_naive = total = 0.0
    for r in fc:
        a = actual.get((r.outlet_id, r.sku, r.day), 0.0)
        back = r.day - dt.timedelta(days=7)
        while back >= start:
            back -= dt.timedelta(days=7)
        naive = actual.get((r.outlet_id, r.sku, back), 0.0)
        err_model += abs(r.forecast_units - a)
        err_naive += abs(naive - a)
        total += a
    assert err_model / total <= err_naive / total
    assert sum(r.forecast_units for r in fc) >= total / 2


def test_risk_scores_are_calibrated_to_the_training_rate(spark, sf001):
    feats = analytics.order_features(spark, sf001)
    from possum.plans.extracts import since_instant
    train = feats.where(feats.order_date < since_instant("2026-03-01"))
    rate = train.agg({"label": "avg"}).first()[0]
    scored = analytics.cancellation_risk_model(spark, sf001).collect()
    n_recent = feats.where(feats.order_date >= since_instant("2026-03-01")).count()
    assert len(scored) == n_recent == len({r.order_id for r in scored})
    assert all(0.0 <= r.risk <= 1.0 for r in scored)
    assert abs(sum(r.risk for r in scored) / len(scored) - rate) <= 0.02


def test_segments_sit_at_their_nearest_centroid(spark, sf001):
    from possum.plans.reports import customer_summary
    feats = {}
    for r in customer_summary(spark, sf001).collect():
        feats[r.customerRefId] = [math.log1p(r.orders), math.log1p(max(r.spend or 0.0, 0.0)), float(r.recency_days)]
    cols = list(zip(*feats.values()))
    means = [sum(c) / len(c) for c in cols]
    sds = [math.sqrt(sum((x - m) ** 2 for x in c) / len(c)) or 1.0 for c, m in zip(cols, means)]
    z = {k: [(v[i] - means[i]) / sds[i] for i in range(3)] for k, v in feats.items()}
    seg = {r.customerRefId: r.segment for r in analytics.customer_segments(spark, sf001).collect()}
    assert set(seg) == set(z) and set(seg.values()) == {0, 1, 2, 3, 4}
    centroids = {}
    for s in range(5):
        members = [z[k] for k, v in seg.items() if v == s]
        centroids[s] = [sum(m[i] for m in members) / len(members) for i in range(3)]
    for k, v in z.items():
        d = {s: sum((v[i] - c[i]) ** 2 for i in range(3)) for s, c in centroids.items()}
        assert d[seg[k]] <= min(d.values()) + 1e-9


def test_recommendations_rank_bought_skus_above_chance(spark, sf001):
    recs = analytics.product_recommendations(spark, sf001).collect()
    bought = defaultdict(set)
    for cid, sku in duck(sf001).sql("""
        SELECT DISTINCT o.customer_id, l.sku FROM pos_order_lines l JOIN pos_orders o USING (order_id)
        WHERE o.customer_id IS NOT NULL AND l.product_modifier_id IS NULL AND l.sku IS NOT NULL""").fetchall():
        bought[cid].add(sku)
    per_user = defaultdict(list)
    for r in recs:
        per_user[r.customerRefId].append(r.sku)
    assert all(len(v) == 10 and len(set(v)) == 10 for v in per_user.values())
    all_skus = {s for v in bought.values() for s in v}
    hits = sum(len(set(v) & bought[u]) for u, v in per_user.items())
    chance = sum(10 * len(bought[u]) / len(all_skus) for u in per_user)
    assert hits > 2 * chance
