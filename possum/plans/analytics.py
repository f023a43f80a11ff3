"""Analytics jobs: baskets, identities, sketches, forecasting, risk, segments and recommendations.

All of them run on Spark: market baskets use MLlib's parallel FP-growth,
identity resolution is an iterative label propagation of DataFrame
aggregations and joins, sketches are Spark's HLL and quantile aggregates,
and the models are Spark ML estimators. Only scalars (counts, a handful of
centroids) ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from possum.functions import calendar
from possum.operators import headers as H
from possum.operators.joins import join_null_safe
from possum.plans import lines as line_jobs
from possum.plans import reports
from possum.plans.facts import order_fact
from possum.plans.orders import current_orders
from possum.rules import DEFAULT, Rules
from possum.session import run_location, shared_dir
from possum.sources import publish, tables


# --- market baskets ---------------------------------------------------------------------

def baskets(spark: SparkSession, location: str, prefix_length: int = 7) -> DataFrame:
    """One row per order: the set of SKU prefixes of its product and bundle lines."""
    items = (line_jobs.distinct_lines(spark, location)
             .where(F.col("product_modifier_id").isNull() & F.col("sku").isNotNull())
             .select("order_id", F.left(F.col("sku"), F.lit(prefix_length)).alias("item")))
    return items.groupBy("order_id").agg(F.array_sort(F.collect_set("item")).alias("items"))


def frequent_itemsets(spark: SparkSession, location: str, min_support: float = 0.005) -> DataFrame:
    """All SKU-prefix sets bought together in at least ``min_support`` of the orders, of any size."""
    b = publish.stage(baskets(spark, location), "baskets")
    n = b.count()
    if n == 0:
        return spark.createDataFrame([], "items array<string>, size int, baskets bigint, support double")
    min_count = max(1, math.ceil(min_support * n - 1e-9))
    sets = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0).fit(b).freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("bigint").alias("baskets"), (F.col("freq") / F.lit(n)).alias("support"))


def product_pair_affinity(spark: SparkSession, location: str, min_orders: int = 20) -> DataFrame:
    """Support, confidence and lift of ordered SKU-prefix pairs bought together in ``min_orders`` orders.

    Items in fewer than ``min_orders`` baskets cannot be part of such a pair and go before pairs are formed.
    Pairs are counted where they arise and only their counts are shuffled.
    """
    b = publish.stage(baskets(spark, location), "baskets")
    n = b.count()
    rows = b.select("order_id", F.explode("items").alias("item"))
    singles = rows.groupBy("item").agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") >= min_orders)
    often = rows.join(singles, "item").groupBy("order_id").agg(F.collect_list("item").alias("items"))
    together = often.select(F.explode("items").alias("item_a"), "items").select(
        "item_a", F.explode("items").alias("item_b")).where(F.col("item_a") != F.col("item_b")).groupBy(
        "item_a", "item_b").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_orders)
    a = singles.select(F.col("item").alias("item_a"), F.col("cnt").alias("count_a"))
    c = singles.select(F.col("item").alias("item_b"), F.col("cnt").alias("count_b"))
    return together.join(a, "item_a").join(c, "item_b").select(
        "item_a", "item_b", "together", (F.col("together") / F.lit(n)).alias("support"),
        (F.col("together") / F.col("count_a")).alias("confidence"),
        ((F.col("together") / F.col("count_a")) / (F.col("count_b") / F.lit(n))).alias("lift"))


# --- identities ---------------------------------------------------------------------------

def contact_email() -> Column:
    """The customer's e-mail address in lower case without outer spaces; NULL when empty."""
    return F.nullif(F.lower(F.trim(F.col("customer_email"))), F.lit(""))


def contact_phone() -> Column:
    """The digits of the customer's phone number; NULL when it has none."""
    return F.nullif(F.regexp_replace(F.col("customer_phone_number"), r"[^0-9]", ""), F.lit(""))


def _contact_edges(spark: SparkSession, location: str) -> DataFrame:
    o = tables.orders(spark, location).where(F.col("customer_id").isNotNull())
    keyed = o.select("customer_id", F.concat(F.lit("e:"), contact_email()).alias("e"),
                     F.concat(F.lit("p:"), contact_phone()).alias("p"))
    edges = keyed.select("customer_id", F.explode(F.array("e", "p")).alias("contact")).where(
        F.col("contact").isNotNull())
    return edges.distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected group in a node-attribute graph.

    ``nodes`` has ``node``; ``edges`` has ``node`` and ``attr``. Each round
    takes, per attribute, the smallest label of its nodes and then, per node,
    the smallest label of its attributes - two aggregations with partial
    aggregation, so an attribute shared by many nodes is combined map-side.
    A node's label is always a node of its own group, so a smaller label
    offered to a node is also offered to the node its label names (hooking),
    and each round ends by taking the label's own label (pointer jumping).
    Together they merge whole labelled trees per round, so the rounds grow
    with the logarithm of the longest chain, not its length. Labels only
    decrease, so the loop ends, and it runs until no label changes. Offers are
    combined with ``min`` aggregations, so a label shared by a third of all
    nodes is combined map-side.

    Edges and each round's labels are written as Parquet tables in a folder of
    this run and read back. That keeps lineage one round deep, and the size
    Spark plans with is the written files' size: a checkpoint would carry the
    previous round's join estimate forward and multiply it every round.
    """
    spark = edges.sparkSession
    folder = run_location(spark, "connected-labels")

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    edges = written(edges.select("node", "attr"), "edges")
    labels = written(nodes.select("node", F.col("node").alias("label")), "labels-0")
    round_number = 0
    while True:
        round_number += 1
        by_attr = edges.join(labels, "node").groupBy("attr").agg(F.min("label").alias("attr_label"))
        offered = edges.join(by_attr, "attr").groupBy("node").agg(F.min("attr_label").alias("offered"))
        better = labels.join(offered, "node").where(F.col("offered") < F.col("label"))
        offers = (better.select("node", F.col("offered").alias("offer"))
                  .unionByName(better.select(F.col("label").alias("node"), F.col("offered").alias("offer")))
                  .groupBy("node").agg(F.min("offer").alias("offer")))
        stepped = (labels.join(offers, "node", "left")
                   .select("node", F.least("label", F.coalesce("offer", "label")).alias("label")))
        a, b = stepped.alias("a"), stepped.alias("b")
        new = written(a.join(b, F.col("a.label") == F.col("b.node"), "left")
                      .select(F.col("a.node").alias("node"),
                              F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")),
                      f"labels-{round_number}")
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")) \
            .limit(1).count()
        labels = new
        if changed == 0:
            return labels


def customer_identity_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Customer ids linked through a shared phone number or e-mail, transitively, into persons."""
    shared_dir(spark)
    edges = _contact_edges(spark, location).select(F.col("customer_id").alias("node"), F.col("contact").alias("attr"))
    nodes = (tables.orders(spark, location).where(F.col("customer_id").isNotNull())
             .select(F.col("customer_id").alias("node")).distinct())
    labels = connected_labels(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("customer_id"), F.col("label").alias("person_id"),
                                              "group_size")


def shared_contacts(spark: SparkSession, location: str) -> DataFrame:
    """The e-mail addresses and phone numbers that link customer ids, with the person they lead to.

    One row per value that at least two ids carry. Case and outer spaces of e-mails and all but the digits of phone
    numbers are left out, as in ``customer_identity_resolution``, whose groups this list accounts for.
    """
    values = _contact_edges(spark, location).groupBy("contact").agg(
        F.count(F.lit(1)).alias("customers"), F.min("customer_id").alias("customer_id")).where("customers > 1")
    persons = customer_identity_resolution(spark, location).select("customer_id", "person_id")
    return values.join(persons, "customer_id").select(
        F.when(F.col("contact").startswith("e:"), "email").otherwise("phone").alias("kind"),
        F.expr("substr(contact, 3)").alias("value"), "customers", "person_id")


# --- sketches ---------------------------------------------------------------------------------

# A sketch of fewer than 100 customers never shows this many.
FEW_CUSTOMERS = 128


def approx_daily_distinct_customers(spark: SparkSession, location: str, lg_config_k: int = 14,
                                    rules: Rules = DEFAULT) -> DataFrame:
    """Distinct known customers per outlet and local date: sketched where there are many, counted where there are few.

    Every group gets a mergeable HLL sketch, with a relative standard error of about 1.04 / sqrt(2^lg_config_k). Even in a
    small group two customers can fall on one entry of it, so groups that the sketch puts below ``FEW_CUSTOMERS`` are
    counted exactly; each of them sends at most that many customers from a task.
    """
    f = publish.stage(order_fact(spark, location, rules).where(
        F.col("customerRefId").isNotNull() & F.col("storeId").isNotNull()).select("storeId", "localDate", "customerRefId"),
        "known-customers")
    sketched = publish.stage(f.groupBy("storeId", "localDate").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customerRefId", lg_config_k)).cast("double").alias("approx_customers")),
        "sketched-customers")
    few = F.col("approx_customers") < FEW_CUSTOMERS
    counted = f.join(sketched.where(few), ["storeId", "localDate"], "left_semi").groupBy("storeId", "localDate").agg(
        F.count_distinct("customerRefId").cast("double").alias("approx_customers"))
    return sketched.where(~few).unionByName(counted)


def approx_order_value_quantiles(spark: SparkSession, location: str, accuracy: int = 10_000,
                                 rules: Rules = DEFAULT) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order totals per outlet.

    Each value is one of the group's totals whose rank is within n / accuracy of the target.
    """
    f = order_fact(spark, location, rules).where(
        (F.col("paymentStatus") == "COMPLETED") & F.col("total").isNotNull() & F.col("storeId").isNotNull())
    g = f.groupBy("storeId").agg(F.count(F.lit(1)).alias("orders"),
                                 F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("storeId", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_top_skus(spark: SparkSession, location: str, share: float = 0.01) -> DataFrame:
    """SKUs on at least ``share`` of all order lines, with their line counts.

    Counts are exact: SKUs are bounded by the catalog, so a map-side combined
    count per SKU is as cheap as a sketch and has no error. The line total is
    a scalar subquery.
    """
    lines = tables.lines(spark, location).where(F.col("sku").isNotNull())
    counts = lines.groupBy("sku").agg(F.count(F.lit(1)).cast("double").alias("approx_lines"))
    total = lines.agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("approx_lines") >= F.lit(share) * total.scalar())


# --- forecasting ---------------------------------------------------------------------------------

def daily_units(spark: SparkSession, location: str) -> DataFrame:
    """Units per (outlet, SKU, UTC date) over product and bundle lines of orders not cancelled."""
    cur = current_orders(spark, location).where(H.payment_status_item_variant() != "CANCELLED").select(
        "order_id", "outlet_id", calendar.utc_date(F.col("order_date")).alias("day"))
    lines = line_jobs.distinct_lines(spark, location).where(F.col("product_modifier_id").isNull())
    return lines.join(cur, "order_id").groupBy("outlet_id", "sku", "day").agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("units"))


def weekday_means(units: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Mean units per (outlet, SKU, weekday) over all days from ``first`` to before ``end``.

    Days without a sale count as 0. They are not written out as rows: the sum is divided by the number of such weekdays.
    """
    weekdays = Counter((first + dt.timedelta(days=i)).isoweekday() % 7 + 1 for i in range((end - first).days))
    days = F.create_map(*[F.lit(x) for pair in sorted(weekdays.items()) for x in pair])
    rows = units.where((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(end)))
    return rows.groupBy("outlet_id", "sku", F.dayofweek("day").alias("dow")).agg(F.sum("units").alias("sum")).select(
        "outlet_id", "sku", "dow", F.greatest(F.col("sum") / days[F.col("dow")], F.lit(0.0)).alias("mean"))


def damping_factor(units: DataFrame, first: dt.date, start: dt.date, margin: float = 0.9) -> float:
    """The largest factor on weekday means that clearly beat repeating last week in the 14 days before ``start``.

    Most pairs sell on few days. There the absolute error alone would favour a forecast of 0 everywhere, which is
    of no use, so the factor is as near to 1 as an error of at most ``margin`` times that of repeating a week allows.
    One row of sums reaches the driver.
    """
    factors = [x / 20 for x in range(20, 9, -1)]
    cut = start - dt.timedelta(days=14)
    if first >= cut:
        return factors[-1]
    keys = ["outlet_id", "sku", "dow"]
    week = weekday_means(units, cut - dt.timedelta(days=7), cut).withColumnRenamed("mean", "week")
    model = join_null_safe(weekday_means(units, first, cut), week, keys, "left").fillna(0.0, ["week"])
    sold = units.where((F.col("day") >= F.lit(cut)) & (F.col("day") < F.lit(start))).withColumn("dow", F.dayofweek("day"))
    both = join_null_safe(sold, model, keys, "left").fillna(0.0, ["mean", "week"])
    guesses = [F.col("week"), *[F.col("mean") * x for x in factors]]
    # Each weekday comes twice in 14 days. A day without a sale adds the forecast itself to the error.
    idle = model.agg(*[F.sum(g * 2).alias(f"e{i}") for i, g in enumerate(guesses)]).first()
    hits = both.agg(*[F.sum(F.abs(g - F.col("units")) - g).alias(f"e{i}") for i, g in enumerate(guesses)]).first()
    errors = [(a or 0.0) + (b or 0.0) for a, b in zip(idle, hits)]
    return next((x for x, e in zip(factors, errors[1:]) if e <= margin * errors[0]), factors[-1])


def demand_forecast_outlet_sku(spark: SparkSession, location: str, train_end: str = "2026-03-18",
                               horizon_days: int = 14) -> DataFrame:
    """Daily units per outlet and SKU for ``horizon_days`` from ``train_end``.

    The forecast for a day is the damped mean of the same weekday over all days before ``train_end``.
    Every (outlet, SKU) with a sale in training gets a row per forecast day.
    """
    start = dt.date.fromisoformat(train_end)
    train = publish.stage(daily_units(spark, location).where(F.col("day") < F.lit(start)), "daily-units")
    first = train.agg(F.min("day")).first()[0] or start - dt.timedelta(days=7)
    factor = damping_factor(train, first, start)
    pairs = train.where(F.col("units") != 0).select("outlet_id", "sku").distinct()
    days = pairs.select("outlet_id", "sku", F.explode(F.sequence(
        F.lit(start), F.lit(start + dt.timedelta(days=horizon_days - 1)))).alias("day"))
    out = join_null_safe(days.withColumn("dow", F.dayofweek("day")), weekday_means(train, first, start),
                         ["outlet_id", "sku", "dow"], "left")
    return out.select("outlet_id", "sku", "day", (F.coalesce("mean", F.lit(0.0)) * factor).alias("forecast_units"))


# --- risk ---------------------------------------------------------------------------------------------

def order_features(spark: SparkSession, location: str) -> DataFrame:
    """Per current order: features known when the order is placed, and its cancellation label."""
    cur = current_orders(spark, location)
    per_order = line_jobs.distinct_lines(spark, location).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("line_count"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("units"),
        F.count(F.when(F.col("product_modifier_id").isNotNull(), 1)).cast("double").alias("modifier_count"))
    o = H.with_parsed_json(cur, "order_details").join(per_order, "order_id", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    return o.select(
        "order_id", "order_date",
        (H.payment_status_item_variant() == "CANCELLED").cast("double").alias("label"),
        F.coalesce("channel", F.lit("?")).alias("channel"),
        F.coalesce("channel_detail", F.lit("?")).alias("channel_detail"),
        F.coalesce("order_type", F.lit("?")).alias("order_type"),
        F.coalesce("outlet_id", F.lit("?")).alias("outlet_id"),
        calendar.utc_hour(F.col("order_date")).cast("double").alias("hour"),
        F.log1p(F.greatest(z("total_order_amount"), F.lit(0.0))).alias("log_amount"),
        F.log1p(F.greatest(z("total_discount_amount") + z("total_promotion_amount"), F.lit(0.0))).alias("log_discount"),
        z("total_tax_amount").cast("double").alias("tax"),
        F.col("customer_id").isNotNull().cast("double").alias("known_customer"),
        z("line_count").alias("line_count"), z("units").alias("units"), z("modifier_count").alias("modifier_count"),
        F.coalesce(F.size("_order_details"), F.lit(-1)).cast("double").alias("embedded_entries"))


def cancellation_risk_model(spark: SparkSession, location: str, cutoff: str = "2026-03-01") -> DataFrame:
    """Chance that each current order on or after ``cutoff`` is cancelled or refunded.

    A logistic regression is fitted on the orders placed before the cutoff
    (its intercept makes the mean training score equal the training rate).
    """
    from possum.plans.extracts import since_instant
    feats = order_features(spark, location)
    cut = since_instant(cutoff)
    train, score = feats.where(F.col("order_date") < cut), feats.where(F.col("order_date") >= cut)
    cats = ["channel", "channel_detail", "order_type", "outlet_id"]
    nums = ["hour", "log_amount", "log_discount", "tax", "known_customer", "line_count", "units", "modifier_count",
            "embedded_entries"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + nums, outputCol="raw"))
    stages.append(StandardScaler(inputCol="raw", outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100))
    model = Pipeline(stages=stages).fit(train)
    return model.transform(score).select("order_id", vector_to_array("probability")[1].alias("risk"))


# --- segments -----------------------------------------------------------------------------------------

def customer_segments(spark: SparkSession, location: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Known customers in ``k`` segments by frequency, spend and recency.

    Features are standardised, clustered with k-means, then refined with
    Lloyd steps until every customer sits in the segment of its nearest
    segment mean. No segment stays empty if there are ``k`` different customers.
    Only the ``k`` centroids (3 numbers each) reach the driver.
    """
    s = reports.customer_summary(spark, location)
    raw = s.select("customerRefId", F.log1p("orders").alias("f0"),
                   F.log1p(F.greatest(F.coalesce("spend", F.lit(0.0)), F.lit(0.0))).alias("f1"),
                   F.col("recency_days").cast("double").alias("f2"))
    stats = raw.agg(*[F.avg(c).alias(f"m{c}") for c in ("f0", "f1", "f2")],
                    *[F.stddev_pop(c).alias(f"s{c}") for c in ("f0", "f1", "f2")]).first()
    z = raw.select("customerRefId", *[
        ((F.col(c) - F.lit(stats[f"m{c}"])) / F.lit(stats[f"s{c}"] or 1.0)).alias(c) for c in ("f0", "f1", "f2")])
    shared_dir(spark)
    z = z.checkpoint()
    assembled = VectorAssembler(inputCols=["f0", "f1", "f2"], outputCol="features").transform(z)
    km = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9, featuresCol="features", predictionCol="segment").fit(assembled)
    seg = km.transform(assembled).select("customerRefId", "f0", "f1", "f2", F.col("segment").cast("int"))
    while True:
        means = {r["segment"]: [r["c0"], r["c1"], r["c2"]] for r in
                 seg.groupBy("segment").agg(*[F.avg(f"f{i}").alias(f"c{i}") for i in range(3)]).collect()}
        empty = [i for i in range(k) if i not in means]
        if empty:
            # An empty segment starts again from the customer farthest from its own segment's mean.
            far = seg.withColumn("_d", _own_distance(means)).where("_d > 0").orderBy(
                F.desc("_d"), "customerRefId").limit(len(empty)).collect()
            means.update({i: [r["f0"], r["f1"], r["f2"]] for i, r in zip(empty, far)})
        # Each step is checkpointed: the lineage stays one step deep and no
        # earlier step's copy of the customers is held in executor memory.
        new = seg.withColumn("_new", _nearest(means)).checkpoint()
        moved = new.where(F.col("_new") != F.col("segment")).limit(1).count()
        seg = new.select("customerRefId", "f0", "f1", "f2", F.col("_new").alias("segment"))
        if moved == 0:
            return seg.select("customerRefId", "segment")


def _distance(center: list[float]) -> Column:
    return sum(((F.col(f"f{i}") - F.lit(c)) ** 2 for i, c in enumerate(center)), F.lit(0.0))


def _own_distance(centers: dict[int, list[float]]) -> Column:
    return F.coalesce(*[F.when(F.col("segment") == i, _distance(c)) for i, c in centers.items()], F.lit(0.0))


def _nearest(centers: dict[int, list[float]]) -> Column:
    """The segment with the nearest centre. Rounding alone moves nobody, so the steps come to an end."""
    best = F.least(*[F.struct(_distance(c).alias("d"), F.lit(i).alias("i")) for i, c in sorted(centers.items())]) \
        if len(centers) > 1 else F.struct(F.lit(0.0).alias("d"), F.col("segment").alias("i"))
    return F.when(best["d"] < _own_distance(centers) - 1e-12, best["i"]).otherwise(F.col("segment")).cast("int")


# --- recommendations -----------------------------------------------------------------------------------

def purchases(spark: SparkSession, location: str) -> DataFrame:
    """Units bought per (known customer, SKU) over product and bundle lines of completed orders."""
    cur = current_orders(spark, location).where(
        (H.payment_status_item_variant() == "COMPLETED") & F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_date")
    lines = line_jobs.distinct_lines(spark, location).where(
        F.col("product_modifier_id").isNull() & F.col("sku").isNotNull())
    return lines.join(cur, "order_id")


def dense_ids(values: DataFrame, column: str, id_column: str) -> DataFrame:
    """Number the distinct values of ``column`` 0..n-1 without passing them through the driver.

    Rows are numbered inside each partition, and each partition's offset
    comes from a per-partition count (one row per partition).
    """
    d = values.select(column).distinct().select(
        column, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    d = d.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)).checkpoint()
    counts = d.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return d.join(F.broadcast(offsets), "_pid").select(
        column, (F.col("_offset") + F.col("_local")).cast("int").alias(id_column))


def product_recommendations(spark: SparkSession, location: str, top: int = 10, rank: int = 16,
                            seed: int = 7) -> DataFrame:
    """Ten SKUs per known customer from implicit-feedback ALS over purchase counts."""
    shared_dir(spark)
    p = purchases(spark, location).groupBy(F.col("customer_id").alias("customerRefId"), "sku").agg(
        F.count(F.lit(1)).cast("float").alias("strength"))
    users = dense_ids(p, "customerRefId", "u")
    items = dense_ids(p, "sku", "i")
    data = p.join(users, "customerRefId").join(items, "sku").select("u", "i", "strength")
    als = ALS(userCol="u", itemCol="i", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=10,
              regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop", checkpointInterval=5)
    model = als.fit(data)
    recs = model.recommendForAllUsers(top).select("u", F.posexplode("recommendations").alias("pos", "r"))
    out = recs.select("u", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.i").alias("i"),
                      F.col("r.rating").cast("double").alias("score"))
    return out.join(users, "u").join(items, "i").select("customerRefId", "rank", "sku", "score")
