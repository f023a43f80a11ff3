"""Customer jobs: one record per person, and each customer's chance of ordering again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.functions import calendar
from possum.operators import headers as H
from possum.plans import reports
from possum.plans.analytics import contact_email, contact_phone, customer_identity_resolution
from possum.plans.extracts import since_instant
from possum.rules import DEFAULT, Rules
from possum.sources import tables
from possum.sources.publish import stage


# --- one record per person ---------------------------------------------------------------------

def customer_master(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """One row per person: their latest name, e-mail and phone number, and the completed orders of all their customer ids.

    Each contact detail is the newest value by order date, then sync time; of several equally new ones the smallest. Rows
    are reduced to one per customer id before the ids of a person meet, so a customer with very many orders, or an id
    that many walk-ins share, is combined where its rows lie.
    """
    details = {"customer_name": F.nullif(F.trim(H.customer_name()), F.lit("")), "email": contact_email(),
               "phone": contact_phone()}

    def newest(value: Column) -> Column:
        age = (-F.unix_micros("order_date"), -F.unix_micros("synced_at"))
        return F.min(F.when(value.isNotNull(), F.struct(age[0].alias("ordered"), age[1].alias("synced"), value.alias("value"))))

    contacts = tables.orders(spark, location).where("customer_id is not null").groupBy("customer_id").agg(
        *(newest(c).alias(n) for n, c in details.items()))
    bought = reports.customer_summary(spark, location, rules=rules).select(
        F.col("customerRefId").alias("customer_id"), "orders", "spend", "first_order", "last_order")
    persons = customer_identity_resolution(spark, location).select("customer_id", "person_id")
    found = persons.join(contacts, "customer_id").join(bought, "customer_id", "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("customer_ids"), *(F.min(n).alias(n) for n in details),
        F.coalesce(F.sum("orders"), F.lit(0).cast("long")).alias("orders"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"))
    return found.withColumns({n: F.col(n)["value"] for n in details})


# --- customers who come back -------------------------------------------------------------------

RETURN_DAYS = 30
_HABITS = ("often", "lately", "rate", "recency", "tenure")


def _known(orders: DataFrame, day: dt.date) -> DataFrame:
    """The rows that had been placed and had reached the export before ``day``."""
    start = since_instant(day.isoformat())
    return orders.where((F.col("order_date") < start) & (F.col("synced_at") < start))


def _completed(orders: DataFrame) -> DataFrame:
    """Customer and date of the completed orders, each order as its newest row in ``orders`` has it."""
    return H.latest_versions(orders.select("order_id", "synced_at", "order_date", "status", "customer_id")).where(
        (H.payment_status_order_variant() == "COMPLETED") & F.col("customer_id").isNotNull()).select(
        "customer_id", calendar.utc_date(F.col("order_date")).alias("day"))


def buying_habits(orders: DataFrame, day: dt.date) -> DataFrame:
    """Every customer known before ``day``, with how often, how lately and how long they had completed orders by then."""
    known = _known(orders, day)
    ago = F.date_diff(F.lit(day), "day")
    counts = _completed(known).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(ago <= RETURN_DAYS).alias("late"),
        F.min(ago).alias("last"), F.max(ago).alias("first"))
    every = known.where("customer_id is not null").select("customer_id").distinct()
    n, first = (F.coalesce(c, F.lit(0)) for c in ("n", "first"))
    habits = {"often": F.log1p(n), "lately": F.log1p(F.coalesce("late", F.lit(0))),
              # A short history says little, so a month is added to it.
              "rate": F.log1p(RETURN_DAYS * n / (first + RETURN_DAYS)),
              "recency": F.log1p(F.coalesce("last", F.lit(365))), "tenure": F.log1p(first)}
    return every.join(counts, "customer_id", "left").select("customer_id", *(c.cast("double").alias(k) for k, c in habits.items()))


def customer_return_model(spark: SparkSession, location: str, as_of: str = "2026-03-01") -> DataFrame:
    """Each known customer's chance of a completed order within 30 days from ``as_of``.

    A logistic regression learns from the 30 days before ``as_of``: habits as they were known at their start, and who came
    back since. Only rows placed and synced before ``as_of`` are read. Where these show no difference between customers
    (all came back, nobody did, or there is no earlier history), everyone gets the same smoothed share.
    """
    day = dt.date.fromisoformat(as_of)
    start = day - dt.timedelta(days=RETURN_DAYS)
    orders = _known(tables.orders(spark, location), day)
    returned = _completed(orders).where(F.col("day") >= F.lit(start)).select("customer_id").distinct().withColumn("label", F.lit(1.0))
    train = stage(buying_habits(orders, start).join(returned, "customer_id", "left").fillna(0.0, ["label"]), "returned-customers")
    now = buying_habits(orders, day)
    n, back = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if back in (0, n):
        return now.select("customer_id", F.lit((back + 1) / (n + 2)).alias("return_chance"))
    model = Pipeline(stages=[VectorAssembler(inputCols=list(_HABITS), outputCol="features"),
                             LogisticRegression(regParam=0.001, maxIter=100)]).fit(train)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("return_chance"))
