"""Taxes and contact values of orders made up for the test, and laws on the tables."""

import pytest
from pyspark.sql import functions as F

from possum.plans import analytics, extracts, facts, lines, taxes
from tests.builders import adjustments, line, order, write_tables
from tests.frames import assert_same_rows


def test_taxes_by_rate(spark, tmp_path):
    orders = [order("A", total_tax_amount=33.0, total_additional_final_amount=2000.0), order("B"), order("R", payment_status="refunded"),
              order("none", total_additional_final_amount=5.0)]
    ls = [line("a1", "A", tax_percentage=11.0, total_order_amount=300.0, tax_amount=3.0, additional_charge=1.0,
               discounts=adjustments("discount", ("Member", 111))),
          line("a2", "A", tax_percentage=5.0, total_order_amount=100.0, additional_charge=1.0),
          line("b1", "B", tax_percentage=None, total_order_amount=7.0),
          line("b2", "B", sku="BND0001", tax_percentage=None, total_order_amount=8.0),
          line("b3", "B", parent_order_detail_id="b2", product_modifier_id="m", tax_percentage=99.0),
          line("r1", "R", tax_percentage=11.0, total_order_amount=50.0), line("lost", "unknown")]
    where = write_tables(spark, str(tmp_path), orders, ls)
    bags = {tuple(r) for r in taxes.bag_taxes(spark, where).collect()}
    assert bags == {("A", 2000.0, 11.0, 220.0), ("B", 0.0, None, None), ("R", 0.0, 11.0, 0.0)}
    found = {r.tax_percentage: tuple(r)[3:] for r in taxes.monthly_tax_report(spark, where).collect()}
    assert found == {11.0: pytest.approx((300.0, 33.0, 111.0, 11.0, 2000.0, 220.0)),
                     5.0: pytest.approx((100.0, 0.0, 0.0, 0.0, 0.0, 0.0)), None: pytest.approx((15.0, 0.0, 0.0, 0.0, 0.0, 0.0))}


def test_tax_sums_agree_with_the_items(spark, sf001):
    report = taxes.monthly_tax_report(spark, sf001).agg(F.sum("charge"), F.sum("tax"), F.count(F.lit(1))).first()
    completed = facts.item_fact(spark, sf001).where("paymentStatus = 'COMPLETED'").dropDuplicates(["refId"]).select(
        F.col("refId").alias("order_id"))
    charge = taxes.bag_taxes(spark, sf001).join(completed, "order_id").agg(F.sum("charge")).first()[0]
    folded = lines.fold_modifiers(spark, sf001).select("order_id", "tax")
    bundles = lines.expand_bundles(spark, sf001).join(lines.distinct_lines(spark, sf001).select(
        "order_id", F.col("order_detail_id").alias("bundle_line_id")), "bundle_line_id").select("order_id", "tax")
    tax = folded.unionByName(bundles).join(completed, "order_id").agg(F.sum("tax")).first()[0]
    assert report[2] > 0 and tuple(report)[:2] == pytest.approx((charge, tax))


def test_shared_contacts_account_for_every_person(spark, sf001, tmp_path):
    rows = [("a", " X@y.z ", "1-2"), ("b", "x@Y.z", None), ("b", None, "(12)"), ("c", "x @y.z", "+12"), ("d", "12", ""), ("e", " ", "--")]
    where = write_tables(spark, str(tmp_path), [order(str(k), customer_id=i, customer_email=m, customer_phone_number=p)
                                                for k, (i, m, p) in enumerate(rows)], [line("x", "0")])
    assert {tuple(r) for r in analytics.shared_contacts(spark, where).collect()} == {
        ("email", "x@y.z", 2, "a"), ("phone", "12", 3, "a")}
    persons = analytics.customer_identity_resolution(spark, sf001).where("group_size > 1").select("person_id").distinct()
    assert {r[0] for r in persons.collect()} == {r.person_id for r in analytics.shared_contacts(spark, sf001).collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bounded_reconciliation_equals_the_whole_one(spark, request, folder):
    where = request.getfixturevalue(folder)
    whole = facts.presented_reconciliation(spark, where).toPandas()
    recent = whole[whole.LocalDate.map(str) >= "2026-03-01"]
    assert 0 < len(recent) < len(whole)
    assert_same_rows(extracts.extract_reconciliation_since(spark, where).toPandas(), recent)
    assert [(-d.toordinal(), r) for d, r in zip(whole.LocalDate, whole.RefId)] == sorted(
        (-d.toordinal(), r) for d, r in zip(whole.LocalDate, whole.RefId))
    counts = whole.groupby(["LocalDate", "paymentMethod1"], dropna=False).agg(
        orders=("Is_Anomaly", "size"), anomalies=("Is_Anomaly", "sum"), total_difference=("Total_Difference", "sum")).reset_index()
    counts.insert(4, "matched", counts.orders - counts.anomalies)
    assert_same_rows(facts.anomaly_summary_daily(spark, where).toPandas(), counts)
