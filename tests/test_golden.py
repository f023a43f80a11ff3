"""A five-order example worked by hand, and one test per surprising rule of the facts.

Every order, line and amount here is made up for the test.
"""

import datetime as dt

import pytest

from possum.plans import facts, lines, orders, reports
from tests.builders import adjustments, line, order, write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    o = [
        order("A", total_order_amount=60000.0, total_tax_amount=6000.0, total_additional_final_amount=2000.0,
              total_discount_amount=5000.0, discounts=adjustments("discount", ("Member", 5000))),
        order("B", channel="food_delivery", channel_detail="gofood", order_type="delivery",
              total_order_amount=40000.0, total_promotion_amount=10000.0,
              promotions=adjustments("promotion", ("GoFood Promotion", 10000))),
        order("C", total_order_amount=15000.0),
        order("D", total_order_amount=8000.0, payment_status="refunded"),
        order("E", total_order_amount=8000.0, status="cancelled"),
    ]
    ls = [
        line("A-1", "A", sku="COF0001-ICED-R", product_name="Latte", total_order_amount=30000.0, tax_amount=300.0,
             additional_charge=1.0, discounts=adjustments("discount", ("Member", 5000))),
        line("A-2", "A", parent_order_detail_id="A-1", sku="COF0001-ICED-R", product_modifier_id="m1",
             modifier_product_sku="MOD0001", product_name="Oat Milk", total_order_amount=10000.0, tax_amount=100.0),
        line("A-3", "A", sku="FOD0001", product_name="Croissant", total_order_amount=20000.0, tax_amount=200.0,
             additional_charge=1.0),
        line("B-1", "B", sku="BND0001", product_name="Duo Deal", total_order_amount=40000.0,
             promotions=adjustments("promotion", ("GoFood Promotion", 10000))),
        line("B-2", "B", parent_order_detail_id="B-1", sku="BND0001", product_modifier_id="m2",
             modifier_product_sku="COF0002-HOT-S", product_name="Americano"),
        line("B-3", "B", parent_order_detail_id="B-1", sku="BND0001", product_modifier_id="m3",
             modifier_product_sku="FOD0002", product_name="Donut", quantity=3.0),
        line("C-1", "C", sku="FOD0003", product_name="Bagel", total_order_amount=15000.0),
        line("D-1", "D", sku="FOD0002", product_name="Donut", total_order_amount=8000.0),
        line("E-1", "E", sku="FOD0002", product_name="Donut", total_order_amount=8000.0),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), o, ls)


def _items(spark, loc):
    rows = facts.fact_items(spark, loc).collect()
    return {(r.refId, r.flashAppProductName): r for r in rows}, rows


def test_item_fact_rows(spark, golden):
    by_key, rows = _items(spark, golden)
    assert len(rows) == 12
    expected = {
        ("A", "Latte"): (44000, 5000, 4000, 31000),
        ("A", "Croissant"): (22000, 0, 2000, 18000),
        ("A", "Small Paper Bag"): (2000, 0, 0, 2000),
        ("B", "Americano"): (10000, 2500, 0, 7500),
        ("B", "Donut"): (30000, 7500, 0, 22500),
        ("C", "Bagel"): (15000, 0, 0, 15000),
        ("D", "Donut"): (8000, 0, 0, 8000),
        ("E", "Donut"): (8000, 0, 0, 8000),
    }
    for key, (sub, disc, tax, total) in expected.items():
        r = by_key[key]
        assert (r.items_subTotal, r.items_discount, r.items_tax, r.items_total) == pytest.approx((sub, disc, tax, total))
    bags = [r for r in rows if r.flashAppProductName == "Small Paper Bag"]
    assert sorted(r.refId for r in bags) == ["A", "B", "C", "D", "E"]
    assert by_key[("A", "Small Paper Bag")].items_unitPrice == pytest.approx(2000)
    latte = by_key[("A", "Latte")]
    assert (latte.variantAvailablein, latte.variantSize, latte.variantMilkType) == ("Iced", "Regular", "Oat Milk")
    croissant = by_key[("A", "Croissant")]
    assert all(getattr(croissant, c) is None for c in ("variantAvailablein", "variantSize", "variantMilkType"))
    americano = by_key[("B", "Americano")]
    assert (americano.variantAvailablein, americano.variantSize, americano.promoName1) == ("Hot", "Small", "Duo Deal")
    donut = by_key[("B", "Donut")]
    assert donut.items_quantity == 3 and donut.discount == pytest.approx(10000)
    assert by_key[("D", "Donut")].paymentStatus == "CANCELLED"
    assert by_key[("E", "Donut")].paymentStatus == "CANCELLED"


def test_order_fact_and_reconciliation(spark, golden):
    fo = {r.refId: r for r in facts.order_fact(spark, golden).collect()}
    assert (fo["A"].subTotal, fo["A"].discount, fo["A"].total) == pytest.approx((68000, 5000, 63000))
    assert (fo["B"].subTotal, fo["B"].discount, fo["B"].total) == pytest.approx((40000, 11100, 28900))
    rec = {r.RefId: r for r in facts.reconcile_facts(spark, golden).collect()}
    assert set(rec) == {"A", "B", "C", "D"}
    diffs = {k: (r.SubTotal_Difference, r.Discount_Difference, r.Total_Difference, r.Tax_Difference)
             for k, r in rec.items()}
    assert diffs["A"] == pytest.approx((0, 0, -12000, 0))
    assert diffs["B"] == pytest.approx((0, -1100, 1100, 0))
    assert diffs["C"] == pytest.approx((0, 0, 0, 0))
    assert diffs["D"] == pytest.approx((-8000, 0, -8000, 0))
    assert rec["D"].Item_SubTotal is None
    assert [rec[k].Is_Anomaly for k in "ABCD"] == [True, True, False, True]
    assert rec["C"].Match_Status == "✅ Matched" and rec["A"].Match_Status == "❌ Anomaly"


def test_proration_adds_up_and_bundle_shares_sum_to_one(spark, golden):
    p = {r.order_detail_id: r for r in lines.prorate_header_amounts(spark, golden).collect()}
    assert sum(p[k].tax_prorated for k in ("A-1", "A-2", "A-3")) == pytest.approx(6000)
    assert sum(p[k].charge_prorated for k in ("A-1", "A-2", "A-3")) == pytest.approx(2000)
    shares = [r.share for r in lines.bundle_components(spark, golden).collect()]
    assert sum(shares) == pytest.approx(1.0)


@pytest.fixture(scope="module")
def edges(spark, tmp_path_factory):
    o = [
        order("P", total_order_amount=10.0),
        order("X", discounts=adjustments("discount", ("X", 1), ("Y", 2), ("Z", 3))),
        order("G", channel="food_delivery", channel_detail="gofood", total_order_amount=1000.0,
              total_discount_amount=100.0, total_promotion_amount=None),
        order("N", channel_detail=None, order_type="grabfood"),
        order("Y", order_date=dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)),
        order("S", total_order_amount=100.0),
        order("Q", total_order_amount=50.0, total_tax_amount=5.0),
    ]
    ls = [
        line("P-1", "P", total_order_amount=10.0, discounts=adjustments("discount", ("a", 1), ("b", 2), ("c", 3),
                                                                          ("d", 4))),
        line("S-1", "S", sku="COF0003", product_name="Espresso", total_order_amount=100.0),
        line("S-2", "S", parent_order_detail_id="S-1", sku="COF0003", product_modifier_id="m",
             modifier_product_sku="MOD0009", product_name="Extra Shot", total_order_amount=5.0),
        line("S-3", "S", parent_order_detail_id="S-1", sku="COF9999", product_modifier_id="m",
             modifier_product_sku="MOD0010", product_name="Oreo", total_order_amount=7.0),
        line("Q-1", "Q", sku="BND0002", product_name="Lonely Bundle", total_order_amount=50.0),
        line("Q-2", "Q", sku="BND0003", product_name="Zero Bundle", total_order_amount=20.0),
        line("Q-3", "Q", parent_order_detail_id="Q-2", sku="BND0003", product_modifier_id="m",
             modifier_product_sku="FOD0005", product_name="Cake", quantity=0.0),
        line("Q-4", "Q", parent_order_detail_id="Q-2", sku="FOD0006", product_name="Pie", quantity=0.0,
             total_order_amount=3.0),
    ]
    master = [{"sic": "FOD0001", "sic_category_1": "Food", "country": "ID"},
              {"sic": "COF0003", "sic_category_1": "Coffee", "country": "ID"},
              {"sic": "COF0003", "sic_category_1": "Coffee again", "country": "ID"}]
    return write_tables(spark, str(tmp_path_factory.mktemp("edges")), o, ls, master)


def test_third_product_discount_reads_the_misspelt_key(spark, edges):
    slots = {r.order_detail_id: r for r in lines.line_promo_slots(spark, edges).collect()}["P-1"]
    assert (slots.disc_promo_amount_1, slots.disc_promo_amount_2, slots.disc_promo_amount_3) == (1, 2, 0)
    total = {r.order_detail_id: r for r in lines.line_promo_total(spark, edges).collect()}["P-1"]
    assert total.disc_promo_amount_total == 10


def test_third_promo_name_falls_back_to_the_second(spark, edges):
    slots = {r.order_id: r for r in lines.override_promo_names(spark, edges).collect()}["X"]
    assert (slots.promoName1, slots.promoName2, slots.promoName3) == ("X", "Y", "Y")


def test_marketplace_discount_with_a_null_total(spark, edges):
    f = {r.order_id: r for r in orders.order_financials(spark, edges).collect()}["G"]
    assert f.discount_order is None
    assert f.total_order == pytest.approx(1000)


def test_order_type_variants_with_null_channel_detail(spark, edges):
    f = {r.order_id: r for r in orders.classify_fulfilment(spark, edges).collect()}["N"]
    assert (f.orderType_order, f.orderType_item) == ("Offline", "Delivery")


def test_iso_week_at_new_year(spark, edges):
    c = {r.order_id: r for r in orders.calendar_keys(spark, edges).collect()}["Y"]
    assert (c.localMonth, c.localWeek) == ("2027-01", "2026-53")


def test_variants_have_no_word_boundaries_and_foreign_sku_modifiers_drop(spark, edges):
    rows = [r for r in facts.fact_items(spark, edges).collect() if r.refId == "S"]
    espresso = [r for r in rows if r.flashAppProductName == "Espresso"]
    assert len(espresso) == 2
    e = espresso[0]
    assert (e.variantAvailablein, e.variantExtraShot) == ("Hot", "Extra Shot")
    assert e.variantTopping is None
    assert e.items_subTotal == pytest.approx(105)


def test_bundles_without_components_and_zero_quantities(spark, edges):
    rows = [r for r in facts.fact_items(spark, edges).collect() if r.refId == "Q"]
    lonely = [r for r in rows if r.flashAppProductName == "Lonely Bundle"]
    assert len(lonely) == 1 and lonely[0].items_subTotal == 0 and lonely[0].items_tax == 0
    pie = [r for r in rows if r.flashAppProductName == "Pie"]
    assert len(pie) == 2
    assert sorted(r.items_subTotal for r in pie) == pytest.approx([3.0, 3.0])


def test_reconciliation_tolerance_is_on_unrounded_differences(spark, tmp_path):
    loc = write_tables(spark, str(tmp_path), [order("T", total_order_amount=100.002)],
                       [line("T-1", "T", total_order_amount=100.0)])
    r = facts.reconcile_facts(spark, loc).collect()[0]
    assert r.Is_Anomaly and r.SubTotal_Difference == 0.0


def test_corrections_switch_on(spark, golden, edges):
    from possum.rules import Rules
    fixed = Rules(item_total_adds_tax=True, fix_third_discount=True, fix_third_promo_name=True,
                  keep_childless_bundle_amounts=True, fill_category=True)
    rec = {r.RefId: r for r in facts.reconcile_facts(spark, golden, fixed).collect()}
    assert rec["A"].Is_Anomaly is False
    items = facts.fact_items(spark, edges, fixed).collect()
    lonely = [r for r in items if r.flashAppProductName == "Lonely Bundle"][0]
    assert lonely.items_subTotal == pytest.approx(50)
    p1 = [r for r in facts.fact_items(spark, edges, fixed).collect() if r.refId == "P" and r.sic != "OTH0019"][0]
    assert p1.items_promoValue3 == pytest.approx(3)
    assert p1.sic_category_1 == "Food"
    slots = {r.order_id: r for r in lines.override_promo_names(spark, edges, fixed).collect()}["X"]
    assert slots.promoName3 == "Z"


def test_leaked_money(spark, edges, golden):
    found = {r.order_id: tuple(r)[1:] for r in reports.money_leakage_report(spark, edges).collect()}
    assert found == {"S": pytest.approx((7, 0, 0)), "Q": pytest.approx((0, 5, 0))}
    assert reports.money_leakage_report(spark, golden).count() == 0


def test_attribute_shares_of_beverages(spark, golden):
    """The iced latte with oat milk and the hot americano are the beverages; cancelled orders do not count."""
    rows = reports.variant_attribute_share(spark, golden).collect()
    found = {(r.attribute, r.value): (r.localMonth, r["items"], r.beverage_items, r.share) for r in rows}
    half = ("2026-03", 1, 2, 0.5)
    assert [found[k] for k in (("variantAvailablein", "Iced"), ("variantAvailablein", "Hot"), ("variantSize", "Regular"),
                               ("variantSize", "Small"), ("variantMilkType", "Oat Milk"), ("variantMilkType", None))] == [half] * 6
    assert found["variantTopping", None] == ("2026-03", 2, 2, 1.0)
