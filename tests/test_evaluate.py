"""The measure evaluator agrees with the dedicated measure queries."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from salesmart.operators import evaluate as ev
from salesmart.operators import measures, periods
from salesmart.plans.lakehouse import Lakehouse
from tests.conftest import assert_same_rows, scale_dir


@pytest.fixture(scope="module")
def star(spark):
    lh = Lakehouse(spark, scale_dir("sf0.001"))
    return ev.Star(lh.sales, lh.customers, lh.products, lh.reps, lh.calendar, lh.returns, lh.targets)


def test_kpis_by_month_region_category_agree(spark, star):
    got = ev.evaluate(star, ["Total Revenue", "Total Cost", "Total Orders", "Total Customers",
                             "Revenue Without Discount"],
                      by=["order_year", "order_month", "region", "category"])
    want = measures.kpi_by_month_region_category(star.sales, star.customers, star.products).select(
        "year", "month", "region", "category", "revenue", "cost", "orders", "customers",
        "revenue_without_discount")
    assert_same_rows(got, [tuple(r) for r in want.collect()])


def test_target_measures_align_on_shared_keys(spark, star):
    got = ev.evaluate(star, ["Total Revenue", "Target Revenue", "Target Achievement Rate"],
                      by=["year", "month", "region", "category"],
                      filters={"year": 2024})
    rows = got.collect()
    want = {(r.year, r.month, r.region, r.category): r for r in
            measures.target_achievement_status(star.targets, star.sales, star.customers, star.products)
            .where("year = 2024").collect()}
    got = {(r.year, r.month, r.region, r.category): r["Target Achievement Rate"] for r in rows}
    assert {k: got[k] for k in want} == {k: pytest.approx(w.achievement_rate) for k, w in want.items()}
    assert any(r["Total Revenue"] is None for r in rows)  # a target without sales is not reached at all


def test_rep_role_refuses_cost_measures(spark, star):
    with pytest.raises(PermissionError):
        ev.evaluate(star, ["Gross Margin %"], role="rep")
    assert ev.evaluate(star, ["Total Revenue"], by=["channel"], role="rep").count() > 0


def test_region_role_restricts_totals(spark, star):
    europe = ev.evaluate(star, ["Total Orders"], role="region:Europe").first()[0]
    by_region = {r.region: r["Total Orders"] for r in ev.evaluate(star, ["Total Orders"], by=["region"]).collect()}
    assert europe == by_region["Europe"]


def test_return_rate_by_month(spark, star):
    rows = ev.evaluate(star, ["Total Returns", "Return Rate %", "Net Revenue"], by=["year", "month"]).collect()
    assert rows and all(r["Return Rate %"] >= 0 for r in rows)


def test_display_names():
    assert ev.display_name("discount_pct") == "Discount %"
    assert ev.display_name("order_id") == "Order ID"
    assert ev.display_name("sub_category") == "Sub-Category"
    assert ev.display_name("quantity", "fact_returns") == "Return Quantity"
    assert ev.display_name("payment_method") == "Payment Method"


def test_targets_roll_up_to_quarters(spark, star):
    from pyspark.sql import functions as F
    got = {(r.year, r.quarter, r.region): r["Target Revenue"] for r in
           ev.evaluate(star, ["Target Revenue"], by=["year", "quarter", "region"]).collect()}
    monthly = (star.targets.groupBy("year", "region", F.concat(F.lit("Q"), F.ceil(F.col("month") / 3)).alias("quarter"))
               .agg(F.sum("target_revenue").alias("t")).collect())
    checked = 0
    for r in monthly:
        key = (r.year, r.quarter, r.region)
        if key in got and None not in key:
            assert got[key] == r.t
            checked += 1
    assert checked > 10


def _by_key(rows, keys, *values):
    return {tuple(r[k] for k in keys): tuple(None if r[v] is None else pytest.approx(float(r[v])) for v in values) for r in rows}


def test_period_measures_equal_their_own_queries(spark, star):
    keys = ["year", "month", "region"]
    names = {"Revenue MTD": "mtd", "Revenue QTD": "qtd", "Revenue YTD": "ytd", "Revenue Previous Year": "revenue_prev_year",
             "Revenue YoY Growth": "yoy_growth", "Revenue Previous Month": "revenue_prev_month", "Revenue MoM Growth %": "mom_growth",
             "Revenue Rolling 3M": "rolling_3m", "Revenue Rolling 12M": "rolling_12m"}
    got = ev.evaluate(star, list(names), by=keys, filters={"year": [2024, 2025]}).where("region IS NOT NULL")
    args = (star.sales, star.customers, star.calendar)
    want = (periods.revenue_to_date(*args).join(periods.revenue_prior_periods(*args), keys).join(periods.revenue_rolling_months(*args), keys)
            .where("year >= 2024").collect())
    found = _by_key(got.collect(), keys, *names)
    assert len(found) > 50
    assert found == {k: v for k, v in _by_key(want, keys, *names.values()).items() if k in found}
    assert all(float(r.rolling_12m) == 0 for r in want if (r.year, r.month, r.region) not in found)


def test_moving_averages_equal_their_own_query(spark, star):
    got = ev.evaluate(star, ["Revenue 7Day Moving Avg", "Revenue 30Day Moving Avg"], by=["full_date"]).where("full_date IS NOT NULL").collect()
    want = periods.revenue_moving_average(star.sales, star.calendar).where("ma_30 IS NOT NULL").collect()
    assert _by_key(got, ["full_date"], "Revenue 7Day Moving Avg", "Revenue 30Day Moving Avg") == _by_key(want, ["full_date"], "ma_7", "ma_30")


def test_measures_that_drop_a_filter_keep_the_others(spark, star):
    shares = ev.evaluate(star, ["Category Contribution %"], by=["year", "region", "category"],
                         filters={"region": "Europe", "category": ["Furniture", "Clothing"], "year": 2024}).collect()
    want = measures.category_contribution(star.sales, star.customers, star.products).where(
        "year = 2024 AND region = 'Europe' AND category IN ('Furniture', 'Clothing')").collect()
    assert len(shares) == 2 and _by_key(shares, ["category"], "Category Contribution %") == _by_key(want, ["category"], "contribution")
    channels = ev.evaluate(star, ["Channel Contribution %"], by=["year", "month", "channel"], filters={"channel": "Online"}).where("year IS NOT NULL").collect()
    want = measures.channel_contribution(star.sales).where("channel = 'Online'").collect()
    assert _by_key(channels, ["year", "month"], "Channel Contribution %") == _by_key(want, ["year", "month"], "contribution")


def test_customer_and_product_measures_equal_their_own_queries(spark, star):
    new = ev.evaluate(star, ["New Customers"], by=["year", "month", "category"], filters={"year": 2024}).where("`New Customers` > 0").collect()
    want = measures.new_customers_by_month_category(star.sales, star.products).where("year = 2024").collect()
    keys = ["year", "month", "category"]
    assert new and _by_key(new, keys, "New Customers") == _by_key(want, keys, "new_customers")
    value = ev.evaluate(star, ["Customer Lifetime Value"], by=["year", "region"]).where("year IS NOT NULL").collect()
    want = measures.customer_lifetime_value(star.sales, star.customers).collect()
    assert _by_key(value, ["year", "region"], "Customer Lifetime Value") == _by_key(want, ["year", "region"], "lifetime_value")
    ranks = ev.evaluate(star, ["Product Rank by Revenue"], by=["year", "product_name"], filters={"year": 2024}).where("product_name IS NOT NULL").collect()
    want = measures.product_revenue_rank(star.sales, star.products).where("year = 2024").collect()
    assert {r.product_name: r["Product Rank by Revenue"] for r in ranks} == {r.product_name: r.revenue_rank for r in want}
    top = ev.evaluate(star, ["Top Product Revenue"], by=["year"], filters={"year": 2024}).first()[1]
    assert top == want[0].top_product_revenue


def test_other_periods_need_calendar_attributes(star):
    with pytest.raises(ValueError):
        ev.evaluate(star, ["Revenue YTD"], by=["order_year"])


def test_margin_of_lines_without_a_known_cost(spark, star):
    free = dataclasses.replace(star, products=star.products.withColumn("unit_cost", F.lit(None).cast("decimal(10,2)")))
    assert ev.evaluate(free, ["Gross Margin %"]).first()[0] == 1.0
