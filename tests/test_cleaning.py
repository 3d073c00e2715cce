"""Silver cleaning rules on hand-written rows and against the reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import calendar, cleaning
from salesmart.plans.lakehouse import Lakehouse
from tests.conftest import assert_same_rows, duck_rows, scale_dir

T0 = dt.datetime(2024, 3, 1, 4, 0)
T1 = dt.datetime(2024, 3, 2, 4, 0)


def sales_row(order_id, **kw):
    base = dict(order_id=order_id, order_date="2024-03-01", ship_date="2024-03-05",
                customer_id="CUST-1", product_id="PRD-1", rep_id="REP-1", channel="Online",
                payment_method="Cash", quantity="2", unit_price="10.00", discount_pct="0.05",
                total_amount="19.00", cost_amount="12.00", profit="7.00",
                source_file="landing/sales_1.csv", landed_at=T0)
    base.update(kw)
    return tuple(base[c] for c in schemas.struct(schemas.RAW_SALES).fieldNames())


def test_clean_sales_filters_parses_and_keeps_latest_landing(spark):
    rows = [
        sales_row(" ORD-1 "),                                   # padded id is trimmed
        sales_row("ORD-2", quantity="abc"),                     # unreadable quantity: dropped
        sales_row("ORD-3", customer_id=" "),                    # blank customer: dropped
        sales_row("ORD-4", order_date="2024-02-30"),            # impossible day: null date, kept
        sales_row("ORD-5", order_date="03/15/2024"),            # other format: null date, kept
        sales_row("ORD-6", quantity="3", landed_at=T0),
        sales_row("ORD-6", quantity="5", landed_at=T1),         # later landing wins
        sales_row("ORD-7", quantity="4", landed_at=T1),
        sales_row("ORD-7", quantity="0", landed_at=T1 + dt.timedelta(days=1)),  # invalid newer copy
        sales_row("ORD-8", total_amount="0.00"),                # zero total: dropped
        sales_row("ORD-9", discount_pct="", ship_date=None),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_SALES)
    out = {r.order_id: r for r in cleaning.clean_sales(raw).collect()}
    assert set(out) == {"ORD-1", "ORD-4", "ORD-5", "ORD-6", "ORD-7", "ORD-9"}
    assert out["ORD-4"].order_date is None and out["ORD-5"].order_date is None
    assert out["ORD-6"].quantity == 5
    assert out["ORD-7"].quantity == 4
    assert out["ORD-1"].shipping_days == 4
    assert out["ORD-1"].net_amount == Decimal("18.05")
    assert out["ORD-9"].discount_pct is None and out["ORD-9"].discount_tier is None
    assert out["ORD-9"].has_discount is None and out["ORD-9"].net_amount == Decimal("19.00")
    assert out["ORD-9"].shipping_days is None
    assert (out["ORD-1"].order_year, out["ORD-1"].order_month) == (2024, 3)


@pytest.mark.parametrize("discount,tier", [
    (None, None), ("-0.01", None), ("0", "No Discount"), ("0.05", "1-5%"), ("0.06", "6-10%"),
    ("0.10", "6-10%"), ("0.15", "11-15%"), ("0.20", "16-20%"), ("0.21", "20%+"), ("1.00", "20%+"),
    ("1.01", None)])
def test_discount_tiers_are_right_closed(spark, discount, tier):
    df = spark.createDataFrame([(discount,)], "d string").select(
        cleaning.discount_tier(F.col("d").cast("decimal(5,2)")).alias("t"))
    assert df.first().t == tier


@pytest.mark.parametrize("price,tier", [("0.01", "Budget"), ("99.99", "Budget"), ("100", "Standard"),
                                        ("500", "Mid-Range"), ("999.99", "Mid-Range"),
                                        ("1000", "Premium")])
def test_price_tiers(spark, price, tier):
    df = spark.createDataFrame([(price,)], "p string").select(
        cleaning.price_tier(F.col("p").cast("decimal(10,2)")).alias("t"))
    assert df.first().t == tier


def test_clean_customers_title_case_region_sort_and_dedupe(spark):
    raw = spark.createDataFrame([
        (" C1 ", "  jOHN  o'BRIEN ", "Consumer", "Europe ", "IE"),
        ("C1", "ÉLODIE  durand", "Consumer", "Europe", "FR"),   # same id: bytewise smallest name wins
        ("", "Nobody", None, None, None),
        (None, "Nobody", None, None, None),
        ("C2", "ana", "Corporate", "asia pacific", None),
        ("C3", "bo", "Government", None, None),
    ], schemas.RAW_CUSTOMERS)
    out = {r.customer_id: r for r in cleaning.clean_customers(raw).collect()}
    assert set(out) == {"C1", "C2", "C3"}
    assert out["C1"].customer_name == "John  O'brien"
    assert out["C1"].region == "Europe" and out["C1"].country == "IE"
    assert out["C1"].region_sort == 2
    assert (out["C2"].region, out["C2"].region_sort) == ("asia pacific", 6)
    assert out["C3"].region_sort == 6


def test_clean_products_margin_and_guards(spark):
    raw = spark.createDataFrame([
        ("P1", "Desk", "Furniture", "Desks", "200.00", "50.00"),
        ("P1", "Desk", "Furniture", "Desks", "150.00", "50.00"),  # smaller price sorts first
        ("P2", "Pen", "Office", None, "0", "1"),
        ("P3", "Cup", "Food", None, "abc", "1"),
        ("P4", "Lamp", "Furniture", None, "30.00", None),
        (" ", "Ghost", "Misc", None, "5", "1"),
    ], schemas.RAW_PRODUCTS)
    out = {r.product_id: r for r in cleaning.clean_products(raw).collect()}
    assert set(out) == {"P1", "P4"}
    assert out["P1"].unit_price == Decimal("150.00")
    assert out["P1"].profit_margin == pytest.approx(0.6667)
    assert out["P4"].profit_margin is None and out["P4"].price_tier == "Budget"


def test_cleaning_is_idempotent(spark):
    raw = Lakehouse(spark, scale_dir("odd")).raw("raw_customers")
    once = cleaning.clean_customers(raw)
    twice = cleaning.clean_customers(once.drop("region_sort"))
    assert_same_rows(twice, [tuple(r) for r in once.collect()])


def test_calendar_fiscal_year_named_for_its_start(spark):
    cal = {r.full_date: r for r in calendar.build_calendar(spark).collect()}
    assert len(cal) == 912
    assert (cal[dt.date(2023, 1, 1)].fiscal_year, cal[dt.date(2023, 1, 1)].fiscal_quarter) == ("FY2022", "FQ3")
    assert (cal[dt.date(2023, 6, 30)].fiscal_year, cal[dt.date(2023, 6, 30)].fiscal_quarter) == ("FY2022", "FQ4")
    assert (cal[dt.date(2023, 7, 1)].fiscal_year, cal[dt.date(2023, 7, 1)].fiscal_quarter) == ("FY2023", "FQ1")
    leap = cal[dt.date(2024, 2, 29)]
    assert (leap.date_key, leap.quarter, leap.month_name, leap.day_of_week, leap.is_weekend) == \
        (20240229, "Q1", "February", "Thursday", 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("table,sql", [
    ("sales", cleaning.CLEAN_SALES_SQL), ("customers", cleaning.CLEAN_CUSTOMERS_SQL),
    ("products", cleaning.CLEAN_PRODUCTS_SQL), ("returns", cleaning.CLEAN_RETURNS_SQL),
    ("targets", cleaning.CLEAN_TARGETS_SQL), ("reps", cleaning.CLEAN_REPS_SQL)])
def test_silver_tables_match_reference_sql(spark, scale, table, sql):
    root = scale_dir(scale)
    assert_same_rows(getattr(Lakehouse(spark, root), table), duck_rows(root, sql))


def test_calendar_matches_reference_sql(spark):
    sql = cleaning.SILVER_CTES + "SELECT * FROM calendar"
    assert_same_rows(calendar.build_calendar(spark), duck_rows(scale_dir("sf0.001"), sql))
