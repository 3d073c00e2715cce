"""Measures and period windows: reference SQL, and laws on hand-written rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import calendar, measures, periods
from salesmart.plans import measure_jobs
from tests.conftest import assert_same_rows, duck_rows, scale_dir

CASES = [(n, getattr(measures, n.upper() + "_SQL")) for n in [
    "kpi_by_month_region_category", "new_customers_by_month_category", "customer_lifetime_value",
    "product_revenue_rank", "category_contribution", "channel_contribution", "returns_by_month",
    "target_achievement_status", "top_categories", "rep_leaderboard", "product_performance"]] + \
    [(n, getattr(periods, n.upper() + "_SQL")) for n in [
        "revenue_to_date", "revenue_rolling_months"]]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_measure_matches_reference_sql(spark, scale, name, sql):
    root = scale_dir(scale)
    assert_same_rows(getattr(measure_jobs, name)(spark, root), duck_rows(root, sql))


def _sales(spark, rows):
    """Clean-sales shaped rows: (order_id, order_date, customer_id, product_id, qty, price, disc)."""
    full = []
    for oid, d, cust, prod, q, price, disc in rows:
        day = dt.date.fromisoformat(d) if d else None
        total = Decimal(q) * Decimal(price) * (1 - Decimal(disc or "0"))
        full.append((oid, day, day, cust, prod, "R1", "Online", "Cash", q, Decimal(price),
                     Decimal(disc) if disc is not None else None, round(total, 2), Decimal("1.00"),
                     round(total, 2) - 1, 0, round(total, 2), None, None,
                     day.year if day else None, day.month if day else None))
    return spark.createDataFrame(full, schemas.FACT_SALES)


def _customers(spark, rows):
    return spark.createDataFrame([(c, c, "Consumer", r, "X", 1) for c, r in rows], schemas.DIM_CUSTOMERS)


def test_year_to_date_resets_and_december_equals_year(spark):
    sales = _sales(spark, [("o1", "2023-03-31", "c1", "p1", 1, "100", "0"),
                           ("o2", "2023-12-31", "c1", "p1", 1, "50", "0"),
                           ("o3", "2024-01-15", "c1", "p1", 2, "10", "0")])
    cust = _customers(spark, [("c1", "Europe")])
    rows = {(r.year, r.month): r for r in
            periods.revenue_to_date(sales, cust, calendar.build_calendar(spark)).collect()}
    assert rows[(2023, 2)].ytd == 0
    assert rows[(2023, 3)].qtd == 100 and rows[(2023, 4)].qtd == 0
    assert rows[(2023, 12)].ytd == 150 and rows[(2023, 12)].mtd == 50
    assert rows[(2024, 1)].ytd == 20


def test_prior_periods_and_growth_text(spark):
    sales = _sales(spark, [("o1", "2023-05-10", "c1", "p1", 1, "100", "0"),
                           ("o2", "2024-05-10", "c1", "p1", 1, "112.34", "0"),
                           ("o3", "2024-04-10", "c1", "p1", 1, "200", "0")])
    cust = _customers(spark, [("c1", "Europe")])
    rows = {(r.year, r.month): r for r in
            periods.revenue_prior_periods(sales, cust, calendar.build_calendar(spark)).collect()}
    may = rows[(2024, 5)]
    assert may.revenue_prev_year == 100 and may.revenue_prev_month == 200
    assert may.yoy_growth_pct == "12.3%" and may.trend_color == "#2ECC71"
    assert may.mom_growth == pytest.approx(-0.4383)
    assert rows[(2023, 1)].yoy_growth_pct == "0.0%" and rows[(2023, 1)].trend_color == "#E74C3C"
    assert rows[(2024, 6)].yoy_growth_pct == "-100.0%" or rows[(2024, 6)].revenue_prev_year == 0


def test_rolling_windows_span_whole_months(spark):
    sales = _sales(spark, [(f"o{m}", f"2024-{m:02d}-28", "c1", "p1", 1, str(m), "0") for m in range(1, 7)])
    cust = _customers(spark, [("c1", "Asia Pacific")])
    rows = {(r.year, r.month): r for r in
            periods.revenue_rolling_months(sales, cust, calendar.build_calendar(spark)).collect()}
    assert rows[(2024, 3)].rolling_3m == 6 and rows[(2024, 6)].rolling_3m == 15
    assert rows[(2024, 6)].rolling_12m == 21 and rows[(2023, 1)].rolling_3m == 0


def test_moving_average_skips_days_without_sales(spark):
    sales = _sales(spark, [("o1", "2024-02-28", "c1", "p1", 1, "10", "0"),
                           ("o2", "2024-03-01", "c1", "p1", 1, "30", "0")])
    rows = {r.full_date: r for r in
            periods.revenue_moving_average(sales, calendar.build_calendar(spark)).collect()}
    assert rows[dt.date(2024, 2, 29)].daily_revenue is None
    assert rows[dt.date(2024, 3, 1)].ma_7 == pytest.approx(20.0)
    assert rows[dt.date(2024, 3, 10)].ma_7 is None
    assert rows[dt.date(2024, 3, 10)].ma_30 == pytest.approx(20.0)


def test_contributions_sum_to_one(spark):
    df = measure_jobs.category_contribution(spark, scale_dir("sf0.001"))
    sums = df.groupBy("year", "region").agg(F.sum("contribution").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) or r.s == 0 for r in sums)


@pytest.mark.parametrize("rate,label", [(1.1, "★★★ Exceeding"), (1.0999, "★★ On Target"),
                                        (1.0, "★★ On Target"), (0.85, "★ Below Target"),
                                        (0.8499, "⚠ Critical"), (None, "⚠ Critical")])
def test_achievement_indicator_bounds(spark, rate, label):
    df = spark.createDataFrame([(rate,)], "r double")
    assert df.select(measures.achievement_indicator(F.col("r")).alias("x")).first().x == label


def test_new_customer_counts_first_order_per_category(spark):
    sales = _sales(spark, [("o1", "2024-01-05", "c1", "p1", 1, "10", "0"),
                           ("o2", "2024-03-05", "c1", "p2", 1, "10", "0"),
                           ("o3", "2024-03-06", "c1", "p1", 1, "10", "0")])
    products = spark.createDataFrame([("p1", "A", "Furniture", None, Decimal("10"), Decimal("5"), 0.5, "Budget"),
                                      ("p2", "B", "Clothing", None, Decimal("10"), Decimal("5"), 0.5, "Budget")],
                                     schemas.DIM_PRODUCTS)
    rows = {(r.month, r.category): r for r in
            measures.new_customers_by_month_category(sales, products).collect()}
    assert rows[(1, "Furniture")].new_customers == 1
    assert rows[(3, "Clothing")].new_customers == 1 and (3, "Furniture") not in rows
