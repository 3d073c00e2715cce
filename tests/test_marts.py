"""Marts against their reference SQL on two scales, plus RFM quintile laws."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators import marts, ranking, rfm
from salesmart.plans import star_jobs
from tests.conftest import assert_same_rows, duck_rows, scale_dir

CASES = [
    ("sales_denormalized", marts.SALES_DENORMALIZED_SQL),
    ("sales_enriched_left", marts.SALES_ENRICHED_LEFT_SQL),
    ("returns_analysis", marts.RETURNS_ANALYSIS_SQL),
    ("target_vs_actual", marts.TARGET_VS_ACTUAL_SQL),
    ("gold_monthly_summary", marts.GOLD_MONTHLY_SUMMARY_SQL),
    ("monthly_summary_view", marts.MONTHLY_SUMMARY_VIEW_SQL),
    ("monthly_revenue_ranked", marts.MONTHLY_REVENUE_RANKED_SQL),
    ("recompute_line_amounts", marts.RECOMPUTE_LINE_AMOUNTS_SQL),
    ("discount_effectiveness", marts.DISCOUNT_EFFECTIVENESS_SQL),
    ("region_category_crosstab", marts.REGION_CATEGORY_CROSSTAB_SQL),
    ("monthly_region_trend", marts.MONTHLY_REGION_TREND_SQL),
    ("daily_revenue_series", marts.DAILY_REVENUE_SERIES_SQL),
    ("daily_revenue_summary", marts.DAILY_REVENUE_SUMMARY_SQL),
    ("customer_rfm", rfm.CUSTOMER_RFM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_mart_matches_reference_sql(spark, scale, name, sql):
    root = scale_dir(scale)
    assert_same_rows(getattr(star_jobs, name)(spark, root), duck_rows(root, sql))


def test_monthly_revenue_ranked_order(spark):
    rows = star_jobs.monthly_revenue_ranked(spark, scale_dir("sf0.001")).collect()
    keys = [(r.year or 0, r.month or 0) for r in rows]
    assert keys == sorted(keys)
    for a, b in zip(rows, rows[1:]):
        if (a.year, a.month) == (b.year, b.month):
            assert a.revenue >= b.revenue


@pytest.mark.parametrize("n", [1, 3, 4, 5, 6, 7, 11, 23, 100])
def test_distributed_ntile_equals_builtin(spark, n):
    df = spark.createDataFrame([(f"c{i:03d}", i % 4) for i in range(n)], "id string, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    ours = ranking.global_ntile(df, order, 5, "tile")
    builtin = df.withColumn("tile", F.ntile(5).over(Window.orderBy(*order)))
    assert_same_rows(ours, [tuple(r) for r in builtin.collect()])


def test_all_tied_values_split_by_customer_id(spark):
    df = spark.createDataFrame([(f"c{i}", 7) for i in range(10)], "id string, v int")
    tiles = {r.id: r.tile for r in ranking.global_ntile(df, [F.col("v"), F.col("id")], 5, "tile").collect()}
    assert sorted(tiles.values()) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert tiles["c0"] == 1 and tiles["c9"] == 5


def test_running_total_matches_window(spark):
    rows = [(g, i, (i * 7) % 5 - 2) for g in ("a", "b", "c") for i in range(40 if g == "a" else 5)]
    df = spark.createDataFrame(rows, "g string, o int, w int")
    ours = ranking.running_total_before(df, ["g"], ["o"], "w", "before", partitions=6)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("before", F.coalesce(F.sum("w").over(w), F.lit(0)))
    assert_same_rows(ours.select("g", "o", "w", "before"), [tuple(r) for r in expected.collect()])


def test_generic_crosstab_and_keyed_daily_series(spark):
    import datetime as dt
    from decimal import Decimal
    df = spark.createDataFrame([("r1", "a", Decimal("1.00")), ("r1", "b", Decimal("2.00")),
                                ("r2", "a", Decimal("3.00")), ("r2", "z", Decimal("9.00"))],
                               "region string, category string, total_amount decimal(15,2)")
    got = {r.region: (r.a, r.b) for r in marts.crosstab(df, "region", "category", ["a", "b"], "total_amount").collect()}
    assert got == {"r1": (Decimal("1.00"), Decimal("2.00")), "r2": (Decimal("3.00"), 0)}
    counts = {r.region: (r.a, r.b) for r in marts.crosstab(df, "region", "category", ["a", "b"]).collect()}
    assert counts == {"r1": (1, 1), "r2": (1, 0)}
    sales = spark.createDataFrame([("k1", dt.date(2024, 1, 1), Decimal("1")), ("k1", dt.date(2024, 1, 3), Decimal("2")),
                                   ("k2", dt.date(2024, 1, 2), Decimal("5")), (None, dt.date(2024, 1, 5), Decimal("7"))],
                                  "channel string, order_date date, total_amount decimal(15,2)")
    rows = {(r.channel, r.order_date.day): r.revenue for r in marts.daily_series(sales, ["channel"]).collect()}
    assert rows == {("k1", 1): 1, ("k1", 2): 0, ("k1", 3): 2, ("k2", 2): 5, (None, 5): 7}


def test_external_tables_read_the_landed_files(spark, workdir):
    from salesmart.plans import load_jobs
    names = load_jobs.register_external_tables(spark, "landing_test", scale_dir("sf0.001"), workdir)
    assert len(names) == 6
    got = spark.sql("SELECT count(*) FROM landing_test.raw_sales").first()[0]
    assert got == spark.read.parquet(scale_dir("sf0.001") + "/raw_sales.parquet").count()


def test_mean_is_rounded_once(spark):
    from salesmart.functions.columns import rounded_mean
    # 19.55 over 247 rows is 0.079149...: rounding to six places first would give 0.0792.
    rows = spark.range(247).selectExpr("CAST(IF(id = 0, 7.25, 0.05) AS DECIMAL(5,2)) AS d", "CAST(-0.005 AS DECIMAL(5,3)) AS m")
    assert rows.agg(rounded_mean("d", 4).alias("d"), rounded_mean("m", 2).alias("m")).first() == (0.0791, -0.01)


def test_context_labels_have_one_row_for_each_key(spark):
    from salesmart.plans import measure_jobs
    labels = measure_jobs.report_context_labels(spark, scale_dir("sf0.001"))
    assert labels.count() == labels.select("year", "quarter", "region").distinct().count()
