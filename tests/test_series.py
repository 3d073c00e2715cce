"""Forecasts and decompositions of many series at once."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart.operators import forecast, statistics
from salesmart.plans import measure_jobs
from salesmart.plans.lakehouse import Lakehouse
from tests.conftest import assert_same_rows, scale_dir


def test_forecast_beats_repeating_the_last_month(spark):
    root = scale_dir("sf0.01")
    rows = measure_jobs.revenue_forecast(spark, root).collect()
    lh = Lakehouse(spark, root)
    daily = {(r.category, r.order_date): float(r.v) for r in lh.sales.join(lh.products.select("product_id", "category"), "product_id")
             .groupBy("category", "order_date").agg(F.sum("total_amount").alias("v")).collect()}
    last = max(day for c, day in daily if c and day)
    kinds = defaultdict(list)
    for r in rows:
        kinds[r.category, r.kind].append(r)
        assert r.forecast >= 0 and (r.actual is None) == (r.kind == "forecast") == (r.day > last)
    assert all(len(x) == 30 for x in kinds.values()) and len(kinds) == 2 * len({c for c, _ in daily if c})
    tested = [r for r in rows if r.kind == "backtest"]
    assert all(float(r.actual) == pytest.approx(daily.get((r.category, r.day), 0)) for r in tested)
    error = sum(abs(r.forecast - float(r.actual)) for r in tested)
    assert error < sum(abs(daily.get((r.category, r.day - dt.timedelta(30)), 0) - float(r.actual)) for r in tested)


def test_backtest_ignores_later_lines(spark):
    lh = Lakehouse(spark, scale_dir("sf0.001"))
    tested = lambda sales: [tuple(r) for r in forecast.revenue_forecast(sales, lh.products).where("kind = 'backtest'").select("category", "day", "forecast").collect()]
    late = F.col("order_date") > F.lit("2025-05-31").cast("date")
    changed = lh.sales.withColumn("total_amount", F.when(late, F.col("total_amount") * 9).otherwise(F.col("total_amount")).cast("decimal(15,2)"))
    assert sorted(tested(lh.sales)) == sorted(tested(changed))


def test_each_series_is_decomposed_on_its_own(spark):
    start = dt.date(2024, 1, 1)
    rows = [(k, start + dt.timedelta(i), float((i * 7 + len(k or "x")) % 11 + i * scale)) for k, n, scale in (("a", 40, 1), ("bb", 25, 0), (None, 6, 2)) for i in range(n)]
    series = spark.createDataFrame(rows, "shop string, order_date date, revenue double")
    got = statistics.seasonal_decomposition(series, period=6, keys=("shop",))
    for shop in ("a", "bb", None):
        one = series.where(F.col("shop").eqNullSafe(F.lit(shop)))
        assert_same_rows(got.where(F.col("shop").eqNullSafe(F.lit(shop))).drop("shop"),
                         [tuple(r) for r in statistics.seasonal_decomposition(one, period=6).collect()])
