"""The date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = "2023-01-01"
DEFAULT_END = "2025-06-30"


def build_calendar(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END,
                   fiscal_start_month: int = 7) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    The fiscal year begins in ``fiscal_start_month`` and is named for the
    calendar year in which it begins (with July: 2023-01-01 is FY2022, FQ3).
    """
    first = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - first).days + 1
    d = F.col("full_date")
    fiscal_year = F.when(F.month(d) >= fiscal_start_month, F.year(d)).otherwise(F.year(d) - 1)
    fiscal_quarter = F.floor(F.pmod(F.month(d) - fiscal_start_month, F.lit(12)) / 3) + 1
    return (spark.range(0, max(days, 0), numPartitions=1)
            .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("full_date"))
            .select(
                F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
                d,
                F.year(d).alias("year"),
                F.concat(F.lit("Q"), F.quarter(d)).alias("quarter"),
                F.month(d).alias("month"),
                F.date_format(d, "MMMM").alias("month_name"),
                F.date_format(d, "EEEE").alias("day_of_week"),
                F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).alias("is_weekend"),
                F.concat(F.lit("FY"), fiscal_year).alias("fiscal_year"),
                F.concat(F.lit("FQ"), fiscal_quarter.cast("int")).alias("fiscal_quarter"),
            ))


def enrich_calendar(calendar: DataFrame, holiday_months: tuple[int, ...] = (11, 12)) -> DataFrame:
    """Sort keys and labels for reports: month and weekday order, ``2023-01``, ``2023-Q1``."""
    d = F.col("full_date")
    return calendar.withColumns({
        "month_sort": F.month(d),
        "day_sort": F.weekday(d) + 1,
        "year_month": F.date_format(d, "yyyy-MM"),
        "year_quarter": F.concat(F.year(d), F.lit("-Q"), F.quarter(d)),
        "is_holiday_season": F.month(d).isin(*holiday_months),
    })
