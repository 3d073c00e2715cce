"""Daily revenue forecasts per product category, with a backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import conform

FORECAST = "category string, day date, kind string, actual decimal(25,2), forecast double"


def revenue_forecast(sales: DataFrame, products: DataFrame, days: int = 30, weeks: int = 12) -> DataFrame:
    """Revenue of the next ``days`` days, and of the last ``days`` days as it would have been forecast before them.

    A day's forecast is the category's mean revenue on the same weekday over the ``weeks`` weeks
    before the forecast starts, days without sales included.
    """
    daily = (sales.where("order_date IS NOT NULL").join(products.where("category IS NOT NULL").select("product_id", "category"), "product_id")
             .groupBy("category", F.col("order_date").alias("day")).agg(F.sum("total_amount").alias("revenue")))
    series = daily.groupBy("category").agg(F.min("day").alias("first")).crossJoin(F.broadcast(daily.agg(F.max("day").alias("last"))))  # one-row frame
    run = lambda kind, end: F.struct(F.lit(kind).alias("kind"), end.alias("end"))
    runs = series.select("category", "first", F.explode(F.array(
        run("backtest", F.date_sub("last", days)), run("forecast", F.col("last")))).alias("r")).select("category", "first", "r.*")
    start = F.least(F.greatest("first", F.date_sub("end", 7 * weeks - 1)), F.col("end"))
    known = runs.select("category", "kind", F.explode(F.sequence(start, "end")).alias("day")).join(daily, ["category", "day"], "left")
    means = known.groupBy("category", "kind", F.weekday("day").alias("weekday")).agg(
        (F.coalesce(F.sum("revenue"), F.lit(0)).cast("double") / F.count(F.lit(1))).alias("forecast"))  # an exact sum in any order
    wanted = runs.select("category", "kind", F.explode(F.sequence(F.date_add("end", 1), F.date_add("end", days))).alias("day")).withColumn(
        "weekday", F.weekday("day"))
    actual = F.when(F.col("kind") == "backtest", F.coalesce("revenue", F.lit(0)))
    out = wanted.join(means, ["category", "kind", "weekday"], "left").join(daily, ["category", "day"], "left").select(
        "category", "day", "kind", actual.alias("actual"), F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
    return conform(out, FORECAST)
