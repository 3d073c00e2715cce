"""Keep one row per key with a deterministic winner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order_by``.

    ``row_number() == 1`` lets Spark plan a partial window-group limit before
    the shuffle, so at most one row per key and input partition crosses the
    network; the exchange hashes on the key, which spreads hot values of other
    columns (a big customer) evenly.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def ascending_nulls_first(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]
