"""Exact global ordering without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. Here rows
are range-partitioned on the sort key and sorted within partitions; each row
gets its position from a per-partition count prefix (one small row per
partition, broadcast back). Positions are pinned by a reliable checkpoint in
the shared folder so a recomputed partition cannot renumber rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_positions(df: DataFrame, order_by: list[Column], name: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order_by``.

    ``order_by`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by)
                .sortWithinPartitions(*order_by)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    ranged = ranged.withColumns({
        "_part": F.shiftright("_mid", _LOCAL_BITS),
        "_local": F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)})
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_part", "_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_mid", "_part", "_local", "_offset"))


def ntile_from_position(pos: Column, total: Column, tiles: int) -> Column:
    """Tile of 1-based position ``pos`` among ``total`` rows, as SQL NTILE assigns it.

    With ``q, r = divmod(total, tiles)`` the first ``r`` tiles hold ``q + 1`` rows
    and the rest ``q``.
    """
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((pos - big - 1) / q) + 1).cast("int")


def global_ntile(df: DataFrame, order_by: list[Column], tiles: int, name: str) -> DataFrame:
    """``ntile(tiles)`` over the whole table, computed without one-task windows."""
    positioned = global_positions(df, order_by, "_pos")
    total = positioned.agg(F.count(F.lit(1)).alias("_total"))
    return (positioned.crossJoin(F.broadcast(total))  # one-row frame
            .withColumn(name, ntile_from_position(F.col("_pos"), F.col("_total"), tiles))
            .drop("_pos", "_total"))


def running_total_before(df: DataFrame, group_cols: list[str], order_cols: list[str],
                         weight: str, name: str, partitions: int | None = None) -> DataFrame:
    """``name``: sum of ``weight`` over the rows before each row within its group."""
    return running_totals_before(df, group_cols, order_cols, {name: weight}, partitions)


def running_totals_before(df: DataFrame, group_cols: list[str], order_cols: list[str],
                          weights: dict[str, str], partitions: int | None = None) -> DataFrame:
    """For each name in ``weights``, the sum of its column over the rows before each row within its group.

    Rows are range-partitioned on (group, order) and pinned by a checkpoint;
    each partition sums locally and a small table of per-partition group
    totals (about one row per partition and group boundary) supplies the
    offsets, so no single task sees a whole group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (df.repartitionByRange(n, *keys)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    before = lambda c, w: F.coalesce(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = Window.partitionBy("_part", *group_cols).orderBy(*order_cols)
    local = ranged.withColumns({f"_local_{name}": before(weight, rows) for name, weight in weights.items()})
    totals = ranged.groupBy("_part", *group_cols).agg(*[F.sum(weight).alias(f"_total_{name}") for name, weight in weights.items()])
    parts = Window.partitionBy(*group_cols).orderBy("_part")
    offsets = totals.select("_part", *group_cols, *[before(f"_total_{name}", parts).alias(f"_offset_{name}") for name in weights])
    # Offsets grow with the number of groups; adaptive execution picks the join by their size.
    return (local.join(offsets, ["_part", *group_cols])
            .withColumns({name: F.col(f"_offset_{name}") + F.col(f"_local_{name}") for name in weights})
            .drop("_part", *[f"_{x}_{name}" for name in weights for x in ("local", "offset")]))
