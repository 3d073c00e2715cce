"""Incremental sales load and daily revenue-drop alerts over landed sales files.

The sales fact is kept as a change log: each micro-batch writes its cleaned,
valid lines to its own folder (overwritten on replay), and the fact is the
winning version per order id across the log, by the rule of the batch
cleaning (latest landing, then the trimmed text). Reading the fact therefore
gives exactly the batch result whatever the batch boundaries, restarts or
re-delivered files.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.columns import conform, parse_decimal, strict_date, trim_all
from salesmart.operators import cleaning
from salesmart.operators.dedupe import ascending_nulls_first, keep_first
from salesmart.streaming.common import (
    file_stream, read_batches, run_until_done, write_batch)

CHANGE_SCHEMA = schemas.RAW_SALES


def valid_changes(batch: DataFrame) -> DataFrame:
    """Trimmed, valid sales lines of one batch; invalid rows never replace a version."""
    trimmed = trim_all(batch.select(*cleaning.SALES_TEXT, "landed_at"), cleaning.SALES_TEXT)
    return trimmed.where(cleaning.valid_sales_line())


def _latest_compaction(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    """Highest batch id folded into a compacted snapshot (below ``below`` if given), if any."""
    snapshots = read_batches(spark, f"{table_dir}/compacted", CHANGE_SCHEMA, below)
    return snapshots.agg(F.max("batch_id")).first()[0]


def _versions(spark: SparkSession, table_dir: str, upto_batch: int) -> DataFrame:
    """Change rows up to ``upto_batch``: the latest earlier snapshot plus the batches after it."""
    changes = read_batches(spark, f"{table_dir}/changes", CHANGE_SCHEMA, upto_batch + 1)
    snap = _latest_compaction(spark, table_dir, below=upto_batch)
    if snap is None:
        return changes
    snapshot = read_batches(spark, f"{table_dir}/compacted", CHANGE_SCHEMA).where(F.col("batch_id") == snap)
    return snapshot.unionByName(changes.where(F.col("batch_id") > snap))


def read_fact(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The sales fact: the winning version per order id over the change log.

    When a compacted snapshot exists, only it and the batches after it are
    read; older batch folders are pruned by their batch id.
    """
    upto = _latest_compaction(spark, table_dir) if before is None else None
    changes = read_batches(spark, f"{table_dir}/changes", CHANGE_SCHEMA, before)
    if upto is not None:
        snapshot = read_batches(spark, f"{table_dir}/compacted", CHANGE_SCHEMA).where(F.col("batch_id") == upto)
        changes = snapshot.unionByName(changes.where(F.col("batch_id") > upto))
    return cleaning.clean_sales(changes.drop("batch_id"))


def compact(spark: SparkSession, table_dir: str) -> int | None:
    """Fold every batch written so far into one snapshot of winning versions.

    The snapshot keeps the winners' trimmed text, so later batches merge with
    it by the same rule. It is written to its own new folder, named by the
    last batch it covers; nothing is deleted.
    """
    last = read_batches(spark, f"{table_dir}/changes", CHANGE_SCHEMA).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return compact_upto(spark, table_dir, last)


def compact_upto(spark: SparkSession, table_dir: str, last: int) -> int:
    """Write the winning versions of batches up to ``last`` as the snapshot named ``last``."""
    winners = keep_first(_versions(spark, table_dir, last).drop("batch_id"), ["order_id"],
                         [F.col("landed_at").desc()] + ascending_nulls_first(cleaning.SALES_TEXT))
    write_batch(winners, f"{table_dir}/compacted", last)
    return last


def incremental_sales_load(spark: SparkSession, landing_dir: str, table_dir: str,
                           checkpoint_dir: str, files_per_trigger: int = 4) -> DataFrame:
    """Load newly landed files into the change log; return the fact after the run."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(valid_changes(batch), f"{table_dir}/changes", batch_id)

    stream = file_stream(spark, landing_dir, schemas.RAW_SALES, files_per_trigger)
    run_until_done(stream.writeStream.foreachBatch(upsert)
                   .option("checkpointLocation", checkpoint_dir))
    return read_fact(spark, table_dir)


DAILY_SCHEMA = "order_date date, revenue decimal(25,2), line_count bigint"


def daily_changes(versions: DataFrame, batch_id: int) -> DataFrame:
    """How a batch moves the daily totals: versions that win with it, less those that won before.

    Both winners of an order are found in one pass, and only rows that move a total are typed.
    """
    first = Window.partitionBy("order_id").orderBy(F.col("landed_at").desc(), *ascending_nulls_first(cleaning.SALES_TEXT))
    first_of_side = Window.partitionBy("order_id", "_before").orderBy(
        F.col("landed_at").desc(), *ascending_nulls_first(cleaning.SALES_TEXT))
    ranked = versions.withColumn("_before", F.col("batch_id") < batch_id).withColumns(
        {"_wins": F.row_number().over(first) == 1, "_won": F.col("_before") & (F.row_number().over(first_of_side) == 1)})
    moved = ranked.where(F.col("_wins") != F.col("_won")).select(
        strict_date("order_date").alias("order_date"), parse_decimal("total_amount", 15, 2).alias("amount"),
        F.when(F.col("_wins"), 1).otherwise(-1).alias("sign"))
    return (moved.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.sum(F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount"))).alias("revenue"),
                 F.sum("sign").alias("line_count")))


def drop_alerts(daily: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Days whose revenue fell more than ``threshold`` below the previous day's.

    Days between the first and last day with lines count as 0. The daily
    table has one row per day, so its window is bounded by the calendar.
    """
    active = daily.where(F.col("line_count") > 0)
    bounds = active.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    days = spine.join(active.select("order_date", "revenue"), "order_date", "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0).cast("decimal(25,2)")))
    prev = F.lag("revenue").over(Window.orderBy("order_date"))
    out = (days.withColumn("previous_revenue", prev)
           .where((F.col("previous_revenue") > 0)
                  & (F.col("revenue") < F.col("previous_revenue") * F.lit(1 - Decimal(str(threshold)))))
           .withColumn("drop_pct", 1 - F.col("revenue").cast("double")
                       / F.col("previous_revenue").cast("double")))
    return conform(out, "order_date date, revenue decimal(25,2), previous_revenue decimal(25,2), "
                        "drop_pct double")


def revenue_drop_alerts(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                        threshold: float = 0.15, files_per_trigger: int = 4,
                        compact_every: int = 16) -> DataFrame:
    """Keep daily totals across micro-batches and restarts; alert on drops.

    Each batch appends its valid lines to the change log, then moves the daily
    totals by the difference between the new and the previous winning
    versions of the order ids it touched; only those orders' versions are
    read. Daily totals are versioned per batch, so a replayed batch rebuilds
    its version from the one before it. Every ``compact_every`` batches the
    change log is folded into a snapshot, so the versions read per batch are
    bounded by the snapshot plus the batches since.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        changes_root = f"{state_dir}/changes"
        write_batch(valid_changes(batch), changes_root, batch_id)
        log = _versions(spark, state_dir, batch_id)
        touched = (read_batches(spark, changes_root, CHANGE_SCHEMA).where(F.col("batch_id") == batch_id)
                   .select("order_id").distinct())
        versions = log.join(touched, "order_id", "left_semi")
        previous = read_batches(spark, f"{state_dir}/daily", DAILY_SCHEMA)
        last = previous.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        base = (previous.where(F.col("batch_id") == last).drop("batch_id") if last is not None
                else spark.createDataFrame([], DAILY_SCHEMA))
        totals = (base.unionByName(daily_changes(versions, batch_id)).groupBy("order_date")
                  .agg(F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count")))
        write_batch(conform(totals, DAILY_SCHEMA), f"{state_dir}/daily", batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact_upto(spark, state_dir, batch_id)

    stream = file_stream(spark, landing_dir, schemas.RAW_SALES, files_per_trigger)
    run_until_done(stream.writeStream.foreachBatch(update)
                   .option("checkpointLocation", checkpoint_dir))
    daily = read_batches(spark, f"{state_dir}/daily", DAILY_SCHEMA)
    latest = daily.agg(F.max("batch_id")).first()[0]
    return drop_alerts(daily.where(F.col("batch_id") == latest).drop("batch_id"), threshold)
