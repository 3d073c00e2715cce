"""Streaming run-failure incidents and reorder requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.columns import conform
from salesmart.operators import inventory, runs
from salesmart.operators.dedupe import keep_first
from salesmart.streaming.common import file_stream, read_batches, run_until_done, write_batch

INCIDENT_COLUMNS = ("window_start timestamp, window_end timestamp, failed_count bigint, "
                    "run_ids array<string>, priority string, status string")


def failed_run_events(runs_df: DataFrame) -> DataFrame:
    """Failed or cancelled entries with their event time: run end, else run start."""
    return (runs_df.where(runs.is_failed(F.col("status")))
            .select("run_id", F.coalesce("run_end", "run_start").alias("event_time"), "polled_at")
            .where(F.col("event_time").isNotNull()))


def incidents_by_window(failed: DataFrame, window: str = "30 minutes") -> DataFrame:
    """One incident per tumbling window (aligned to the hour) holding failed runs."""
    out = (failed.groupBy(F.window("event_time", window).alias("w"))
           .agg(F.count(F.lit(1)).alias("failed_count"),
                F.array_sort(F.collect_list("run_id")).alias("run_ids"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "failed_count", "run_ids", F.lit(runs.INCIDENT_PRIORITY).alias("priority"),
                   F.lit(runs.INCIDENT_STATUS).alias("status")))
    return conform(out, INCIDENT_COLUMNS)


FAILURE_COLUMNS = "run_id string, polled_at timestamp, event_time timestamp"


def run_incidents_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         lateness: str = "1 hour", files_per_trigger: int = 1) -> DataFrame:
    """Failed runs in 30-minute event-time windows; state is bounded by the watermark.

    A run counts once, in the window of its first failed entry by poll time. The stream keeps the
    first entry of each run in each window until the watermark passes that window. Every micro-batch
    writes those that changed into a folder of its own, so replays repeat nothing; the first of a
    run's entries over all windows is picked when they are read.
    """
    stream = file_stream(spark, landing_dir, schemas.RUN_PAYLOADS, files_per_trigger)
    failed = failed_run_events(runs.parse_runs(stream)).withWatermark("event_time", lateness)
    firsts = failed.groupBy(F.window("event_time", "30 minutes"), "run_id").agg(
        F.min(F.struct("polled_at", F.col("event_time").alias("at"))).alias("first")).select(
        "run_id", "first.polled_at", F.col("first.at").alias("event_time"))
    run_until_done(firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
                   .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{out_dir}/failures", batch_id)),
                   state_partitions=spark.sparkContext.defaultParallelism)
    found = read_batches(spark, f"{out_dir}/failures", FAILURE_COLUMNS)
    return incidents_by_window(keep_first(found, ["run_id"], [F.col("polled_at").asc(), F.col("event_time").asc()]))


REORDER_COLUMNS = ("movement_id bigint, item_id bigint, sku string, supplier string, new_stock int, "
                   "reorder_level int, status string")


def reorder_events(movements: DataFrame, items: DataFrame) -> DataFrame:
    """Movements that leave a known item at or below its reorder level."""
    inv = items.select("item_id", "sku", "supplier", "reorder_level")
    out = (movements.where(F.col("new_stock").isNotNull())
           .join(inv, F.col("product_id") == F.col("item_id"))
           .where(F.col("new_stock") <= F.col("reorder_level"))
           .withColumn("status", F.lit(inventory.REORDER_PENDING)))
    return conform(out, REORDER_COLUMNS)


def reorder_stream(spark: SparkSession, landing_dir: str, items: DataFrame, out_dir: str,
                   checkpoint_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Emit a purchase request per qualifying movement; a replayed batch overwrites itself."""
    stream = file_stream(spark, landing_dir, schemas.STOCK_MOVEMENTS, files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/requests", batch_id)

    run_until_done(reorder_events(stream, items).writeStream.foreachBatch(sink)
                   .option("checkpointLocation", checkpoint_dir))
    requests = read_batches(spark, f"{out_dir}/requests", REORDER_COLUMNS)
    # A file delivered twice under another name would repeat movements: keep one per id.
    return conform(keep_first(requests, ["movement_id"], [F.col("batch_id").asc()]), REORDER_COLUMNS)
