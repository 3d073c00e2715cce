"""The gated sales load: check the feed, hold refused rows back, load the others, tell how it went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.columns import conform
from salesmart.operators import cleaning, feeds, gate
from salesmart.plans.load_jobs import SALES_PARTITIONS
from salesmart.session import fresh_dir
from salesmart.sources import files
from salesmart.sources.tables import table_path


def _notify(spark: SparkSession, out_root: str, rows_read: int, recipient: str | None, error: str | None = None) -> None:
    """One outbox row that tells whether the load went through."""
    outcome = "failed" if error else "succeeded"
    row = ("sales load", out_root, recipient, f"Sales load {outcome}: {rows_read:,} rows read", "High" if error else "Normal", error or "")
    spark.createDataFrame([row], feeds.OUTBOX).coalesce(1).write.mode("overwrite").parquet(f"{out_root}/outbox")


def hold_back(spark: SparkSession, raw: DataFrame, out_root: str) -> int:
    """Write refused sales rows to ``quarantine`` and, from the counts observed meanwhile, ``violations``; return the rows read."""
    seen, judged = Observation("sales gate"), gate.with_reasons(raw)
    counts = [F.count_if(F.array_contains("reasons", rule)).alias(rule) for rule in gate.refusal_rules()]
    judged.observe(seen, F.count(F.lit(1)).alias("rows_read"), *counts).where(F.size("reasons") > 0).write.mode("overwrite").parquet(
        f"{out_root}/quarantine")
    found = dict(seen.get)
    rows_read = found.pop("rows_read")
    spark.createDataFrame(list(found.items()), "rule string, violations long").coalesce(1).write.mode("overwrite").parquet(
        f"{out_root}/violations")
    return rows_read


def load_sales(spark: SparkSession, feed_path: str, out_root: str, recipient: str | None = None) -> DataFrame:
    """Load the good rows of a sales feed below ``out_root`` and return the refused ones.

    Writes ``quarantine`` and, from the counts that Spark observes during that write,
    ``violations`` with one row per rule; then ``fact_sales``, and one notification in ``outbox``.
    A feed with other columns than declared loads nothing and raises ``SchemaMismatch``.
    """
    rows_read = 0
    try:
        raw = spark.read.parquet(feed_path)
        gate.require_schema(raw.schema, schemas.struct(schemas.RAW_SALES))
        rows_read = hold_back(spark, raw, out_root)
        files.write_parquet(cleaning.clean_sales(raw), f"{out_root}/fact_sales", partition_by=SALES_PARTITIONS)
    except Exception as error:
        _notify(spark, out_root, rows_read, recipient, f"{type(error).__name__}: {error}"[:2000])
        raise
    _notify(spark, out_root, rows_read, recipient)
    return conform(spark.read.parquet(f"{out_root}/quarantine"), gate.QUARANTINE)


def gated_sales_load(spark: SparkSession, root: str) -> DataFrame:
    return load_sales(spark, table_path(root, "raw_sales"), fresh_dir(spark, "gated_load"))
