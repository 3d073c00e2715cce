"""The whole daily run: copy, validate, transform, publish and notify, in this order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import feeds, gate
from salesmart.operators.cleaning import SILVER_CTES
from salesmart.plans import load_jobs
from salesmart.plans.gated_load import hold_back
from salesmart.plans.lakehouse import Lakehouse
from salesmart.session import fresh_dir
from salesmart.sources.tables import table_path

STEPS = "step_number int, step string, status string, row_count long"


def run_day(spark: SparkSession, raw_root: str, out_root: str, database: str = "sales", recipient: str | None = None) -> DataFrame:
    """Run the five steps over the delivered feeds and return one row for each: ``Succeeded``, ``Failed`` or ``Skipped``.

    Each run writes below a folder of its own in ``out_root``. The tables and views of ``database`` move to its files
    in the publishing step, so SQL users see the last good run until then, and still do after a failure. The first
    failed step ends the run; only the notification, a row in the run's ``outbox``, follows.
    """
    folder = f"{out_root}/{uuid.uuid4().hex}"
    silver = {name: f"{folder}/tables/{name}" for name in load_jobs.SILVER_TABLES}

    def copy() -> int:
        per_file = load_jobs.ingest_raw(spark, Lakehouse(spark, raw_root).raw("raw_sales"), f"{folder}/raw_zone")
        copied = per_file.agg(F.coalesce(F.sum("rows_copied"), F.lit(0))).first()[0]
        per_file.unpersist()
        return copied

    def validate() -> int:
        for feed in load_jobs.RAW_FEEDS:
            try:
                gate.require_schema(spark.read.parquet(table_path(raw_root, feed)).schema, schemas.struct(schemas.RAW_TABLES[feed]))
            except gate.SchemaMismatch as error:
                raise gate.SchemaMismatch(f"{feed}: {error}") from None
        hold_back(spark, spark.read.parquet(table_path(raw_root, "raw_sales")), folder)
        return spark.read.parquet(f"{folder}/quarantine").count()

    def transform() -> int:
        return load_jobs.run_medallion(spark, raw_root, f"{folder}/tables").agg(F.sum("row_count")).first()[0]

    def publish() -> int:
        return len(load_jobs.publish_catalog(spark, silver, f"{folder}/tables/gold_customer_rfm", out_root, database))

    rows, error = [], None
    for step in (copy, validate, transform, publish):
        count, status = None, "Skipped"
        if error is None:
            try:
                count, status = step(), "Succeeded"
            except Exception as raised:  # told in the notification
                error, status = f"{step.__name__}: {type(raised).__name__}: {raised}"[:2000], "Failed"
        rows.append((len(rows) + 1, step.__name__, status, count))
    subject = f"Daily run failed in step {error.split(':')[0]}" if error else f"Daily run succeeded: {rows[0][3]:,} rows copied"
    message = ("daily run", folder, recipient, subject, "High" if error else "Normal", error or "")
    spark.createDataFrame([message], feeds.OUTBOX).coalesce(1).write.parquet(f"{folder}/outbox")
    return spark.createDataFrame([*rows, (len(rows) + 1, "notify", "Succeeded", 1)], STEPS)


def daily_etl_run(spark: SparkSession, root: str) -> DataFrame:
    return run_day(spark, root, fresh_dir(spark, "daily_run"))


# Reference SQL (DuckDB dialect) for a run in which every step succeeds.
DAILY_ETL_RUN_SQL = SILVER_CTES + f"""
SELECT 1 AS step_number, 'copy' AS step, 'Succeeded' AS status, count(*) AS row_count FROM raw_sales
UNION ALL SELECT 2, 'validate', 'Succeeded', (SELECT count(*) FROM raw_sales) - (SELECT count(*) FROM s_valid)
UNION ALL SELECT 3, 'transform', 'Succeeded', sum(row_count) FROM ({load_jobs.MEDALLION_LOAD_SQL})
UNION ALL SELECT 4, 'publish', 'Succeeded', 12
UNION ALL SELECT 5, 'notify', 'Succeeded', 1"""
