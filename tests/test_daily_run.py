"""The daily run: what it leaves behind, and how it stops."""

from __future__ import annotations

import os

from salesmart.operators import gate
from salesmart.plans import daily_run
from salesmart.plans.load_jobs import RAW_FEEDS
from salesmart.sources.tables import table_path
from tests.conftest import scale_dir


def _messages(spark, out_root):
    found = [spark.read.parquet(f"{out_root}/{run}/outbox").collect() for run in os.listdir(out_root) if os.path.isdir(f"{out_root}/{run}/outbox")]
    return [m for run in found for m in run]


def test_a_failed_run_leaves_published_tables_alone(spark, workdir):
    first = daily_run.run_day(spark, scale_dir("odd"), workdir, "daily_test").collect()
    assert [r.status for r in first] == ["Succeeded"] * 5
    sales = spark.table("daily_test.fact_sales")
    files, rows = sales.inputFiles(), sales.count()
    assert [m.subject for m in _messages(spark, workdir)] == [f"Daily run succeeded: {first[0].row_count:,} rows copied"]

    feeds = os.path.join(workdir, "feeds")
    for name in RAW_FEEDS:
        feed = spark.read.parquet(table_path(scale_dir("odd"), name))
        (feed.withColumnRenamed("reason", "why") if name == "raw_returns" else feed).write.parquet(f"{feeds}/{name}.parquet")
    failed = daily_run.run_day(spark, feeds, workdir, "daily_test").collect()
    assert [tuple(r)[1:] for r in failed] == [("copy", "Succeeded", first[0].row_count), ("validate", "Failed", None), ("transform", "Skipped", None),
                                              ("publish", "Skipped", None), ("notify", "Succeeded", 1)]
    (message,) = [m for m in _messages(spark, workdir) if m.importance == "High"]
    assert message.subject == "Daily run failed in step validate" and gate.SchemaMismatch.__name__ in message.body and "raw_returns" in message.body
    assert spark.table("daily_test.fact_sales").inputFiles() == files and spark.table("daily_test.vw_customer_rfm").count() and rows

    again = daily_run.run_day(spark, scale_dir("odd"), workdir, "daily_test").collect()
    assert again == first and spark.table("daily_test.fact_sales").count() == rows
