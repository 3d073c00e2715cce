"""Streaming jobs equal their batch counterparts, across restarts and re-delivered files."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import cleaning, runs
from salesmart.operators.dedupe import keep_first
from salesmart.plans.lakehouse import Lakehouse
from salesmart.streaming import monitors, sales_load
from tests.conftest import assert_same_rows, scale_dir


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _split_by_month(df, time_col, folder):
    months = sorted(r[0] for r in df.select(F.date_trunc("month", time_col)).distinct().collect()
                    if r[0] is not None)
    for i, m in enumerate(months):
        _land(df.where(F.date_trunc("month", time_col) == F.lit(m)), folder, f"part={i:04d}")
    return len(months)


def test_incremental_load_restart_and_replayed_files(spark, workdir):
    raw = Lakehouse(spark, scale_dir("odd")).raw("raw_sales")
    landing = os.path.join(workdir, "landing")
    table, ckpt = os.path.join(workdir, "fact"), os.path.join(workdir, "ckpt")
    early = raw.where(F.col("landed_at") < F.lit("2024-01-01").cast("timestamp"))
    late = raw.where(~(F.col("landed_at") < F.lit("2024-01-01").cast("timestamp")))
    n = _split_by_month(early, "landed_at", landing)
    first = sales_load.incremental_sales_load(spark, landing, table, ckpt)
    assert_same_rows(first, [tuple(r) for r in cleaning.clean_sales(early).collect()])
    # restart: new files arrive, one earlier file is delivered again under a new name
    _split_by_month(late, "landed_at", os.path.join(workdir, "late"))
    for name in os.listdir(os.path.join(workdir, "late")):
        shutil.copytree(os.path.join(workdir, "late", name), os.path.join(landing, f"z{name}"))
    shutil.copytree(os.path.join(landing, "part=0000"), os.path.join(landing, "redelivered"))
    final = sales_load.incremental_sales_load(spark, landing, table, ckpt)
    assert n > 1
    assert_same_rows(final, [tuple(r) for r in cleaning.clean_sales(raw).collect()])


def test_revenue_drop_alerts_equal_batch(spark, workdir):
    raw = Lakehouse(spark, scale_dir("sf0.001")).raw("raw_sales")
    landing = os.path.join(workdir, "landing")
    _split_by_month(raw, "landed_at", landing)
    got = sales_load.revenue_drop_alerts(spark, landing, os.path.join(workdir, "state"),
                                         os.path.join(workdir, "ckpt"), files_per_trigger=6,
                                         compact_every=2)
    clean = cleaning.clean_sales(raw).where(F.col("order_date").isNotNull())
    daily = clean.groupBy("order_date").agg(F.sum("total_amount").alias("revenue"),
                                            F.count(F.lit(1)).alias("line_count"))
    assert_same_rows(got, [tuple(r) for r in sales_load.drop_alerts(daily).collect()])


def test_a_batch_moves_daily_totals_by_what_changed(spark):
    line = {c: None for c in cleaning.SALES_TEXT} | {"customer_id": "C", "product_id": "P", "quantity": "1"}

    def version(order, day, amount, landed, batch):
        return (*(line | {"order_id": order, "order_date": day, "total_amount": amount}).values(), dt.datetime(2025, 1, landed), batch)

    versions = spark.createDataFrame([
        version("A", "2025-01-01", "10", 1, 0), version("A", "2025-01-02", "30", 2, 1),  # moves to another day
        version("B", "2025-01-01", "5", 3, 0), version("B", "2025-01-01", "7", 2, 1),    # an older version changes nothing
        version("C", "2025-01-01", "4", 1, 1), version("D", None, "9", 1, 1)],
        ", ".join(f"{c} string" for c in cleaning.SALES_TEXT) + ", landed_at timestamp, batch_id long")
    moved = {str(r.order_date): (float(r.revenue), r.line_count) for r in sales_load.daily_changes(versions, 1).collect()}
    assert moved == {"2025-01-01": (-6.0, 0), "2025-01-02": (30.0, 1)}


def test_run_incidents_equal_batch_windows(spark, workdir):
    payloads = Lakehouse(spark, scale_dir("sf0.001")).raw("run_payloads")
    landing = os.path.join(workdir, "landing")
    _split_by_month(payloads, "polled_at", landing)
    got = monitors.run_incidents_stream(spark, landing, os.path.join(workdir, "out"),
                                        os.path.join(workdir, "ckpt"), files_per_trigger=3)
    failed = monitors.failed_run_events(runs.parse_runs(payloads))
    first = keep_first(failed, ["run_id"], [F.col("polled_at").asc(), F.col("event_time").asc()])
    assert_same_rows(got, [tuple(r) for r in monitors.incidents_by_window(first).collect()])


def test_a_run_counts_in_the_window_of_its_first_failed_entry(spark, workdir):
    import json
    t = dt.datetime(2025, 3, 1, 9)
    # made-up runs for the test
    def poll(n, *ends):
        runs_seen = [{"runId": r, "pipelineName": "p", "status": "Failed", "runStart": None, "runEnd": f"2025-03-01T{at}:00Z"} for r, at in ends]
        return (n, t + dt.timedelta(minutes=30 * n), json.dumps({"value": runs_seen}))

    def land(polls, name):
        _land(spark.createDataFrame(polls, schemas.RUN_PAYLOADS), os.path.join(workdir, "landing"), name)
        got = monitors.run_incidents_stream(spark, os.path.join(workdir, "landing"), os.path.join(workdir, "out"), os.path.join(workdir, "ckpt"))
        return {r.window_start.strftime("%H:%M"): r.run_ids for r in got.collect()}

    assert land([poll(3, ("a", "10:10"), ("b", "10:20")), poll(2, ("a", "09:40"))], "one") == {"09:30": ["a"], "10:00": ["b"]}
    assert land([poll(4, ("a", "10:40")), poll(1, ("b", "09:50"))], "two") == {"09:30": ["a", "b"]}


def test_small_state_is_kept_in_few_partitions(spark, workdir):
    _land(Lakehouse(spark, scale_dir("sf0.001")).raw("run_payloads").limit(5), os.path.join(workdir, "landing"), "one")
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, "32")
    try:
        monitors.run_incidents_stream(spark, os.path.join(workdir, "landing"), os.path.join(workdir, "out"), os.path.join(workdir, "ckpt"))
        assert spark.conf.get(key) == "32"
    finally:
        spark.conf.set(key, usual)
    kept = [name for name in os.listdir(os.path.join(workdir, "ckpt", "state", "0")) if name.isdigit()]
    assert 0 < len(kept) <= spark.sparkContext.defaultParallelism


def test_reorder_stream_restart_repeats_nothing(spark, workdir):
    lh = Lakehouse(spark, scale_dir("sf0.001"))
    moves, items = lh.raw("stock_movements"), lh.raw("inventory")
    landing = os.path.join(workdir, "landing")
    _split_by_month(moves, "movement_date", landing)
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    monitors.reorder_stream(spark, landing, items, out, ckpt, files_per_trigger=4)
    shutil.copytree(os.path.join(landing, "part=0000"), os.path.join(landing, "again"))
    got = monitors.reorder_stream(spark, landing, items, out, ckpt)
    assert_same_rows(got, [tuple(r) for r in monitors.reorder_events(moves, items).collect()])


def test_compaction_keeps_the_fact_and_later_batches_merge(spark, workdir):
    raw = Lakehouse(spark, scale_dir("odd")).raw("raw_sales")
    landing, table, ckpt = (os.path.join(workdir, n) for n in ("landing", "fact", "ckpt"))
    cut = F.col("landed_at") < F.lit("2024-06-01").cast("timestamp")
    _split_by_month(raw.where(cut), "landed_at", landing)
    sales_load.incremental_sales_load(spark, landing, table, ckpt)
    assert sales_load.compact(spark, table) is not None
    assert_same_rows(sales_load.read_fact(spark, table),
                     [tuple(r) for r in cleaning.clean_sales(raw.where(cut)).collect()])
    _split_by_month(raw.where(~cut), "landed_at", os.path.join(landing, "later"))
    final = sales_load.incremental_sales_load(spark, landing, table, ckpt)
    assert_same_rows(final, [tuple(r) for r in cleaning.clean_sales(raw).collect()])


def _waiting(spark, ckpt):
    return {r.key.po_number for r in spark.read.format("statestore").load(ckpt).collect()}
