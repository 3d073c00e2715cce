"""Jobs leave their results where others find them: tables, views, lists and messages."""

from __future__ import annotations

import pytest
from salesmart.plans import analysis_jobs, ops_jobs, star_jobs
from tests.conftest import scale_dir

TABLES = {"fact_sales": star_jobs.clean_sales, "dim_customers": star_jobs.clean_customers, "dim_products": star_jobs.clean_products,
          "fact_returns": star_jobs.clean_returns, "fact_targets": star_jobs.clean_targets, "dim_sales_reps": star_jobs.clean_reps,
          "gold_monthly_summary": star_jobs.gold_monthly_summary, "gold_customer_rfm": star_jobs.customer_rfm}
VIEWS = {"vw_sales_denormalized": star_jobs.sales_denormalized, "vw_returns_analysis": star_jobs.returns_analysis,
         "vw_target_vs_actual": star_jobs.target_vs_actual, "vw_monthly_summary": star_jobs.monthly_summary_view}


@pytest.mark.parametrize("name", TABLES)
def test_tables_are_written(spark, workdir, name):
    got = TABLES[name](spark, scale_dir("odd"), workdir)
    assert spark.read.parquet(f"{workdir}/{name}").count() == got.count() > 0


@pytest.mark.parametrize("name", VIEWS)
def test_views_are_registered(spark, name):
    got = VIEWS[name](spark, scale_dir("odd"))
    assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == got.count() > 0


def test_a_regional_role_sees_its_targets_and_returns_only(spark):
    sales = analysis_jobs.restrict_by_region_role(spark, scale_dir("sf0.001"), "Europe")
    assert [r.region for r in spark.table("role_targets").select("region").distinct().collect()] == ["Europe"]
    returns = spark.table("role_returns")
    assert returns.count() > 0 and returns.join(sales, returns.original_order_id == sales.order_id, "left_anti").count() == 0


def test_run_monitor_logs_other_runs_and_alerts_once_per_incident(spark, workdir):
    incidents = ops_jobs.run_failure_monitor(spark, scale_dir("sf0.001"), workdir)
    outbox = spark.read.parquet(f"{workdir}/outbox")
    assert sorted(r.ref for r in outbox.collect()) == sorted(str(r.poll_id) for r in incidents.collect()) != []
    assert {"Failed", "Cancelled"}.isdisjoint(r.status for r in spark.read.parquet(f"{workdir}/run_log").collect())


def test_reorders_mark_their_items(spark, workdir):
    requests = ops_jobs.reorder_requests(spark, scale_dir("sf0.001"), workdir)
    marked = spark.read.parquet(f"{workdir}/inventory").where("status = 'Reorder Pending'")
    assert {r.item_id for r in requests.collect()} == {r.item_id for r in marked.collect()} != set()


def test_weekly_report_has_a_summary_and_a_message(spark, workdir):
    rows = ops_jobs.weekly_sales_report(spark, scale_dir("sf0.001"), out_root=workdir)
    summary, message = (spark.read.parquet(f"{workdir}/{t}").first() for t in ("summary", "outbox"))
    assert summary.row_count == rows.count() > 0 and summary.revenue_text in message.body
