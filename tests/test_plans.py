"""Physical plans keep fact-sized work distributed and inside the JVM."""

from __future__ import annotations

import pytest

from salesmart.operators import marts, rfm
from salesmart.plans import analysis_jobs, measure_jobs, ops_jobs, star_jobs
from salesmart.plans.lakehouse import Lakehouse
from tests.conftest import scale_dir

def clean_sales(spark, root):
    return Lakehouse(spark, root).sales


def gold_monthly_summary(spark, root):
    lh = Lakehouse(spark, root)
    return marts.gold_monthly_summary(lh.sales, lh.customers, lh.products)


def customer_rfm(spark, root):
    lh = Lakehouse(spark, root)
    return rfm.customer_rfm(lh.sales, lh.customers)


FACT_QUERIES = [clean_sales, star_jobs.sales_denormalized, gold_monthly_summary, customer_rfm, measure_jobs.kpi_by_month_region_category,
                measure_jobs.rep_leaderboard, analysis_jobs.spearman_correlation,
                analysis_jobs.visible_revenue_by_user, ops_jobs.stock_ledger, ops_jobs.stock_reconciliation]  # silver and gold tables as they are built, before they are written


def _executed_plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


BOUNDED_INPUTS = ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "TakeOrderedAndProject")


@pytest.mark.parametrize("job", FACT_QUERIES, ids=[j.__name__ for j in FACT_QUERIES])
def test_single_partition_only_after_aggregation_and_no_python_on_facts(spark, job):
    """Rows meet in one partition only as aggregates (one row per partition or group)."""
    lines = _executed_plan(job(spark, scale_dir("sf0.001"))).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert any(b in lines[i + 1] for b in BOUNDED_INPUTS), "\n".join(lines[i:i + 3])
    plan = "\n".join(lines)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedupe_limits_before_the_shuffle(spark):
    plan = _executed_plan(Lakehouse(spark, scale_dir("sf0.001")).sales)
    assert plan.count("WindowGroupLimit") >= 2      # a partial limit before the exchange, a final one after


def test_pvalue_udf_runs_on_one_summary_row(spark):
    df = analysis_jobs.channel_order_value_welch(spark, scale_dir("sf0.001"))
    plan = _executed_plan(df)
    assert "ArrowEvalPython" in plan
    assert df.count() == 1


INVARIANT = [star_jobs.clean_sales, star_jobs.customer_rfm, ops_jobs.stock_ledger,
             ops_jobs.stock_reconciliation, analysis_jobs.spearman_correlation]


@pytest.mark.parametrize("job", INVARIANT, ids=[j.__name__ for j in INVARIANT])
def test_results_ignore_partitioning(spark, job):
    from tests.conftest import assert_same_rows
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [tuple(r) for r in job(spark, scale_dir("odd")).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        assert_same_rows(job(spark, scale_dir("odd")), one)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_prior_periods_read_the_sales_once(spark):
    plan = _executed_plan(measure_jobs.revenue_prior_periods(spark, scale_dir("sf0.001")))
    assert sum("FileScan parquet" in line and "order_id" in line for line in plan.split("Initial Plan")[0].splitlines()) == 1
