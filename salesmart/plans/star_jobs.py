"""Silver tables and marts of the sales star, each read from a lakehouse root.

Every function takes ``(spark, root)``, where ``root`` holds the landed feeds
as ``<name>.parquet``. Silver and gold tables are written below ``out_root``, by default a
new shared folder, and read back; views are registered by name; all else is a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import marts, rfm
from salesmart.plans.lakehouse import Lakehouse
from salesmart.plans.publish import publish_view, write_table


def clean_sales(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return write_table(Lakehouse(spark, root).sales, "fact_sales", out_root)


def clean_customers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return write_table(Lakehouse(spark, root).customers, "dim_customers", out_root)


def clean_products(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return write_table(Lakehouse(spark, root).products, "dim_products", out_root)


def clean_returns(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return write_table(Lakehouse(spark, root).returns, "fact_returns", out_root)


def clean_targets(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return write_table(Lakehouse(spark, root).targets, "fact_targets", out_root)


def clean_reps(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return write_table(Lakehouse(spark, root).reps, "dim_sales_reps", out_root)


def recompute_line_amounts(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return marts.recompute_line_amounts(lh.sales, lh.products)


def preview_rows(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Any ``n`` rows of the landed sales feed, unordered."""
    return Lakehouse(spark, root).raw("raw_sales").limit(n)


def sales_denormalized(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return publish_view(marts.sales_denormalized(lh.sales, lh.customers, lh.products, lh.reps, lh.calendar), "vw_sales_denormalized")


def sales_enriched_left(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return marts.sales_enriched_left(lh.sales, lh.customers, lh.products)


def returns_analysis(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return publish_view(marts.returns_analysis(lh.returns, lh.products, lh.calendar), "vw_returns_analysis")


def target_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return publish_view(marts.target_vs_actual(lh.targets, lh.sales, lh.customers, lh.products), "vw_target_vs_actual")


def gold_monthly_summary(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    lh = Lakehouse(spark, root)
    return write_table(marts.gold_monthly_summary(lh.sales, lh.customers, lh.products), "gold_monthly_summary", out_root)


def monthly_summary_view(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return publish_view(marts.monthly_summary_view(lh.sales, lh.customers, lh.products, lh.calendar), "vw_monthly_summary")


def monthly_revenue_ranked(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_revenue_ranked(sales_enriched_left(spark, root))


def customer_rfm(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    lh = Lakehouse(spark, root)
    return write_table(rfm.customer_rfm(lh.sales, lh.customers), "gold_customer_rfm", out_root)


def discount_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return marts.discount_effectiveness(Lakehouse(spark, root).sales)


def region_category_crosstab(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return marts.region_category_crosstab(lh.sales, lh.customers, lh.products)


def monthly_region_trend(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_region_trend(sales_enriched_left(spark, root))


def daily_revenue_series(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_revenue_series(Lakehouse(spark, root).sales)


def daily_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_revenue_summary(daily_revenue_series(spark, root))
