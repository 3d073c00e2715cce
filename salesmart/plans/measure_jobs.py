"""Measure and time-intelligence jobs over a lakehouse root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import forecast, marts, measures, periods, reports, reviews
from salesmart.operators.evaluate import Star
from salesmart.plans.lakehouse import Lakehouse
from salesmart.plans.publish import write_table


def kpi_by_month_region_category(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return measures.kpi_by_month_region_category(lh.sales, lh.customers, lh.products)


def new_customers_by_month_category(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return measures.new_customers_by_month_category(lh.sales, lh.products)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return measures.customer_lifetime_value(lh.sales, lh.customers)


def product_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return measures.product_revenue_rank(lh.sales, lh.products)


def category_contribution(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return measures.category_contribution(lh.sales, lh.customers, lh.products)


def channel_contribution(spark: SparkSession, root: str) -> DataFrame:
    return measures.channel_contribution(Lakehouse(spark, root).sales)


def returns_by_month(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return measures.returns_by_month(lh.sales, lh.returns)


def target_achievement_status(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return measures.target_achievement_status(lh.targets, lh.sales, lh.customers, lh.products)


def report_context_labels(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return periods.report_context_labels(lh.sales, lh.customers, lh.products, lh.calendar)


def revenue_to_date(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return periods.revenue_to_date(lh.sales, lh.customers, lh.calendar)


def revenue_prior_periods(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return periods.revenue_prior_periods(lh.sales, lh.customers, lh.calendar)


def revenue_rolling_months(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return periods.revenue_rolling_months(lh.sales, lh.customers, lh.calendar)


def revenue_moving_average(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return periods.revenue_moving_average(lh.sales, lh.calendar)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return measures.top_categories(lh.sales, lh.products)


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    wide = marts.sales_denormalized(lh.sales, lh.customers, lh.products, lh.reps, lh.calendar)
    return reports.customer_order_history(wide)


def rep_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return measures.rep_leaderboard(lh.sales, lh.reps)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return measures.product_performance(lh.sales, lh.returns, lh.products)


def report_page_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Sum the sales for all pages in one scan, write the sums, and build the pages from them."""
    lh = Lakehouse(spark, root)
    sums = write_table(reports.page_sums(lh.sales, lh.customers, lh.products), "page_sums")
    return reports.report_page_datasets(sums, lh.returns, lh.products, lh.targets)


def _star(spark: SparkSession, root: str) -> Star:
    lh = Lakehouse(spark, root)
    return Star(lh.sales, lh.customers, lh.products, lh.reps, lh.calendar, lh.returns, lh.targets)


def quarterly_business_review(spark: SparkSession, root: str) -> DataFrame:
    return reviews.quarterly_business_review(_star(spark, root))


def sliced_sales_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reviews.sliced_sales_matrix(_star(spark, root))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return forecast.revenue_forecast(lh.sales, lh.products)
