"""Security views and statistics jobs over a lakehouse root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import audits, baskets, clustering, explanations, marts, security, statistics
from salesmart.plans.lakehouse import Lakehouse
from salesmart.plans.publish import publish_view


def restrict_by_region_role(spark: SparkSession, root: str, region: str = "Europe") -> DataFrame:
    """The role's sales lines; views ``role_sales``, ``role_targets`` and ``role_returns`` hold all it may see."""
    lh = Lakehouse(spark, root)
    view = security.restrict_region(lh.sales, lh.customers, lh.targets, lh.returns, region)
    publish_view(view.targets, "role_targets")
    publish_view(view.returns, "role_returns")
    return publish_view(view.sales, "role_sales")


def restrict_by_user_grants(spark: SparkSession, root: str,
                            user: str = "persa.rena@corp.example") -> DataFrame:
    lh = Lakehouse(spark, root)
    return security.restrict_user(lh.sales, lh.customers, lh.raw("staff_directory"), user)


def restrict_to_rep(spark: SparkSession, root: str, user: str = "Gaga Çokilin") -> DataFrame:
    lh = Lakehouse(spark, root)
    return security.restrict_rep(lh.sales, lh.reps, user)


def hide_cost_columns(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    wide = marts.sales_denormalized(lh.sales, lh.customers, lh.products, lh.reps, lh.calendar)
    return security.hide_columns(wide)


def visible_revenue_by_user(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return security.visible_revenue_by_user(lh.sales, lh.customers, lh.raw("staff_directory"))


def pearson_correlation(spark: SparkSession, root: str) -> DataFrame:
    return statistics.pearson_correlation(Lakehouse(spark, root).sales)


def spearman_correlation(spark: SparkSession, root: str) -> DataFrame:
    return statistics.spearman_correlation(Lakehouse(spark, root).sales)


def channel_order_value_welch(spark: SparkSession, root: str) -> DataFrame:
    return statistics.channel_order_value_welch(Lakehouse(spark, root).sales)


def discount_margin_welch(spark: SparkSession, root: str) -> DataFrame:
    return statistics.discount_margin_welch(Lakehouse(spark, root).sales)


def seasonal_decomposition(spark: SparkSession, root: str) -> DataFrame:
    series = marts.daily_revenue_series(Lakehouse(spark, root).sales)
    return statistics.seasonal_decomposition(series)


def region_category_chi_square(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    lines = marts.sales_with_region_category(lh.sales, lh.customers, lh.products)
    return statistics.chi_square_independence(lines, "region", "category")


def rfm_standardized(spark: SparkSession, root: str) -> DataFrame:
    return clustering.rfm_standardized(Lakehouse(spark, root).sales)


def kmeans_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return clustering.kmeans_segments(rfm_standardized(spark, root))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    features = rfm_standardized(spark, root)
    return clustering.cluster_profile(clustering.kmeans_segments(features), features)


def elbow_curve(spark: SparkSession, root: str) -> DataFrame:
    return clustering.elbow_curve(rfm_standardized(spark, root))


def refund_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return audits.refund_reconciliation(lh.sales, lh.returns)


def vendor_spend(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return audits.vendor_spend(lh.raw("purchase_orders"), lh.raw("approval_responses"), lh.raw("staff_directory"))


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return audits.customer_retention_cohorts(Lakehouse(spark, root).sales)


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return explanations.revenue_bridge(lh.sales, lh.products)


def revenue_as_reported(spark: SparkSession, root: str) -> DataFrame:
    return explanations.revenue_as_reported(Lakehouse(spark, root).raw("raw_sales"))


def unmatched_keys(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return explanations.unmatched_keys(lh.sales, lh.returns, lh.customers, lh.products, lh.reps, lh.calendar)


def cross_sell_products(spark: SparkSession, root: str) -> DataFrame:
    return baskets.cross_sell_products(Lakehouse(spark, root).sales)
