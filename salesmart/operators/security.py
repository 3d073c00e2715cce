"""Row and column security: the data a role may see.

Row filters are semi-joins against the dimension that carries the grant, so a
grant listed twice never repeats a line. These views shape a role's dataset;
they are not an access boundary against someone who can read the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.cleaning import SILVER_CTES
from salesmart.operators.marts import SALES_DENORMALIZED_SQL

VISIBLE_LINE_COLUMNS = ["order_id", "order_date", "customer_id", "product_id", "quantity",
                        "total_amount"]

# Columns a sales rep may not see: cost and everything derived from it.
REP_HIDDEN_COLUMNS = ("cost_amount", "profit", "unit_cost", "profit_margin")


@dataclass(frozen=True)
class RegionView:
    sales: DataFrame
    targets: DataFrame
    returns: DataFrame


def restrict_region(sales: DataFrame, customers: DataFrame, targets: DataFrame,
                    returns: DataFrame, region: str) -> RegionView:
    """A static regional role: its customers' lines, its targets, returns of visible orders."""
    members = customers.where(F.col("region") == region).select("customer_id", "region")
    visible = sales.join(members, "customer_id").select(*VISIBLE_LINE_COLUMNS, "region")
    return RegionView(
        sales=visible,
        targets=targets.where(F.col("region") == region),
        returns=returns.join(visible.select(F.col("order_id").alias("original_order_id")),
                             "original_order_id", "left_semi"))


def granted_regions(directory: DataFrame) -> DataFrame:
    """Distinct (email, region) grants: trimmed, non-empty entries; email matched case-blind."""
    return (directory.select(F.lower(F.trim("email")).alias("user_key"),
                             F.explode("regions").alias("region"))
            .select("user_key", F.trim("region").alias("region"))
            .where(F.col("region").isNotNull() & (F.col("region") != ""))
            .distinct())


def restrict_user(sales: DataFrame, customers: DataFrame, directory: DataFrame,
                  user: str) -> DataFrame:
    """Lines of customers whose region is granted to ``user``; unknown users see nothing."""
    grants = granted_regions(directory).where(F.col("user_key") == user.strip().lower())
    members = customers.join(grants.select("region"), "region", "left_semi").select(
        "customer_id", "region")
    return sales.join(members, "customer_id").select(*VISIBLE_LINE_COLUMNS, "region")


def restrict_rep(sales: DataFrame, reps: DataFrame, rep_name: str) -> DataFrame:
    """Lines booked under the rep ids that carry ``rep_name``."""
    ids = reps.where(F.col("rep_name") == rep_name).select("rep_id")
    return (sales.where(F.col("rep_id").isNotNull()).join(ids, "rep_id", "left_semi")
            .select("order_id", "order_date", "customer_id", "product_id", "rep_id", "quantity",
                    "total_amount"))


def hide_columns(df: DataFrame, hidden: tuple[str, ...] = REP_HIDDEN_COLUMNS) -> DataFrame:
    return df.drop(*[c for c in df.columns if c in hidden])


def require_visible(needed: list[str], hidden: tuple[str, ...] = REP_HIDDEN_COLUMNS) -> None:
    """Refuse a measure that needs a column the role may not see."""
    blocked = sorted(set(needed) & set(hidden))
    if blocked:
        raise PermissionError(f"columns not visible to this role: {', '.join(blocked)}")


def visible_revenue_by_user(sales: DataFrame, customers: DataFrame, directory: DataFrame) -> DataFrame:
    """Per directory email: granted regions and the orders and revenue they expose.

    Sales are reduced to one row per region before meeting the grants, and
    each order has exactly one customer region, so per-region order counts
    add up without double counting.
    """
    per_region = (sales.join(customers.select("customer_id", "region"), "customer_id")
                  .groupBy("region").agg(F.count_distinct("order_id").alias("orders"),
                                         F.sum("total_amount").alias("revenue")))
    grants = granted_regions(directory)
    exposed = (grants.join(per_region, "region", "left").groupBy("user_key")
               .agg(F.count(F.lit(1)).alias("granted_regions"),
                    F.coalesce(F.sum("orders"), F.lit(0)).alias("visible_orders"),
                    F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(25,2)")).alias("visible_revenue")))
    people = directory.select("email", F.lower(F.trim("email")).alias("user_key"))
    out = people.join(exposed, "user_key", "left").select(
        "email", F.coalesce("granted_regions", F.lit(0)).cast("int").alias("granted_regions"),
        F.coalesce("visible_orders", F.lit(0)).cast("bigint").alias("visible_orders"),
        F.coalesce("visible_revenue", F.lit(0).cast("decimal(25,2)")).cast("decimal(25,2)")
         .alias("visible_revenue"))
    return out


# Reference SQL (DuckDB dialect) for the security views, over the silver CTEs.
RESTRICT_BY_REGION_ROLE_SQL = SILVER_CTES + """
SELECT s.order_id, s.order_date, s.customer_id, s.product_id, s.quantity, s.total_amount, c.region
FROM clean_sales s JOIN clean_customers c USING (customer_id) WHERE c.region = 'Europe'"""

RESTRICT_BY_USER_GRANTS_SQL = SILVER_CTES + """, grants AS (
  SELECT DISTINCT trim(g) AS region FROM staff_directory, unnest(regions) AS u(g)
  WHERE lower(trim(email)) = 'persa.rena@corp.example' AND g IS NOT NULL AND trim(g) <> '')
SELECT s.order_id, s.order_date, s.customer_id, s.product_id, s.quantity, s.total_amount, c.region
FROM clean_sales s JOIN clean_customers c USING (customer_id) WHERE c.region IN (SELECT region FROM grants)"""

RESTRICT_TO_REP_SQL = SILVER_CTES + """
SELECT order_id, order_date, customer_id, product_id, rep_id, quantity, total_amount FROM clean_sales
WHERE rep_id IN (SELECT rep_id FROM clean_reps WHERE rep_name = 'Gaga Çokilin')"""

VISIBLE_REVENUE_BY_USER_SQL = SILVER_CTES + """, grants AS (
  SELECT DISTINCT lower(trim(email)) AS k, trim(g) AS region FROM staff_directory, unnest(regions) AS u(g)
  WHERE g IS NOT NULL AND trim(g) <> ''
), per_region AS (
  SELECT c.region, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue
  FROM clean_sales s JOIN clean_customers c USING (customer_id) GROUP BY 1
), per_user AS (
  SELECT g.k, count(*) AS granted_regions, coalesce(sum(orders), 0) AS visible_orders,
         coalesce(sum(revenue), 0) AS visible_revenue
  FROM grants g LEFT JOIN per_region r ON r.region = g.region GROUP BY 1)
SELECT d.email, CAST(coalesce(u.granted_regions, 0) AS INTEGER) AS granted_regions,
       CAST(coalesce(u.visible_orders, 0) AS BIGINT) AS visible_orders,
       CAST(coalesce(u.visible_revenue, 0) AS DECIMAL(25,2)) AS visible_revenue
FROM staff_directory d LEFT JOIN per_user u ON u.k = lower(trim(d.email))"""

HIDE_COST_COLUMNS_SQL = "SELECT * EXCLUDE (cost_amount, profit) FROM (" + SALES_DENORMALIZED_SQL + ")"
