"""Reports that put measures of several kinds side by side: the quarterly review and the sliced matrix."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import conform
from salesmart.operators.cleaning import SILVER_CTES
from salesmart.operators.evaluate import Star, evaluate

REVIEW = ("year int, quarter int, region string, revenue decimal(38,4), gross_margin double, orders bigint, customers bigint, "
          "new_customers bigint, top_product_revenue decimal(38,4), revenue_ytd decimal(38,4), revenue_prev_year decimal(38,4), "
          "yoy_growth double, target_revenue decimal(25,2), achievement_rate double")
MEASURES = {
    "revenue": "Total Revenue", "gross_margin": "Gross Margin %", "orders": "Total Orders", "customers": "Total Customers",
    "new_customers": "New Customers", "top_product_revenue": "Top Product Revenue", "revenue_ytd": "Revenue YTD",
    "revenue_prev_year": "Revenue Previous Year", "yoy_growth": "Revenue YoY Growth", "target_revenue": "Target Revenue",
    "achievement_rate": "Target Achievement Rate",
}


def quarterly_business_review(star: Star) -> DataFrame:
    """One row per quarter and customer region with sales or targets; what is missing counts as 0."""
    targets = star.targets.where("year IS NOT NULL AND month BETWEEN 1 AND 12")
    quarters = targets.select(F.trunc(F.make_date("year", "month", F.lit(1)), "quarter").alias("first")).distinct()
    days = quarters.select(F.explode(F.sequence("first", F.last_day(F.add_months("first", 2)))).alias("full_date"))
    later = days.join(star.calendar, "full_date", "left_anti").select(  # targets may reach beyond the calendar
        "full_date", F.year("full_date").alias("year"), F.date_format("full_date", "'Q'q").alias("quarter"), F.month("full_date").alias("month"))
    dated = replace(star, sales=star.sales.where("order_date IS NOT NULL"), targets=targets,
                    calendar=star.calendar.unionByName(later, allowMissingColumns=True))
    cells = evaluate(dated, [*MEASURES.values(), "Target Count"], by=["year", "quarter", "region"])
    rows = cells.where((F.col("Total Orders") > 0) | (F.col("Target Count") > 0))
    return conform(rows.select("year", F.substring("quarter", 2, 1).alias("quarter"), "region",
                               *[F.coalesce(F.col(f"`{m}`"), F.lit(0)).alias(c) for c, m in MEASURES.items()]), REVIEW)


MATRIX = ("month int, category string, revenue decimal(38,4), revenue_prev_year decimal(38,4), revenue_ytd decimal(38,4), "
          "new_customers bigint, category_contribution double, channel_contribution double, target_revenue decimal(25,2), "
          "achievement_rate double, total_returns bigint")
MATRIX_MEASURES = {
    "revenue": "Total Revenue", "revenue_prev_year": "Revenue Previous Year", "revenue_ytd": "Revenue YTD", "new_customers": "New Customers",
    "category_contribution": "Category Contribution %", "channel_contribution": "Channel Contribution %", "target_revenue": "Target Revenue",
    "achievement_rate": "Target Achievement Rate", "total_returns": "Total Returns",
}


def sliced_sales_matrix(star: Star, year: int = 2024, region: str = "Europe", channel: str = "Online",
                        categories: tuple[str, ...] = ("Electronics", "Furniture")) -> DataFrame:
    """Every month of a year by category under the page's slicers; each measure keeps or drops them by its own rule."""
    slicers = {"year": year, "region": region, "channel": channel, "category": list(categories)}
    cells = evaluate(star, list(MATRIX_MEASURES.values()), by=["month", "category"], filters=slicers)
    spark = star.sales.sparkSession
    grid = spark.createDataFrame([(m, c) for m in range(1, 13) for c in dict.fromkeys(categories)], "month int, category string")
    return conform(grid.join(cells, ["month", "category"], "left").select("month", "category", *[
        F.coalesce(F.col(f"`{m}`"), F.lit(0)).alias(c) for c, m in MATRIX_MEASURES.items()]), MATRIX)


# Reference SQL (DuckDB dialect).
SLICED_SALES_MATRIX_SQL = SILVER_CTES + """, lines AS (
  SELECT s.order_date, s.customer_id, s.channel, p.category, s.quantity * s.unit_price * (1 - s.discount_pct) AS revenue
  FROM clean_sales s JOIN clean_customers c USING (customer_id) LEFT JOIN clean_products p USING (product_id)
  WHERE c.region = 'Europe' AND s.order_date IS NOT NULL
), online AS (SELECT * FROM lines WHERE channel = 'Online'),
grid AS (SELECT CAST(m AS INTEGER) AS month, category FROM range(1, 13) AS r(m), (VALUES ('Electronics'), ('Furniture')) AS v(category)),
firsts AS (SELECT category, customer_id, min(order_date) AS first FROM online GROUP BY ALL),
cells AS (
  SELECT month, category,
    coalesce((SELECT sum(revenue) FROM online o WHERE o.category = g.category AND year(order_date) = 2024 AND month(order_date) = g.month), 0) AS revenue,
    coalesce((SELECT sum(revenue) FROM online o WHERE o.category = g.category AND year(order_date) = 2023 AND month(order_date) = g.month), 0) AS before,
    coalesce((SELECT sum(revenue) FROM online o WHERE o.category = g.category AND year(order_date) = 2024 AND month(order_date) <= g.month), 0) AS ytd,
    (SELECT count(*) FROM firsts f WHERE f.category = g.category AND year(first) = 2024 AND month(first) = g.month) AS new_customers,
    (SELECT sum(revenue) FROM online o WHERE year(order_date) = 2024 AND month(order_date) = g.month) AS all_categories,
    (SELECT sum(revenue) FROM lines o WHERE o.category = g.category AND year(order_date) = 2024 AND month(order_date) = g.month) AS all_channels,
    coalesce((SELECT sum(target_revenue) FROM clean_targets t WHERE t.category = g.category AND region = 'Europe' AND year = 2024 AND t.month = g.month), 0)
      AS target,
    (SELECT count(*) FROM clean_returns r JOIN clean_products p USING (product_id)
     WHERE p.category = g.category AND year(return_date) = 2024 AND month(return_date) = g.month) AS returns
  FROM grid g)
SELECT month, category, revenue, before, ytd, new_customers,
       CASE WHEN coalesce(all_categories, 0) = 0 THEN 0 ELSE CAST(revenue AS DOUBLE) / all_categories END,
       CASE WHEN coalesce(all_channels, 0) = 0 THEN 0 ELSE CAST(revenue AS DOUBLE) / all_channels END,
       target, CASE WHEN target = 0 THEN 0 ELSE CAST(revenue AS DOUBLE) / target END, returns
FROM cells"""

QUARTERLY_BUSINESS_REVIEW_SQL = SILVER_CTES + """, lines AS (
  SELECT year(s.order_date) AS year, quarter(s.order_date) AS quarter, c.region, s.order_id, s.customer_id, s.order_date, p.product_name,
         s.quantity * s.unit_price * (1 - s.discount_pct) AS revenue, s.quantity * p.unit_cost AS cost
  FROM clean_sales s LEFT JOIN clean_customers c USING (customer_id) LEFT JOIN clean_products p USING (product_id)
  WHERE s.order_date IS NOT NULL
), sold AS (
  SELECT year, quarter, region, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cost), 0) AS cost, count(DISTINCT order_id) AS orders,
         count(DISTINCT customer_id) AS customers
  FROM lines GROUP BY ALL
), aims AS (
  SELECT year, (month - 1) // 3 + 1 AS quarter, region, sum(target_revenue) AS target
  FROM clean_targets WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL
), cells AS (SELECT year, quarter, region FROM sold UNION SELECT year, quarter, region FROM aims),
firsts AS (
  SELECT year(first) AS year, quarter(first) AS quarter, region, count(*) AS n
  FROM (SELECT customer_id, any_value(region) AS region, min(order_date) AS first FROM lines GROUP BY 1) GROUP BY ALL
), tops AS (
  SELECT year, quarter, region, max(revenue) AS top
  FROM (SELECT year, quarter, region, product_name, sum(revenue) AS revenue FROM lines WHERE product_name IS NOT NULL GROUP BY ALL) GROUP BY ALL
), joined AS (
  SELECT x.*, coalesce(s.revenue, 0) AS revenue, s.cost, coalesce(s.orders, 0) AS orders, coalesce(s.customers, 0) AS customers,
         coalesce(f.n, 0) AS new_customers, coalesce(t.top, 0) AS top,
         coalesce((SELECT sum(revenue) FROM sold y WHERE y.region IS NOT DISTINCT FROM x.region AND y.year = x.year AND y.quarter <= x.quarter), 0) AS ytd,
         coalesce((SELECT sum(revenue) FROM sold y WHERE y.region IS NOT DISTINCT FROM x.region AND y.year = x.year - 1 AND y.quarter = x.quarter), 0)
           AS before, coalesce(a.target, 0) AS target
  FROM cells x
  LEFT JOIN sold s ON s.year = x.year AND s.quarter = x.quarter AND s.region IS NOT DISTINCT FROM x.region
  LEFT JOIN firsts f ON f.year = x.year AND f.quarter = x.quarter AND f.region IS NOT DISTINCT FROM x.region
  LEFT JOIN tops t ON t.year = x.year AND t.quarter = x.quarter AND t.region IS NOT DISTINCT FROM x.region
  LEFT JOIN aims a ON a.year = x.year AND a.quarter = x.quarter AND a.region IS NOT DISTINCT FROM x.region)
SELECT year, quarter, region, revenue, CASE WHEN revenue = 0 THEN 0 ELSE CAST(revenue - cost AS DOUBLE) / revenue END AS gross_margin,
       orders, customers, new_customers, top, ytd, before,
       CASE WHEN before = 0 THEN 0 ELSE CAST(revenue - before AS DOUBLE) / before END AS yoy_growth, target,
       CASE WHEN target = 0 THEN 0 ELSE CAST(revenue AS DOUBLE) / target END AS achievement_rate
FROM joined"""
