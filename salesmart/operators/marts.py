"""Curated marts: wide views, monthly summaries, target comparison, series.

Facts are aggregated before they meet other facts, and dimensions are joined
on their keys. Dimension sides are small after cleaning; adaptive execution
turns those joins into broadcasts from runtime sizes and keeps sort-merge
joins (with skew splitting) when a dimension outgrows the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import conform, rounded_mean
from salesmart.operators.cleaning import SILVER_CTES

SUMMARY_GRAIN = ["year", "month", "region", "category"]


def sales_denormalized(sales: DataFrame, customers: DataFrame, products: DataFrame,
                       reps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each sales line with customer, product, rep and calendar attributes (inner joins)."""
    s = sales.alias("s")
    c = customers.select("customer_id", "customer_name", "segment", "region", "country")
    p = products.select("product_id", "product_name", "category", "sub_category")
    r = reps.select("rep_id", F.col("rep_name").alias("sales_rep"))
    d = calendar.select(F.col("full_date").alias("order_date"), "year", "quarter", "month",
                        "month_name", "fiscal_year", "fiscal_quarter")
    wide = (s.join(c, "customer_id").join(p, "product_id").join(r, "rep_id")
             .join(F.broadcast(d), "order_date"))
    return wide.select(
        "order_id", "order_date", "ship_date", "shipping_days",
        "customer_id", "customer_name", "segment", "region", "country",
        "product_id", "product_name", "category", "sub_category",
        "rep_id", "sales_rep", "channel", "payment_method", "quantity", "unit_price",
        "discount_pct", "total_amount", "cost_amount", "profit",
        "year", "quarter", "month", "month_name", "fiscal_year", "fiscal_quarter")


def sales_enriched_left(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every sales line with customer and product attributes where known."""
    c = customers.select("customer_id", "customer_name", "segment", "region", "country")
    p = products.select("product_id", "product_name", "category", "sub_category", "unit_cost",
                        F.col("unit_price").alias("unit_price_prod"))
    return sales.join(c, "customer_id", "left").join(p, "product_id", "left").select(
        *sales.columns, "customer_name", "segment", "region", "country",
        "product_name", "category", "sub_category", "unit_cost", "unit_price_prod")


def sales_with_region_category(sales: DataFrame, customers: DataFrame, products: DataFrame,
                               how: str = "inner") -> DataFrame:
    """Sales lines with the customer's region and the product's category."""
    return (sales.join(customers.select("customer_id", "region"), "customer_id", how)
                 .join(products.select("product_id", "category"), "product_id", how))


def returns_analysis(returns: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    p = products.select("product_id", "product_name", "category", "sub_category")
    d = calendar.select(F.col("full_date").alias("return_date"),
                        F.col("year").alias("return_year"), F.col("month").alias("return_month"))
    return (returns.join(p, "product_id").join(F.broadcast(d), "return_date")
            .select("return_id", "original_order_id", "return_date", "product_name", "category",
                    "sub_category", F.col("quantity").alias("return_quantity"),
                    F.col("reason").alias("return_reason"), "refund_amount",
                    "return_year", "return_month"))


def gold_monthly_summary(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales by customer region and product category (no calendar join)."""
    lines = sales_with_region_category(sales, customers, products)
    out = (lines.groupBy(F.col("order_year").alias("year"), F.col("order_month").alias("month"),
                         "region", "category")
           .agg(F.count_distinct("order_id").alias("total_orders"),
                F.count_distinct("customer_id").alias("unique_customers"),
                F.sum("quantity").alias("total_quantity"),
                F.sum("total_amount").alias("total_revenue"),
                F.sum("cost_amount").alias("total_cost"),
                F.round(F.sum("profit"), 2).alias("total_profit"),
                rounded_mean("discount_pct", 4).alias("avg_discount")))
    return conform(out, "year int, month int, region string, category string, total_orders bigint, "
                        "unique_customers bigint, total_quantity bigint, total_revenue decimal(25,2), "
                        "total_cost decimal(25,2), total_profit decimal(25,2), avg_discount double")


def monthly_summary_view(sales: DataFrame, customers: DataFrame, products: DataFrame,
                         calendar: DataFrame) -> DataFrame:
    """Monthly summary joined to the calendar, unrounded, with average order value."""
    lines = sales_with_region_category(sales, customers, products)
    d = calendar.select(F.col("full_date").alias("order_date"), "year", "month", "month_name",
                        "quarter")
    out = (lines.join(F.broadcast(d), "order_date")
           .groupBy("year", "month", "month_name", "quarter", "region", "category")
           .agg(F.count_distinct("order_id").alias("total_orders"),
                F.count_distinct("customer_id").alias("unique_customers"),
                F.sum("quantity").alias("total_quantity"),
                F.sum("total_amount").alias("total_revenue"),
                F.sum("cost_amount").alias("total_cost"),
                F.sum("profit").alias("total_profit"),
                F.avg(F.col("discount_pct").cast("double")).alias("avg_discount"))
           .withColumn("avg_order_value",
                       F.col("total_revenue").cast("double") / F.col("total_orders")))
    return conform(out, "year int, month int, month_name string, quarter string, region string, "
                        "category string, total_orders bigint, unique_customers bigint, "
                        "total_quantity bigint, total_revenue decimal(25,2), total_cost decimal(25,2), "
                        "total_profit decimal(25,2), avg_discount double, avg_order_value double")


def monthly_revenue_ranked(enriched: DataFrame) -> DataFrame:
    """Monthly revenue by region and category, biggest revenue first within a month."""
    out = (enriched.groupBy(F.col("order_year").alias("year"), F.col("order_month").alias("month"),
                            "region", "category")
           .agg(F.count(F.lit(1)).alias("line_count"),
                F.sum("total_amount").alias("revenue"),
                F.sum("profit").alias("profit"),
                F.avg(F.col("discount_pct").cast("double")).alias("avg_discount")))
    out = conform(out, "year int, month int, region string, category string, line_count bigint, "
                       "revenue decimal(25,2), profit decimal(25,2), avg_discount double")
    return out.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(),
                       F.col("revenue").desc_nulls_last(), F.col("region").asc_nulls_first(),
                       F.col("category").asc_nulls_first())


def curated_monthly_summary(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders, revenue and profit by month, region and category."""
    lines = sales_with_region_category(sales, customers, products)
    out = (lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                         "region", "category")
           .agg(F.count_distinct("order_id").alias("order_count"),
                F.sum("total_amount").alias("revenue"), F.sum("profit").alias("profit")))
    return conform(out, "year int, month int, region string, category string, order_count bigint, "
                        "revenue decimal(25,2), profit decimal(25,2)")


def target_vs_actual(targets: DataFrame, sales: DataFrame, customers: DataFrame,
                     products: DataFrame) -> DataFrame:
    """Each target row against actual revenue and orders of its month, region and category."""
    actuals = (sales_with_region_category(sales, customers, products)
               .groupBy(F.col("order_year").alias("year"), F.col("order_month").alias("month"),
                        "region", "category")
               .agg(F.sum("total_amount").alias("actual_revenue"),
                    F.count_distinct("order_id").alias("actual_orders")))
    joined = targets.join(actuals, SUMMARY_GRAIN, "left")
    target = F.col("target_revenue")
    actual = F.coalesce(F.col("actual_revenue"), F.lit(0).cast("decimal(25,2)"))
    out = joined.select(
        *SUMMARY_GRAIN, "target_revenue", "target_orders",
        actual.alias("actual_revenue"),
        F.coalesce(F.col("actual_orders"), F.lit(0)).alias("actual_orders"),
        (actual - target).alias("revenue_variance"),
        F.when(target.isNull() | (target <= 0), F.lit(0.0))
         .otherwise(actual.cast("double") / target.cast("double") * 100).alias("achievement_pct"))
    return conform(out, "year int, month int, region string, category string, "
                        "target_revenue decimal(15,2), target_orders int, actual_revenue decimal(25,2), "
                        "actual_orders bigint, revenue_variance decimal(26,2), achievement_pct double")


def recompute_line_amounts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Line totals, cost and profit from the product's current price and cost."""
    p = products.select("product_id", F.col("unit_price").alias("p_price"),
                        F.col("unit_cost").alias("p_cost"))
    q = F.col("quantity")
    total = F.round(q * F.col("p_price") * (1 - F.coalesce(F.col("discount_pct"), F.lit(0))), 2)
    cost = F.round(q * F.col("p_cost"), 2)
    out = sales.join(p, "product_id").select(
        "order_id", total.alias("total_amount"), cost.alias("cost_amount"))
    out = out.withColumn("profit", F.col("total_amount") - F.col("cost_amount"))
    return conform(out, "order_id string, total_amount decimal(15,2), cost_amount decimal(15,2), "
                        "profit decimal(15,2)")


def discount_effectiveness(sales: DataFrame) -> DataFrame:
    out = (sales.where(F.col("discount_tier").isNotNull()).groupBy("discount_tier")
           .agg(F.count(F.lit(1)).alias("line_count"),
                rounded_mean("total_amount", 2).alias("avg_revenue"),
                rounded_mean("profit", 2).alias("avg_profit"),
                F.round(F.sum("total_amount"), 2).alias("total_revenue")))
    return conform(out, "discount_tier string, line_count bigint, avg_revenue decimal(19,2), "
                        "avg_profit decimal(19,2), total_revenue decimal(25,2)")


# Category columns of the region by category matrix.
CROSSTAB_CATEGORIES = (("Electronics", "electronics"), ("Furniture", "furniture"),
                       ("Office Supplies", "office_supplies"), ("Clothing", "clothing"),
                       ("Food & Beverage", "food_beverage"))

# Region columns of the monthly trend.
TREND_REGIONS = (("North America", "north_america"), ("Europe", "europe"),
                 ("Asia Pacific", "asia_pacific"), ("Latin America", "latin_america"),
                 ("Middle East & Africa", "middle_east_africa"))


def region_category_crosstab(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue matrix; conditional sums in one aggregate rather than a pivot with a value scan."""
    lines = sales_with_region_category(sales, customers, products)
    aggs = [F.coalesce(F.sum(F.when(F.col("category") == cat, F.col("total_amount"))),
                       F.lit(0).cast("decimal(25,2)")).alias(name)
            for cat, name in CROSSTAB_CATEGORIES]
    out = lines.groupBy("region").agg(*aggs)
    return conform(out, "region string, " + ", ".join(f"{n} decimal(25,2)" for _, n in CROSSTAB_CATEGORIES))


def monthly_region_trend(enriched: DataFrame) -> DataFrame:
    lines = enriched.where(F.col("order_date").isNotNull())
    aggs = [F.sum(F.when(F.col("region") == reg, F.col("total_amount"))).alias(name)
            for reg, name in TREND_REGIONS]
    out = lines.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(*aggs)
    return conform(out, "month_start date, " + ", ".join(f"{n} decimal(25,2)" for _, n in TREND_REGIONS))


def daily_revenue_series(sales: DataFrame) -> DataFrame:
    """Daily revenue from the first to the last order date, missing days 0.

    Revenue is summed per day first (one row per day), then the day spine of
    the observed range is generated and left-joined; both sides are one row
    per day, so the join stays small however many lines there are.
    """
    daily = (sales.where(F.col("order_date").isNotNull()).groupBy("order_date")
             .agg(F.sum("total_amount").alias("revenue")))
    bounds = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    out = spine.join(daily, "order_date", "left").select(
        "order_date", F.coalesce("revenue", F.lit(0).cast("decimal(25,2)")).alias("revenue"))
    return conform(out, "order_date date, revenue decimal(25,2)")


def daily_revenue_summary(series: DataFrame) -> DataFrame:
    out = series.agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
                     F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
                     F.stddev_samp(F.col("revenue").cast("double")).alias("std_revenue"))
    return conform(out, "first_date date, last_date date, mean_revenue double, std_revenue double")


def sales_since(sales: DataFrame, since: str = "2025-01-01") -> DataFrame:
    return (sales.where(F.col("order_date") >= F.lit(since).cast("date"))
            .select("order_id", "order_date", "customer_id", "product_id", "quantity",
                    "total_amount", "profit"))


# Reference SQL (DuckDB dialect) for the marts, over the silver CTEs.

_LINES_RC = """lines_rc AS (
  SELECT s.*, c.region, p.category FROM clean_sales s
  JOIN clean_customers c USING (customer_id) JOIN clean_products p USING (product_id))"""

SALES_DENORMALIZED_SQL = SILVER_CTES + """
SELECT s.order_id, s.order_date, s.ship_date, s.shipping_days, s.customer_id, c.customer_name, c.segment,
       c.region, c.country, s.product_id, p.product_name, p.category, p.sub_category, s.rep_id,
       r.rep_name AS sales_rep, s.channel, s.payment_method, s.quantity, s.unit_price, s.discount_pct,
       s.total_amount, s.cost_amount, s.profit, d.year, d.quarter, d.month, d.month_name, d.fiscal_year,
       d.fiscal_quarter
FROM clean_sales s JOIN clean_customers c USING (customer_id) JOIN clean_products p USING (product_id)
JOIN clean_reps r ON r.rep_id = s.rep_id JOIN calendar d ON d.full_date = s.order_date"""

SALES_ENRICHED_LEFT_SQL = SILVER_CTES + """
SELECT s.*, c.customer_name, c.segment, c.region, c.country, p.product_name, p.category, p.sub_category,
       p.unit_cost, p.unit_price AS unit_price_prod
FROM clean_sales s LEFT JOIN clean_customers c USING (customer_id) LEFT JOIN clean_products p USING (product_id)"""

RETURNS_ANALYSIS_SQL = SILVER_CTES + """
SELECT r.return_id, r.original_order_id, r.return_date, p.product_name, p.category, p.sub_category,
       r.quantity AS return_quantity, r.reason AS return_reason, r.refund_amount,
       d.year AS return_year, d.month AS return_month
FROM clean_returns r JOIN clean_products p USING (product_id) JOIN calendar d ON d.full_date = r.return_date"""

GOLD_MONTHLY_SUMMARY_SQL = SILVER_CTES + ", " + _LINES_RC + """
SELECT order_year AS year, order_month AS month, region, category,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(total_amount) AS total_revenue,
       sum(cost_amount) AS total_cost, round(sum(profit), 2) AS total_profit,
       round(avg(discount_pct), 4) AS avg_discount
FROM lines_rc GROUP BY ALL"""

MONTHLY_SUMMARY_VIEW_SQL = SILVER_CTES + ", " + _LINES_RC + """
SELECT d.year, d.month, d.month_name, d.quarter, region, category,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(total_amount) AS total_revenue,
       sum(cost_amount) AS total_cost, sum(profit) AS total_profit,
       avg(CAST(discount_pct AS DOUBLE)) AS avg_discount,
       CAST(sum(total_amount) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM lines_rc l JOIN calendar d ON d.full_date = l.order_date GROUP BY ALL"""

MONTHLY_REVENUE_RANKED_SQL = SILVER_CTES + """
SELECT order_year AS year, order_month AS month, c.region, p.category, count(*) AS line_count,
       sum(total_amount) AS revenue, sum(profit) AS profit, avg(CAST(discount_pct AS DOUBLE)) AS avg_discount
FROM clean_sales s LEFT JOIN clean_customers c USING (customer_id) LEFT JOIN clean_products p USING (product_id)
GROUP BY ALL"""

CURATED_MONTHLY_SUMMARY_SQL = SILVER_CTES + ", " + _LINES_RC + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, region, category,
       count(DISTINCT order_id) AS order_count, sum(total_amount) AS revenue, sum(profit) AS profit
FROM lines_rc GROUP BY ALL"""

TARGET_VS_ACTUAL_SQL = SILVER_CTES + ", " + _LINES_RC + """, actuals AS (
  SELECT order_year AS year, order_month AS month, region, category,
         sum(total_amount) AS actual_revenue, count(DISTINCT order_id) AS actual_orders
  FROM lines_rc GROUP BY ALL)
SELECT t.year, t.month, t.region, t.category, t.target_revenue, t.target_orders,
       coalesce(a.actual_revenue, 0) AS actual_revenue, coalesce(a.actual_orders, 0) AS actual_orders,
       coalesce(a.actual_revenue, 0) - t.target_revenue AS revenue_variance,
       CASE WHEN t.target_revenue IS NULL OR t.target_revenue <= 0 THEN 0.0
            ELSE CAST(coalesce(a.actual_revenue, 0) AS DOUBLE) / CAST(t.target_revenue AS DOUBLE) * 100 END
         AS achievement_pct
FROM clean_targets t LEFT JOIN actuals a
  ON a.year = t.year AND a.month = t.month AND a.region = t.region AND a.category = t.category"""

RECOMPUTE_LINE_AMOUNTS_SQL = SILVER_CTES + """
SELECT order_id, total_amount, cost_amount, total_amount - cost_amount AS profit FROM (
  SELECT s.order_id,
         round(s.quantity * p.unit_price * (1 - coalesce(s.discount_pct, 0)), 2) AS total_amount,
         round(s.quantity * p.unit_cost, 2) AS cost_amount
  FROM clean_sales s JOIN clean_products p USING (product_id))"""

DISCOUNT_EFFECTIVENESS_SQL = SILVER_CTES + """
SELECT discount_tier, count(*) AS line_count, round(avg(total_amount), 2) AS avg_revenue,
       round(avg(profit), 2) AS avg_profit, round(sum(total_amount), 2) AS total_revenue
FROM clean_sales WHERE discount_tier IS NOT NULL GROUP BY ALL"""

REGION_CATEGORY_CROSSTAB_SQL = SILVER_CTES + ", " + _LINES_RC + """
SELECT region,
       coalesce(sum(total_amount) FILTER (WHERE category = 'Electronics'), 0) AS electronics,
       coalesce(sum(total_amount) FILTER (WHERE category = 'Furniture'), 0) AS furniture,
       coalesce(sum(total_amount) FILTER (WHERE category = 'Office Supplies'), 0) AS office_supplies,
       coalesce(sum(total_amount) FILTER (WHERE category = 'Clothing'), 0) AS clothing,
       coalesce(sum(total_amount) FILTER (WHERE category = 'Food & Beverage'), 0) AS food_beverage
FROM lines_rc GROUP BY region"""

MONTHLY_REGION_TREND_SQL = SILVER_CTES + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       sum(total_amount) FILTER (WHERE region = 'North America') AS north_america,
       sum(total_amount) FILTER (WHERE region = 'Europe') AS europe,
       sum(total_amount) FILTER (WHERE region = 'Asia Pacific') AS asia_pacific,
       sum(total_amount) FILTER (WHERE region = 'Latin America') AS latin_america,
       sum(total_amount) FILTER (WHERE region = 'Middle East & Africa') AS middle_east_africa
FROM clean_sales s LEFT JOIN clean_customers c USING (customer_id)
WHERE order_date IS NOT NULL GROUP BY 1"""

_DAILY = """, daily AS (
  SELECT order_date, sum(total_amount) AS revenue FROM clean_sales WHERE order_date IS NOT NULL GROUP BY 1
), series AS (
  SELECT CAST(d AS DATE) AS order_date, coalesce(daily.revenue, 0) AS revenue
  FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM daily) b,
       range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
  LEFT JOIN daily ON daily.order_date = CAST(t.d AS DATE))"""

DAILY_REVENUE_SERIES_SQL = SILVER_CTES + _DAILY + " SELECT * FROM series"

DAILY_REVENUE_SUMMARY_SQL = SILVER_CTES + _DAILY + """
SELECT min(order_date) AS first_date, max(order_date) AS last_date,
       avg(CAST(revenue AS DOUBLE)) AS mean_revenue, stddev_samp(CAST(revenue AS DOUBLE)) AS std_revenue
FROM series"""


def crosstab(df: DataFrame, row: str, col: str, values: list[str], value: str | None = None) -> DataFrame:
    """Matrix of ``row`` × the listed ``col`` values: sums of ``value``, or row counts; absent cells 0.

    The column values are given, so the pivot needs no extra pass to find them.
    """
    agg = F.sum(value) if value else F.count(F.lit(1))
    out = df.groupBy(row).pivot(col, values).agg(agg)
    return out.fillna(0, subset=[v for v in values])


def daily_series(sales: DataFrame, keys: list[str] = (), value: str = "total_amount") -> DataFrame:
    """Daily sums of ``value`` per key from each key's first to last day, missing days 0.

    Each key's spine is generated from its own bounds; both sides of the join
    are one row per key and day.
    """
    keys = list(keys)
    daily = (sales.where(F.col("order_date").isNotNull()).groupBy(*keys, "order_date")
             .agg(F.sum(value).alias("revenue")))
    bounds = daily.groupBy(*keys).agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    spine = bounds.select(*keys, F.explode(F.sequence("lo", "hi")).alias("order_date")).alias("s")
    d = daily.alias("d")
    cond = [F.col(f"s.`{k}`").eqNullSafe(F.col(f"d.`{k}`")) for k in keys] + \
        [F.col("s.order_date") == F.col("d.order_date")]
    joined = spine.join(d, cond, "left")
    return joined.select(*[F.col(f"s.`{k}`").alias(k) for k in keys], F.col("s.order_date").alias("order_date"),
                         F.coalesce(F.col("d.revenue"), F.lit(0).cast("decimal(25,2)")).alias("revenue"))
