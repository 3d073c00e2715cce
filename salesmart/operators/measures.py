"""Business measures evaluated at a chosen grain.

A measure is a column expression aggregated per group. Facts at different
grains (sales, returns, targets) are each aggregated to the output grain
before they are joined, so no join ever fans out fact rows. Ratios are
computed after aggregation, never summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import conform, div0
from salesmart.operators.cleaning import SILVER_CTES

# Status of revenue against target: lower bounds of the achievement rate.
ACHIEVEMENT_LEVELS = ((1.1, "★★★ Exceeding"), (1.0, "★★ On Target"), (0.85, "★ Below Target"))
ACHIEVEMENT_FLOOR = "⚠ Critical"

# Gross-margin status colours: lower bounds of the margin.
MARGIN_COLORS = ((0.4, "#2ECC71"), (0.25, "#F39C12"))
MARGIN_FLOOR_COLOR = "#E74C3C"

# Revenue trend colours: growth above zero, otherwise.
TREND_UP_COLOR = "#2ECC71"
TREND_DOWN_COLOR = "#E74C3C"


def line_revenue() -> Column:
    """Revenue of one line recomputed from its price: qty × price × (1 − discount), unrounded."""
    return F.col("quantity") * F.col("unit_price") * (1 - F.col("discount_pct"))


def achievement_indicator(rate: Column) -> Column:
    expr = None
    for bound, name in ACHIEVEMENT_LEVELS:
        expr = (F.when if expr is None else expr.when)(rate >= bound, F.lit(name))
    return expr.otherwise(F.lit(ACHIEVEMENT_FLOOR))


def margin_color(margin: Column) -> Column:
    expr = None
    for bound, color in MARGIN_COLORS:
        expr = (F.when if expr is None else expr.when)(margin >= bound, F.lit(color))
    return expr.otherwise(F.lit(MARGIN_FLOOR_COLOR))


def trend_color(growth: Column) -> Column:
    return F.when(growth > 0, F.lit(TREND_UP_COLOR)).otherwise(F.lit(TREND_DOWN_COLOR))


def lines_with_members(sales: DataFrame, customers: DataFrame, products: DataFrame,
                       how: str = "left", product_cols: tuple[str, ...] = ("category",)) -> DataFrame:
    """Sales lines with the customer's region and product attributes (default: left joins)."""
    p = products.select("product_id", *[c if c != "unit_price" else F.col(c).alias("product_price")
                                       for c in product_cols])
    return (sales.join(customers.select("customer_id", "region"), "customer_id", how)
                 .join(p, "product_id", how))


def kpi_by_month_region_category(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    lines = lines_with_members(sales, customers, products, product_cols=("category", "unit_cost"))
    agg = lines.groupBy(F.col("order_year").alias("year"), F.col("order_month").alias("month"),
                        "region", "category").agg(
        F.sum(line_revenue()).alias("revenue"),
        F.sum(F.col("quantity") * F.col("unit_cost")).alias("cost"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg(F.col("discount_pct").cast("double")).alias("avg_discount"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue_without_discount"))
    rev = F.col("revenue")
    out = agg.withColumns({
        "gross_profit": rev - F.col("cost"),
        "discount_impact": F.col("revenue_without_discount") - rev,
    }).withColumns({
        "gross_margin": div0(F.col("gross_profit"), rev),
        "avg_order_value": div0(rev, F.col("orders")),
        "revenue_per_customer": div0(rev, F.col("customers")),
    })
    return conform(out, "year int, month int, region string, category string, revenue decimal(38,6), "
                        "cost decimal(38,2), gross_profit decimal(38,6), gross_margin double, orders bigint, "
                        "quantity bigint, customers bigint, avg_order_value double, "
                        "revenue_per_customer double, avg_discount double, "
                        "revenue_without_discount decimal(38,2), discount_impact decimal(38,6)")


def new_customers_by_month_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Customers whose first order in a category falls in the month.

    The first date ignores the month filter but keeps the category, so an old
    customer buying a category for the first time is new in it.
    """
    lines = (sales.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
             .join(products.select("product_id", "category"), "product_id", "left"))
    firsts = (lines.groupBy("customer_id", "category").agg(F.min("order_date").alias("first_date"))
              .groupBy(F.year("first_date").alias("year"), F.month("first_date").alias("month"),
                       "category")
              .agg(F.count(F.lit(1)).alias("new_customers")))
    totals = (lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                            "category")
              .agg(F.count_distinct("customer_id").alias("total_customers")))
    t = totals.alias("t")
    out = firsts.alias("f").join(
        t, (F.col("f.year") == F.col("t.year")) & (F.col("f.month") == F.col("t.month"))
        & F.col("f.category").eqNullSafe(F.col("t.category")), "left"
    ).select("f.year", "f.month", "f.category", "f.new_customers", "t.total_customers")
    return conform(out, "year int, month int, category string, new_customers bigint, "
                        "total_customers bigint")


def customer_lifetime_value(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean revenue per buying customer by year and region.

    Lines are summed per customer and year before they meet the dimension, so a busy customer is a few rows there.
    """
    per_customer = sales.where(F.col("order_date").isNotNull()).groupBy(
        F.col("order_year").alias("year"), "customer_id").agg(F.sum(line_revenue()).alias("customer_revenue"))
    located = per_customer.join(customers.select("customer_id", "region"), "customer_id", "left")
    out = located.groupBy("year", "region").agg(
        F.count(F.when(F.col("customer_revenue").isNotNull(), F.col("customer_id"))).alias(
            "buying_customers"),
        F.avg(F.col("customer_revenue").cast("double")).alias("lifetime_value"),
        F.sum("customer_revenue").alias("revenue"))
    return conform(out, "year int, region string, buying_customers bigint, lifetime_value double, "
                        "revenue decimal(38,6)")


def product_revenue_rank(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue per product name with its dense rank and the year's top revenue.

    The window runs over one row per year and product name, whose size is
    bounded by the catalog, not by the number of lines.
    """
    per_name = (sales.where(F.col("order_date").isNotNull())
                .join(products.select("product_id", "product_name"), "product_id")
                .groupBy(F.col("order_year").alias("year"), "product_name")
                .agg(F.sum(line_revenue()).alias("revenue")))
    w = Window.partitionBy("year")
    out = per_name.withColumns({
        "revenue_rank": F.dense_rank().over(w.orderBy(F.col("revenue").desc_nulls_last())),
        "top_product_revenue": F.max("revenue").over(w)})
    return conform(out, "year int, product_name string, revenue decimal(38,6), revenue_rank int, "
                        "top_product_revenue decimal(38,6)")


def share_within(df: DataFrame, value: str, within: list[str]) -> Column:
    """``div0(value, sum of value over the rows sharing ``within``)`` on an aggregated frame."""
    return div0(F.col(value), F.sum(value).over(Window.partitionBy(*within)))


def category_contribution(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    lines = lines_with_members(sales.where(F.col("order_date").isNotNull()), customers, products)
    per_cell = lines.groupBy(F.col("order_year").alias("year"), "region", "category").agg(
        F.sum(line_revenue()).alias("revenue"))
    out = per_cell.withColumn("contribution", share_within(per_cell, "revenue", ["year", "region"]))
    return conform(out, "year int, region string, category string, revenue decimal(38,6), "
                        "contribution double")


def channel_contribution(sales: DataFrame) -> DataFrame:
    per_cell = (sales.where(F.col("order_date").isNotNull())
                .groupBy(F.col("order_year").alias("year"), F.col("order_month").alias("month"),
                         "channel")
                .agg(F.sum(line_revenue()).alias("revenue")))
    out = per_cell.withColumn("contribution", share_within(per_cell, "revenue", ["year", "month"]))
    return conform(out, "year int, month int, channel string, revenue decimal(38,6), contribution double")


def returns_by_month(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns by return date and orders by order date, aggregated apart, then aligned."""
    r = (returns.where(F.col("return_date").isNotNull())
         .groupBy(F.year("return_date").alias("year"), F.month("return_date").alias("month"))
         .agg(F.count(F.lit(1)).alias("total_returns"), F.sum("refund_amount").alias("total_refund")))
    s = (sales.where(F.col("order_date").isNotNull())
         .groupBy(F.col("order_year").alias("year"), F.col("order_month").alias("month"))
         .agg(F.count_distinct("order_id").alias("total_orders"),
              F.sum(line_revenue()).alias("revenue")))
    j = r.join(s, ["year", "month"], "full")
    refund = F.coalesce(F.col("total_refund"), F.lit(0).cast("decimal(25,2)"))
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(38,6)"))
    returns_n = F.coalesce(F.col("total_returns"), F.lit(0))
    orders_n = F.coalesce(F.col("total_orders"), F.lit(0))
    out = j.select("year", "month", returns_n.alias("total_returns"), orders_n.alias("total_orders"),
                   div0(returns_n, orders_n).alias("return_rate"), refund.alias("total_refund"),
                   revenue.alias("revenue"), (revenue - refund).alias("net_revenue"))
    return conform(out, "year int, month int, total_returns bigint, total_orders bigint, "
                        "return_rate double, total_refund decimal(25,2), revenue decimal(38,6), "
                        "net_revenue decimal(38,6)")


def target_achievement_status(targets: DataFrame, sales: DataFrame, customers: DataFrame,
                              products: DataFrame) -> DataFrame:
    keys = ["year", "month", "region", "category"]
    actual = (lines_with_members(sales, customers, products, how="inner")
              .groupBy(F.col("order_year").alias("year"), F.col("order_month").alias("month"),
                       "region", "category")
              .agg(F.sum(line_revenue()).alias("revenue")))
    target = targets.groupBy(*keys).agg(F.sum("target_revenue").alias("target_revenue"))
    not_null = F.col("year").isNotNull() & F.col("month").isNotNull() & \
        F.col("region").isNotNull() & F.col("category").isNotNull()
    cells = actual.where(not_null).join(target.where(not_null), keys, "full")
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(38,6)"))
    tgt = F.coalesce(F.col("target_revenue"), F.lit(0).cast("decimal(25,2)"))
    rate = div0(revenue, tgt)
    out = cells.select(*keys, revenue.alias("revenue"), tgt.alias("target_revenue"),
                       (revenue - tgt).alias("revenue_vs_target"), rate.alias("achievement_rate"),
                       (rate - 1).alias("revenue_vs_target_pct"),
                       achievement_indicator(rate).alias("indicator"))
    return conform(out, "year int, month int, region string, category string, revenue decimal(38,6), "
                        "target_revenue decimal(25,2), revenue_vs_target decimal(38,6), "
                        "achievement_rate double, revenue_vs_target_pct double, indicator string")


def top_categories(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` categories with the most revenue; the window sees one row per category."""
    per_cat = (sales.join(products.select("product_id", "category"), "product_id")
               .groupBy("category").agg(F.sum(line_revenue()).alias("revenue")))
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_first())
    out = per_cat.withColumn("revenue_rank", F.row_number().over(w)).where(F.col("revenue_rank") <= n)
    return conform(out, "category string, revenue decimal(38,6), revenue_rank int")


def rep_leaderboard(sales: DataFrame, reps: DataFrame) -> DataFrame:
    lines = sales.where(F.col("order_date").isNotNull() & F.col("rep_id").isNotNull())
    rep_rows = reps.select("rep_id", "rep_name", "region").distinct()
    per_rep = (lines.join(rep_rows, "rep_id")
               .groupBy(F.col("order_year").alias("year"), "rep_id", "rep_name", "region")
               .agg(F.sum("total_amount").alias("revenue"),
                    F.count_distinct("order_id").alias("orders"),
                    F.count_distinct("customer_id").alias("customers")))
    w = Window.partitionBy("year", "region").orderBy(F.col("revenue").desc_nulls_last())
    out = per_rep.withColumn("region_rank", F.rank().over(w))
    return conform(out, "year int, rep_id string, rep_name string, region string, "
                        "revenue decimal(25,2), orders bigint, customers bigint, region_rank int")


def product_performance(sales: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    sold = sales.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"),
                                           F.sum("total_amount").alias("revenue"))
    back = returns.groupBy("product_id").agg(F.sum("quantity").alias("units_returned"),
                                             F.sum("refund_amount").alias("refunds"))
    j = (products.select("product_id", "product_name", "category", "profit_margin", "price_tier")
         .join(sold, "product_id", "left").join(back, "product_id", "left"))
    units_sold = F.coalesce(F.col("units_sold"), F.lit(0))
    units_returned = F.coalesce(F.col("units_returned"), F.lit(0))
    out = j.select("product_id", "product_name", "category", units_sold.alias("units_sold"),
                   F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(25,2)")).alias("revenue"),
                   units_returned.alias("units_returned"),
                   F.coalesce(F.col("refunds"), F.lit(0).cast("decimal(25,2)")).alias("refunds"),
                   div0(units_returned, units_sold).alias("return_rate"), "profit_margin", "price_tier")
    return conform(out, "product_id string, product_name string, category string, units_sold bigint, "
                        "revenue decimal(25,2), units_returned bigint, refunds decimal(25,2), "
                        "return_rate double, profit_margin double, price_tier string")


# Reference SQL (DuckDB dialect) for the measures, over the silver CTEs.
_REV = "s.quantity * s.unit_price * (1 - s.discount_pct)"
_DIV0 = "CASE WHEN ({b}) IS NULL OR ({b}) = 0 THEN 0.0 ELSE CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) END"


def _div0(a: str, b: str) -> str:
    return _DIV0.format(a=a, b=b)


KPI_BY_MONTH_REGION_CATEGORY_SQL = SILVER_CTES + f"""
SELECT order_year AS year, order_month AS month, c.region, p.category,
       sum({_REV}) AS revenue, sum(s.quantity * p.unit_cost) AS cost,
       sum({_REV}) - sum(s.quantity * p.unit_cost) AS gross_profit,
       {_div0(f"sum({_REV}) - sum(s.quantity * p.unit_cost)", f"sum({_REV})")} AS gross_margin,
       count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(DISTINCT customer_id) AS customers,
       {_div0(f"sum({_REV})", "count(DISTINCT order_id)")} AS avg_order_value,
       {_div0(f"sum({_REV})", "count(DISTINCT customer_id)")} AS revenue_per_customer,
       avg(CAST(discount_pct AS DOUBLE)) AS avg_discount,
       sum(s.quantity * s.unit_price) AS revenue_without_discount,
       sum(s.quantity * s.unit_price) - sum({_REV}) AS discount_impact
FROM clean_sales s LEFT JOIN clean_customers c USING (customer_id) LEFT JOIN clean_products p USING (product_id)
GROUP BY ALL"""

NEW_CUSTOMERS_BY_MONTH_CATEGORY_SQL = SILVER_CTES + """, lines AS (
  SELECT s.customer_id, s.order_date, p.category FROM clean_sales s LEFT JOIN clean_products p USING (product_id)
  WHERE s.order_date IS NOT NULL AND s.customer_id IS NOT NULL
), firsts AS (
  SELECT customer_id, category, min(order_date) AS first_date FROM lines GROUP BY ALL
), news AS (
  SELECT CAST(year(first_date) AS INTEGER) AS year, CAST(month(first_date) AS INTEGER) AS month, category,
         count(*) AS new_customers FROM firsts GROUP BY ALL
), totals AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, category,
         count(DISTINCT customer_id) AS total_customers FROM lines GROUP BY ALL)
SELECT n.year, n.month, n.category, n.new_customers, t.total_customers
FROM news n JOIN totals t ON t.year = n.year AND t.month = n.month AND t.category IS NOT DISTINCT FROM n.category"""

CUSTOMER_LIFETIME_VALUE_SQL = SILVER_CTES + f""", per_customer AS (
  SELECT order_year AS year, c.region, s.customer_id, sum({_REV}) AS rev
  FROM clean_sales s LEFT JOIN clean_customers c USING (customer_id)
  WHERE s.order_date IS NOT NULL GROUP BY ALL)
SELECT year, region, count(rev) AS buying_customers, avg(CAST(rev AS DOUBLE)) AS lifetime_value,
       sum(rev) AS revenue
FROM per_customer GROUP BY ALL"""

PRODUCT_REVENUE_RANK_SQL = SILVER_CTES + f""", per_name AS (
  SELECT order_year AS year, p.product_name, sum({_REV}) AS revenue
  FROM clean_sales s JOIN clean_products p USING (product_id) WHERE s.order_date IS NOT NULL GROUP BY ALL)
SELECT year, product_name, revenue,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       max(revenue) OVER (PARTITION BY year) AS top_product_revenue
FROM per_name"""

CATEGORY_CONTRIBUTION_SQL = SILVER_CTES + f""", cells AS (
  SELECT order_year AS year, c.region, p.category, sum({_REV}) AS revenue
  FROM clean_sales s LEFT JOIN clean_customers c USING (customer_id) LEFT JOIN clean_products p USING (product_id)
  WHERE s.order_date IS NOT NULL GROUP BY ALL)
SELECT year, region, category, revenue,
       {_div0("revenue", "sum(revenue) OVER (PARTITION BY year, region)")} AS contribution
FROM cells"""

CHANNEL_CONTRIBUTION_SQL = SILVER_CTES + f""", cells AS (
  SELECT order_year AS year, order_month AS month, channel, sum({_REV}) AS revenue
  FROM clean_sales s WHERE s.order_date IS NOT NULL GROUP BY ALL)
SELECT year, month, channel, revenue,
       {_div0("revenue", "sum(revenue) OVER (PARTITION BY year, month)")} AS contribution
FROM cells"""

RETURNS_BY_MONTH_SQL = SILVER_CTES + f""", r AS (
  SELECT CAST(year(return_date) AS INTEGER) AS year, CAST(month(return_date) AS INTEGER) AS month,
         count(*) AS total_returns, sum(refund_amount) AS total_refund
  FROM clean_returns WHERE return_date IS NOT NULL GROUP BY ALL
), o AS (
  SELECT order_year AS year, order_month AS month, count(DISTINCT order_id) AS total_orders,
         sum({_REV}) AS revenue
  FROM clean_sales s WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(r.year, o.year) AS year, coalesce(r.month, o.month) AS month,
       coalesce(total_returns, 0) AS total_returns, coalesce(total_orders, 0) AS total_orders,
       {_div0("coalesce(total_returns, 0)", "coalesce(total_orders, 0)")} AS return_rate,
       coalesce(total_refund, 0) AS total_refund, coalesce(revenue, 0) AS revenue,
       coalesce(revenue, 0) - coalesce(total_refund, 0) AS net_revenue
FROM r FULL JOIN o ON r.year = o.year AND r.month = o.month"""

TARGET_ACHIEVEMENT_STATUS_SQL = SILVER_CTES + f""", a AS (
  SELECT order_year AS year, order_month AS month, c.region, p.category, sum({_REV}) AS revenue
  FROM clean_sales s JOIN clean_customers c USING (customer_id) JOIN clean_products p USING (product_id)
  GROUP BY ALL
), t AS (
  SELECT year, month, region, category, sum(target_revenue) AS target_revenue FROM clean_targets GROUP BY ALL
), cells AS (
  SELECT coalesce(a.year, t.year) AS year, coalesce(a.month, t.month) AS month,
         coalesce(a.region, t.region) AS region, coalesce(a.category, t.category) AS category,
         coalesce(a.revenue, 0) AS revenue, coalesce(t.target_revenue, 0) AS target_revenue
  FROM (SELECT * FROM a WHERE year IS NOT NULL AND month IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL) a
  FULL JOIN (SELECT * FROM t WHERE year IS NOT NULL AND month IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL) t
    ON a.year = t.year AND a.month = t.month AND a.region = t.region AND a.category = t.category)
SELECT year, month, region, category, revenue, target_revenue, revenue - target_revenue AS revenue_vs_target,
       {_div0("revenue", "target_revenue")} AS achievement_rate,
       {_div0("revenue", "target_revenue")} - 1 AS revenue_vs_target_pct,
       CASE WHEN {_div0("revenue", "target_revenue")} >= 1.1 THEN '★★★ Exceeding'
            WHEN {_div0("revenue", "target_revenue")} >= 1.0 THEN '★★ On Target'
            WHEN {_div0("revenue", "target_revenue")} >= 0.85 THEN '★ Below Target'
            ELSE '⚠ Critical' END AS indicator
FROM cells"""

TOP_CATEGORIES_SQL = SILVER_CTES + f"""
SELECT category, revenue, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category ASC NULLS FIRST) AS INTEGER)
       AS revenue_rank
FROM (SELECT p.category, sum({_REV}) AS revenue FROM clean_sales s JOIN clean_products p USING (product_id)
      GROUP BY ALL)
QUALIFY revenue_rank <= 5"""

REP_LEADERBOARD_SQL = SILVER_CTES + """, per_rep AS (
  SELECT order_year AS year, r.rep_id, r.rep_name, r.region, sum(total_amount) AS revenue,
         count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
  FROM clean_sales s JOIN (SELECT DISTINCT rep_id, rep_name, region FROM clean_reps) r USING (rep_id)
  WHERE s.order_date IS NOT NULL AND s.rep_id IS NOT NULL GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY year, region ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS region_rank
FROM per_rep"""

PRODUCT_PERFORMANCE_SQL = SILVER_CTES + f"""
SELECT p.product_id, p.product_name, p.category, coalesce(sold.units, 0) AS units_sold,
       coalesce(sold.revenue, 0) AS revenue, coalesce(back.units, 0) AS units_returned,
       coalesce(back.refunds, 0) AS refunds,
       {_div0("coalesce(back.units, 0)", "coalesce(sold.units, 0)")} AS return_rate,
       p.profit_margin, p.price_tier
FROM clean_products p
LEFT JOIN (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(total_amount) AS revenue
           FROM clean_sales GROUP BY ALL) sold USING (product_id)
LEFT JOIN (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(refund_amount) AS refunds
           FROM clean_returns GROUP BY ALL) back USING (product_id)"""
