"""Time intelligence: to-date totals, prior periods, rolling and moving windows.

Lines are first reduced to one row per (month, region) or per day; the
windows then run over that dense grid, whose size is bounded by the calendar
and the number of regions, never by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import conform, div0
from salesmart.operators.cleaning import SILVER_CTES
from salesmart.operators.measures import line_revenue, margin_color, trend_color

def zero():
    return F.lit(0).cast("decimal(38,6)")


def month_region_grid(sales: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every calendar month × every non-null customer region with its revenue (0 when absent)."""
    months = calendar.select("year", "month").distinct()
    regions = customers.where(F.col("region").isNotNull()).select("region").distinct()
    revenue = (sales.join(customers.select("customer_id", "region"), "customer_id")
               .where(F.col("region").isNotNull())
               .groupBy(F.col("order_year").alias("year"), F.col("order_month").alias("month"), "region")
               .agg(F.sum(line_revenue()).alias("revenue")))
    grid = months.crossJoin(regions)  # calendar months × regions: both bounded
    return (grid.join(revenue, ["year", "month", "region"], "left")
            .withColumn("revenue", F.coalesce(F.col("revenue"), zero()))
            .withColumn("month_index", F.col("year") * 12 + F.col("month") - 1))


def revenue_to_date(sales: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    grid = month_region_grid(sales, customers, calendar)
    upto = Window.unboundedPreceding
    by_year = Window.partitionBy("region", "year").orderBy("month").rowsBetween(upto, 0)
    by_quarter = (Window.partitionBy("region", "year", F.floor((F.col("month") - 1) / 3))
                  .orderBy("month").rowsBetween(upto, 0))
    out = grid.select("year", "month", "region", F.col("revenue").alias("mtd"),
                      F.sum("revenue").over(by_quarter).alias("qtd"),
                      F.sum("revenue").over(by_year).alias("ytd"))
    return conform(out, "year int, month int, region string, mtd decimal(38,6), qtd decimal(38,6), "
                        "ytd decimal(38,6)")


def revenue_prior_periods(sales: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Same month last year and previous month; ranges of the month index, so that gaps cannot shift them."""
    by_month = Window.partitionBy("region").orderBy("month_index")
    j = month_region_grid(sales, customers, calendar).withColumns({
        "prev_year": F.sum("revenue").over(by_month.rangeBetween(-12, -12)),
        "prev_month": F.sum("revenue").over(by_month.rangeBetween(-1, -1))})
    rev = F.col("revenue")
    prev_year = F.coalesce(F.col("prev_year"), zero())
    prev_month = F.coalesce(F.col("prev_month"), zero())
    yoy = div0(rev - prev_year, prev_year)
    out = j.select(
        "year", "month", "region", "revenue", prev_year.alias("revenue_prev_year"),
        yoy.alias("yoy_growth"),
        F.format_string("%.1f%%", F.round(yoy * 100, 1) + F.lit(0.0)).alias("yoy_growth_pct"),
        prev_month.alias("revenue_prev_month"),
        div0(rev - prev_month, prev_month).alias("mom_growth"),
        trend_color(yoy).alias("trend_color"))
    return conform(out, "year int, month int, region string, revenue decimal(38,6), "
                        "revenue_prev_year decimal(38,6), yoy_growth double, yoy_growth_pct string, "
                        "revenue_prev_month decimal(38,6), mom_growth double, trend_color string")


def revenue_rolling_months(sales: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rolling 3 and 12 whole months ending at each month; a range frame on the month index."""
    grid = month_region_grid(sales, customers, calendar)
    w = Window.partitionBy("region").orderBy("month_index")
    out = grid.select("year", "month", "region",
                      F.sum("revenue").over(w.rangeBetween(-2, 0)).alias("rolling_3m"),
                      F.sum("revenue").over(w.rangeBetween(-11, 0)).alias("rolling_12m"))
    return conform(out, "year int, month int, region string, rolling_3m decimal(38,6), "
                        "rolling_12m decimal(38,6)")


def revenue_moving_average(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """7- and 30-day moving averages over days with sales, on the calendar's days.

    The frame runs over one row per calendar day (a few thousand rows at
    most), so the unpartitioned window is bounded by the calendar.
    """
    daily = sales.groupBy("order_date").agg(F.sum(line_revenue()).alias("daily_revenue"))
    days = (calendar.select("full_date")
            .join(daily.withColumnRenamed("order_date", "full_date"), "full_date", "left")
            .withColumn("_day", F.unix_date("full_date")))
    w = Window.orderBy("_day")
    value = F.col("daily_revenue").cast("double")
    out = days.select("full_date", "daily_revenue",
                      F.avg(value).over(w.rangeBetween(-6, 0)).alias("ma_7"),
                      F.avg(value).over(w.rangeBetween(-29, 0)).alias("ma_30"))
    return conform(out, "full_date date, daily_revenue decimal(38,6), ma_7 double, ma_30 double")


def report_context_labels(sales: DataFrame, customers: DataFrame, products: DataFrame,
                          calendar: DataFrame) -> DataFrame:
    """Header labels per quarter, per region and for all regions."""
    quarters = calendar.groupBy("year", "quarter").agg(F.min("full_date").alias("q_first"),
                                                        F.max("full_date").alias("q_last"))
    regions = customers.where(F.col("region").isNotNull()).select("region").distinct()
    region_count = regions.agg(F.count(F.lit(1)).alias("_n"), F.max("region").alias("_only"))
    lines = (sales.join(customers.select("customer_id", "region"), "customer_id", "left")
             .join(products.select("product_id", "unit_cost"), "product_id", "left")
             .join(F.broadcast(calendar.select(F.col("full_date").alias("order_date"), "year",
                                               "quarter")), "order_date"))
    measures = [F.sum(line_revenue()).alias("revenue"),
                F.sum(F.col("quantity") * F.col("unit_cost")).alias("cost")]
    per_region = lines.where(F.col("region").isNotNull()).groupBy("year", "quarter", "region").agg(*measures)
    all_regions = lines.groupBy("year", "quarter").agg(*measures).withColumn(
        "region", F.lit(None).cast("string"))
    margins = per_region.unionByName(all_regions).withColumn(
        "margin", div0(F.col("revenue") - F.col("cost"), F.col("revenue")))
    rows = (quarters.crossJoin(regions).unionByName(
        quarters.withColumn("region", F.lit(None).cast("string"))))
    fmt = "MMM dd, yyyy"
    m = margins.withColumnRenamed("region", "m_region").alias("m")
    out = (rows.alias("r").join(m, (F.col("r.year") == F.col("m.year"))
                                & (F.col("r.quarter") == F.col("m.quarter"))
                                & F.col("r.region").eqNullSafe(F.col("m.m_region")), "left")
           .crossJoin(F.broadcast(region_count))  # one-row frame
           .select(F.col("r.year").alias("year"), F.col("r.quarter").alias("quarter"),
                   F.col("r.region").alias("region"),
                   F.concat_ws(" - ", F.date_format("r.q_first", fmt),
                               F.date_format("r.q_last", fmt)).alias("period_label"),
                   F.when(F.col("r.region").isNotNull(), F.col("r.region"))
                    .when(F.col("_n") == 1, F.col("_only"))
                    .otherwise(F.lit("All Regions")).alias("region_label"),
                   margin_color(F.col("m.margin")).alias("margin_color")))
    return conform(out, "year int, quarter string, region string, period_label string, "
                        "region_label string, margin_color string")


# Reference SQL (DuckDB dialect) for the period measures, over the silver CTEs.
_GRID = """, months AS (SELECT DISTINCT year, month FROM calendar),
regions AS (SELECT DISTINCT region FROM clean_customers WHERE region IS NOT NULL),
rev AS (
  SELECT order_year AS year, order_month AS month, c.region,
         sum(s.quantity * s.unit_price * (1 - s.discount_pct)) AS revenue
  FROM clean_sales s JOIN clean_customers c USING (customer_id) WHERE c.region IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT m.year, m.month, r.region, coalesce(rev.revenue, 0) AS revenue, m.year * 12 + m.month - 1 AS mi
  FROM months m CROSS JOIN regions r
  LEFT JOIN rev ON rev.year = m.year AND rev.month = m.month AND rev.region = r.region)"""

REVENUE_TO_DATE_SQL = SILVER_CTES + _GRID + """
SELECT year, month, region, revenue AS mtd,
       sum(revenue) OVER (PARTITION BY region, year, (month - 1) // 3 ORDER BY month) AS qtd,
       sum(revenue) OVER (PARTITION BY region, year ORDER BY month) AS ytd
FROM grid"""

REVENUE_ROLLING_MONTHS_SQL = SILVER_CTES + _GRID + """
SELECT year, month, region,
       sum(revenue) OVER (PARTITION BY region ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m,
       sum(revenue) OVER (PARTITION BY region ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_12m
FROM grid"""

REVENUE_MOVING_AVERAGE_SQL = SILVER_CTES + """, daily AS (
  SELECT order_date, sum(quantity * unit_price * (1 - discount_pct)) AS daily_revenue FROM clean_sales GROUP BY 1)
SELECT c.full_date, d.daily_revenue,
       avg(CAST(d.daily_revenue AS DOUBLE)) OVER (ORDER BY c.full_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS ma_7,
       avg(CAST(d.daily_revenue AS DOUBLE)) OVER (ORDER BY c.full_date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS ma_30
FROM calendar c LEFT JOIN daily d ON d.order_date = c.full_date"""

REVENUE_PRIOR_PERIODS_SQL = SILVER_CTES + _GRID + """, joined AS (
  SELECT g.*, coalesce(py.revenue, 0) AS revenue_prev_year, coalesce(pm.revenue, 0) AS revenue_prev_month
  FROM grid g LEFT JOIN grid py ON py.region = g.region AND py.mi = g.mi - 12
  LEFT JOIN grid pm ON pm.region = g.region AND pm.mi = g.mi - 1
), growth AS (
  SELECT *, CASE WHEN revenue_prev_year = 0 THEN 0.0
                 ELSE CAST(revenue - revenue_prev_year AS DOUBLE) / CAST(revenue_prev_year AS DOUBLE) END AS yoy_growth,
            CASE WHEN revenue_prev_month = 0 THEN 0.0
                 ELSE CAST(revenue - revenue_prev_month AS DOUBLE) / CAST(revenue_prev_month AS DOUBLE) END AS mom_growth
  FROM joined)
SELECT year, month, region, revenue, revenue_prev_year, yoy_growth,
       format('{:.1f}', round(CAST(yoy_growth * 100 AS DECIMAL(38,10)), 1) + 0) || '%' AS yoy_growth_pct,
       revenue_prev_month, mom_growth, CASE WHEN yoy_growth > 0 THEN '#2ECC71' ELSE '#E74C3C' END AS trend_color
FROM growth"""

REPORT_CONTEXT_LABELS_SQL = SILVER_CTES + """, quarters AS (
  SELECT year, quarter, min(full_date) AS q_first, max(full_date) AS q_last FROM calendar GROUP BY ALL
), regions AS (SELECT DISTINCT region FROM clean_customers WHERE region IS NOT NULL
), lines AS (
  SELECT d.year, d.quarter, c.region, s.quantity * s.unit_price * (1 - s.discount_pct) AS rev,
         s.quantity * p.unit_cost AS cost
  FROM clean_sales s LEFT JOIN clean_customers c USING (customer_id) LEFT JOIN clean_products p USING (product_id)
  JOIN calendar d ON d.full_date = s.order_date
), margins AS (
  SELECT year, quarter, region, sum(rev) AS revenue, sum(cost) AS cost FROM lines WHERE region IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT year, quarter, NULL AS region, sum(rev), sum(cost) FROM lines GROUP BY year, quarter
), rows AS (
  SELECT q.*, r.region FROM quarters q CROSS JOIN regions r
  UNION ALL SELECT q.*, NULL FROM quarters q)
SELECT r.year, r.quarter, r.region,
       strftime(r.q_first, '%b %d, %Y') || ' - ' || strftime(r.q_last, '%b %d, %Y') AS period_label,
       CASE WHEN r.region IS NOT NULL THEN r.region
            WHEN (SELECT count(*) FROM regions) = 1 THEN (SELECT max(region) FROM regions)
            ELSE 'All Regions' END AS region_label,
       CASE WHEN m.revenue IS NULL OR m.revenue = 0 THEN '#E74C3C'
            WHEN CAST(m.revenue - m.cost AS DOUBLE) / CAST(m.revenue AS DOUBLE) >= 0.4 THEN '#2ECC71'
            WHEN CAST(m.revenue - m.cost AS DOUBLE) / CAST(m.revenue AS DOUBLE) >= 0.25 THEN '#F39C12'
            ELSE '#E74C3C' END AS margin_color
FROM rows r LEFT JOIN margins m ON m.year = r.year AND m.quarter = r.quarter
  AND m.region IS NOT DISTINCT FROM r.region"""
