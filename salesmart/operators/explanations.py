"""Explain figures: why revenue changed, what was known when, and which rows the joined views lose."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import conform, parse_decimal, strict_date, trim_all
from salesmart.operators.cleaning import SALES_TEXT, SILVER_CTES, valid_sales_line
from salesmart.operators.dedupe import ascending_nulls_first, keep_first


def revenue_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Steps from each quarter's revenue to that of the same quarter a year later, per category.

    Lines are summed per product and quarter first. Each sum then stands for its own quarter and, as the year
    before, for a later one, so both sides of a comparison meet in one grouping and products need no self-join.
    """
    gross = F.col("quantity") * F.col("unit_price")
    lines = sales.where("order_date IS NOT NULL AND discount_pct IS NOT NULL AND unit_price > 0")
    sums = lines.groupBy("product_id", (F.year("order_date") * 4 + F.quarter("order_date") - 1).alias("at")).agg(
        F.sum("quantity").alias("quantity"), F.sum(gross).alias("gross"), F.sum(gross * (1 - F.col("discount_pct"))).alias("revenue"))
    bounds = sums.agg((F.min("at") + 4).alias("first"), F.max("at").alias("last"))
    sides = F.explode(F.array(F.struct(F.col("at").alias("quarter_at"), F.lit(True).alias("later")),
                              F.struct((F.col("at") + 4).alias("quarter_at"), F.lit(False).alias("later"))))
    both = sums.select("*", sides.alias("side")).select("*", "side.*").crossJoin(F.broadcast(bounds)).where(  # one-row frame
        F.col("quarter_at").between(F.col("first"), F.col("last")))
    side = lambda c, later: F.max(F.when(F.col("later") == later, F.col(c)))
    q0, g0, r0, q1, g1, r1 = (F.col(c) for c in ("q0", "g0", "r0", "q1", "g1", "r1"))
    pairs = both.groupBy("product_id", "quarter_at").agg(*[
        side(c, later).alias(f"{c[0]}{int(later)}") for c in ("quantity", "gross", "revenue") for later in (False, True)])
    as_double = lambda *columns: [c.cast("double") for c in columns]
    n0, v0, m0, n1, v1, m1 = as_double(q0, g0, r0, q1, g1, r1)
    effects = {"volume": (n1 - n0) * m0 / n0, "price": (v1 - n1 * v0 / n0) * m0 / v0, "discount": m1 - v1 * m0 / v0}
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    out = pairs.join(products.select("product_id", "category"), "product_id", "left").groupBy(
        F.floor(F.col("quarter_at") / 4).alias("year"), (F.col("quarter_at") % 4 + 1).alias("quarter"), "category").agg(
        total(r0).alias("revenue_before"), total(F.when(r0.isNull(), r1)).alias("new_products"),
        total(F.when(r1.isNull(), -r0)).alias("lost_products"),
        *[F.round(F.coalesce(F.sum(e), F.lit(0.0)), 2).alias(name) for name, e in effects.items()], total(r1).alias("revenue"))
    return conform(out, "year int, quarter int, category string, revenue_before decimal(38,4), new_products decimal(38,4), "
                        "lost_products decimal(38,4), volume double, price double, discount double, revenue decimal(38,4)")


def revenue_as_reported(raw_sales: DataFrame) -> DataFrame:
    """Orders and revenue of each order month as they were known at the end of each landing month.

    An order's version of a landing month holds until a later month restates it. So each version adds its amount
    when it lands and takes that of the one before it away; running totals of these changes, of which there is one
    for each pair of months, give every closing without cleaning the feed once for each.
    """
    month = lambda c: F.trunc(c, "month")
    trimmed = trim_all(raw_sales.select(*SALES_TEXT, "landed_at"), SALES_TEXT).withColumn("landing_month", month(F.to_date("landed_at")))
    versions = keep_first(trimmed.where(valid_sales_line()), ["order_id", "landing_month"],
                          [F.col("landed_at").desc(), *ascending_nulls_first(SALES_TEXT)]).select(
        "order_id", "landing_month", month(strict_date("order_date")).alias("order_month"), parse_decimal("total_amount", 15, 2).alias("amount"))
    before = Window.partitionBy("order_id").orderBy("landing_month")
    held = F.struct("order_month", "amount")
    steps = versions.withColumns({"now": held, "was": F.lag(held).over(before)})
    change = lambda side, sign: F.struct(F.col(f"{side}.order_month").alias("order_month"), F.lit(sign).alias("orders"),
                                         (F.col(f"{side}.amount") * sign).alias("revenue"))
    changes = steps.select("landing_month", F.explode(F.array(change("now", 1), change("was", -1))).alias("c")).select(
        "landing_month", "c.*").where("order_month IS NOT NULL").groupBy("order_month", "landing_month").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    last = raw_sales.agg(month(F.to_date(F.max("landed_at"))).alias("last"))
    one_month = F.make_ym_interval(F.lit(0), F.lit(1))
    grid = changes.groupBy("order_month").agg(F.min("landing_month").alias("first")).crossJoin(F.broadcast(last)).select(  # one-row frame
        "order_month", F.explode(F.sequence("first", "last", one_month)).alias("landing_month"))
    so_far = Window.partitionBy("order_month").orderBy("landing_month").rowsBetween(Window.unboundedPreceding, 0)
    out = grid.join(changes, ["order_month", "landing_month"], "left").select(
        "order_month", "landing_month", F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).alias("revenue"), F.coalesce("revenue", F.lit(0)).alias("change"))
    return conform(out, "order_month date, landing_month date, orders bigint, revenue decimal(25,2), change decimal(25,2)")


def unmatched_keys(sales: DataFrame, returns: DataFrame, customers: DataFrame, products: DataFrame, reps: DataFrame,
                   calendar: DataFrame) -> DataFrame:
    """Key values of sales and returns that no dimension row has, what their lines are worth, and the id probably meant.

    A fact is read once for all its keys and summed per value before anything is joined, so a frequent key is one row.
    """
    def used(fact: DataFrame, name: str, columns: list[str], amount: str) -> DataFrame:
        key: list[Column] = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("key_value")) for c in columns]
        return fact.select(F.explode(F.array(*key)).alias("k"), F.col(amount).alias("amount")).groupBy("k").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("amount")).select(F.lit(name).alias("fact_table"), "k.*", "row_count", "amount")

    keys = used(sales, "fact_sales", ["order_date", "customer_id", "product_id", "rep_id"], "total_amount").unionByName(
        used(returns, "fact_returns", ["return_date", "product_id"], "refund_amount"))
    days = [calendar.select(F.lit(c).alias("column_name"), F.col("full_date").cast("string").alias("key_value")) for c in ("order_date", "return_date")]
    ids = reduce(DataFrame.unionAll, [table.select(F.lit(c).alias("column_name"), F.col(c).alias("key_value")) for table, c in (
        (customers, "customer_id"), (products, "product_id"), (reps, "rep_id"))]).distinct()
    folded = F.lower("key_value").alias("folded")
    likely = ids.groupBy("column_name", folded).agg(F.min("key_value").alias("likely_key"), F.count(F.lit(1)).alias("n")).where("n = 1")
    missing = keys.join(reduce(DataFrame.unionAll, days, ids), ["column_name", "key_value"], "left_anti")
    out = missing.select("*", folded).join(likely.drop("n"), ["column_name", "folded"], "left")
    return conform(out, "fact_table string, column_name string, key_value string, row_count bigint, amount decimal(25,2), likely_key string")


# Reference SQL (DuckDB dialect).
REVENUE_BRIDGE_SQL = SILVER_CTES + """, sums AS (
  SELECT product_id, year(order_date) * 4 + quarter(order_date) - 1 AS place, sum(quantity) AS q, sum(quantity * unit_price) AS g,
         sum(quantity * unit_price * (1 - discount_pct)) AS r
  FROM clean_sales WHERE order_date IS NOT NULL AND discount_pct IS NOT NULL AND unit_price > 0 GROUP BY 1, 2
), earlier AS (SELECT product_id, place + 4 AS place, q, g, r FROM sums WHERE place + 4 <= (SELECT max(place) FROM sums)),
later AS (SELECT * FROM sums WHERE place >= (SELECT min(place) + 4 FROM sums)),
pairs AS (
  SELECT coalesce(e.product_id, l.product_id) AS product_id, coalesce(e.place, l.place) AS place, CAST(e.q AS DOUBLE) AS q0, CAST(e.g AS DOUBLE) AS g0,
         e.r AS r0, CAST(l.q AS DOUBLE) AS q1, CAST(l.g AS DOUBLE) AS g1, l.r AS r1
  FROM earlier e FULL JOIN later l ON l.product_id = e.product_id AND l.place = e.place)
SELECT place // 4 AS year, place % 4 + 1 AS quarter, category, coalesce(sum(r0), 0) AS revenue_before,
       coalesce(sum(r1) FILTER (WHERE r0 IS NULL), 0) AS new_products, coalesce(sum(-r0) FILTER (WHERE r1 IS NULL), 0) AS lost_products,
       round(coalesce(sum((q1 - q0) * CAST(r0 AS DOUBLE) / q0), 0), 2) AS volume,
       round(coalesce(sum((g1 - q1 * g0 / q0) * CAST(r0 AS DOUBLE) / g0), 0), 2) AS price,
       round(coalesce(sum(CAST(r1 AS DOUBLE) - g1 * CAST(r0 AS DOUBLE) / g0), 0), 2) AS discount, coalesce(sum(r1), 0) AS revenue
FROM pairs LEFT JOIN clean_products USING (product_id) GROUP BY 1, 2, 3"""

REVENUE_AS_REPORTED_SQL = SILVER_CTES + f""", closings AS (
  SELECT CAST(unnest(range(date_trunc('month', min(landed_at)), max(landed_at) + INTERVAL 1 MICROSECOND, INTERVAL 1 MONTH)) AS DATE) AS landing_month
  FROM (SELECT CAST(landed_at AS TIMESTAMP) AS landed_at FROM raw_sales)
), known AS (
  SELECT landing_month, CASE WHEN regexp_matches(order_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
           THEN CAST(date_trunc('month', try_strptime(order_date, '%Y-%m-%d')) AS DATE) END AS order_month, CAST(total_amount AS DECIMAL(15,2)) AS amount
  FROM closings JOIN s_valid ON CAST(landed_at AS TIMESTAMP) < landing_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY landing_month, order_id
                             ORDER BY landed_at DESC, {", ".join(f"{c} ASC NULLS FIRST" for c in SALES_TEXT)}) = 1
), found AS (SELECT order_month, landing_month, count(*) AS orders, sum(amount) AS revenue FROM known WHERE order_month IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT order_month, c.landing_month FROM (SELECT order_month, min(landing_month) AS first FROM found GROUP BY 1) f
         JOIN closings c ON c.landing_month >= f.first)
SELECT order_month, landing_month, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue,
       coalesce(revenue, 0) - lag(coalesce(revenue, 0), 1, 0) OVER (PARTITION BY order_month ORDER BY landing_month) AS change
FROM grid LEFT JOIN found USING (order_month, landing_month)"""

UNMATCHED_KEYS_SQL = SILVER_CTES + """, keys AS (
  SELECT 'fact_sales' AS fact_table, 'order_date' AS column_name, CAST(order_date AS VARCHAR) AS key_value, total_amount AS amount FROM clean_sales
  UNION ALL SELECT 'fact_sales', 'customer_id', customer_id, total_amount FROM clean_sales
  UNION ALL SELECT 'fact_sales', 'product_id', product_id, total_amount FROM clean_sales
  UNION ALL SELECT 'fact_sales', 'rep_id', rep_id, total_amount FROM clean_sales
  UNION ALL SELECT 'fact_returns', 'return_date', CAST(return_date AS VARCHAR), refund_amount FROM clean_returns
  UNION ALL SELECT 'fact_returns', 'product_id', product_id, refund_amount FROM clean_returns
), ids AS (
  SELECT 'customer_id' AS column_name, customer_id AS id FROM clean_customers UNION SELECT 'product_id', product_id FROM clean_products
  UNION SELECT 'rep_id', rep_id FROM clean_reps
), days AS (SELECT c AS column_name, CAST(full_date AS VARCHAR) AS id FROM calendar, (VALUES ('order_date'), ('return_date')) t(c))
SELECT fact_table, column_name, key_value, count(*) AS row_count, sum(amount) AS amount,
       (SELECT CASE WHEN count(*) = 1 THEN min(id) END FROM ids i WHERE i.column_name = k.column_name AND lower(i.id) = lower(k.key_value)) AS likely_key
FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM (FROM ids UNION ALL FROM days) d WHERE d.column_name = k.column_name AND d.id = k.key_value)
GROUP BY fact_table, column_name, key_value"""
