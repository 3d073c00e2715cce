"""Silver step: type, filter and deduplicate the raw star feeds.

Parsing never raises: text that does not parse becomes null and the row is
then kept or dropped by the filters of each table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.columns import (
    conform, is_blank, parse_decimal, parse_int, strict_date, title_case, trim_all)
from salesmart.operators.dedupe import ascending_nulls_first, keep_first

# Fixed order of customer regions in reports; anything else sorts last.
REGION_ORDER = ("North America", "Europe", "Asia Pacific", "Latin America", "Middle East & Africa")

# Upper bounds (inclusive) and names of the discount tiers.
DISCOUNT_TIERS = ((0.05, "1-5%"), (0.10, "6-10%"), (0.15, "11-15%"), (0.20, "16-20%"))

# Lower bounds of the price tiers, highest first.
PRICE_TIERS = ((1000, "Premium"), (500, "Mid-Range"), (100, "Standard"))

# Return reasons grouped into categories; any other reason is a customer decision.
RETURN_CATEGORIES = (("Defective", "Quality"), ("Quality Issue", "Quality"),
                     ("Damaged in Shipping", "Shipping"))

SALES_TEXT = ["order_id", "order_date", "ship_date", "customer_id", "product_id", "rep_id",
              "channel", "payment_method", "quantity", "unit_price", "discount_pct",
              "total_amount", "cost_amount", "profit", "source_file"]


def discount_tier(discount: Column) -> Column:
    """Right-closed discount bins; null for a null discount or one outside 0..1."""
    expr = F.when(discount.isNull() | (discount < 0) | (discount > 1), F.lit(None)).when(
        discount == 0, F.lit("No Discount"))
    for bound, name in DISCOUNT_TIERS:
        expr = expr.when(discount <= F.lit(bound).cast("decimal(5,2)"), F.lit(name))
    return expr.otherwise(F.lit("20%+"))


def price_tier(price: Column) -> Column:
    expr = None
    for bound, name in PRICE_TIERS:
        expr = (F.when if expr is None else expr.when)(price >= bound, F.lit(name))
    return expr.otherwise(F.lit("Budget"))


def region_sort(region: Column, order: tuple[str, ...] = REGION_ORDER) -> Column:
    expr = None
    for i, name in enumerate(order, start=1):
        expr = (F.when if expr is None else expr.when)(region == name, F.lit(i))
    return expr.otherwise(F.lit(len(order) + 1))


def return_category(reason: Column) -> Column:
    expr = None
    for value, name in RETURN_CATEGORIES:
        expr = (F.when if expr is None else expr.when)(reason == value, F.lit(name))
    return expr.otherwise(F.lit("Customer Decision"))


def type_sales(trimmed: DataFrame) -> DataFrame:
    """Parse trimmed sales text into the fact's types (no filtering)."""
    return trimmed.withColumns({
        "order_date": strict_date("order_date"),
        "ship_date": strict_date("ship_date"),
        "quantity": parse_int("quantity"),
        "unit_price": parse_decimal("unit_price", 10, 2),
        "discount_pct": parse_decimal("discount_pct", 5, 2),
        "total_amount": parse_decimal("total_amount", 15, 2),
        "cost_amount": parse_decimal("cost_amount", 15, 2),
        "profit": parse_decimal("profit", 15, 2),
    })


def with_sales_derivations(typed: DataFrame) -> DataFrame:
    """Shipping days, net amount, discount flag and tier, order period."""
    total, disc = F.col("total_amount"), F.col("discount_pct")
    return typed.withColumns({
        "shipping_days": F.datediff("ship_date", "order_date"),
        "net_amount": F.round(total - F.coalesce(disc, F.lit(0)) * total, 2),
        "has_discount": disc > 0,
        "discount_tier": discount_tier(disc),
        "order_year": F.year("order_date"),
        "order_month": F.month("order_date"),
    })


def valid_sales_line() -> Column:
    """Row filter of the sales fact, evaluated on trimmed text."""
    return ((parse_int("quantity") > 0)
            & (parse_decimal("total_amount", 15, 2) > 0)
            & ~is_blank("customer_id") & ~is_blank("product_id"))


def clean_sales(raw_sales: DataFrame) -> DataFrame:
    """Typed, valid sales lines, one per order id.

    The latest landing wins; equal landings are ordered by their trimmed text.
    Deduplication runs on the trimmed text so the shuffle carries one copy of
    each value, and parsing happens once, after it.
    """
    trimmed = trim_all(raw_sales.select(*SALES_TEXT, "landed_at"), SALES_TEXT)
    latest = keep_first(trimmed.where(valid_sales_line()), ["order_id"],
                        [F.col("landed_at").desc()] + ascending_nulls_first(SALES_TEXT))
    return conform(with_sales_derivations(type_sales(latest)), schemas.FACT_SALES)


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    cols = ["customer_id", "customer_name", "segment", "region", "country"]
    cleaned = (trim_all(raw_customers.select(*cols), cols)
               .where(~is_blank("customer_id"))
               .withColumn("customer_name", title_case("customer_name")))
    one = keep_first(cleaned, ["customer_id"], ascending_nulls_first(cols[1:]))
    return conform(one.withColumn("region_sort", region_sort(F.col("region"))),
                   schemas.DIM_CUSTOMERS)


def with_profit_margin(products: DataFrame) -> DataFrame:
    price, cost = F.col("unit_price"), F.col("unit_cost")
    margin = F.when(cost.isNotNull() & (price > 0), F.round((price - cost) / price, 4))
    return products.withColumn("profit_margin", margin.cast("double"))


def clean_products(raw_products: DataFrame) -> DataFrame:
    text = ["product_id", "product_name", "category", "sub_category"]
    typed = (trim_all(raw_products, text)
             .withColumns({"unit_price": parse_decimal(F.trim("unit_price"), 10, 2),
                           "unit_cost": parse_decimal(F.trim("unit_cost"), 10, 2)})
             .where(~is_blank("product_id") & (F.col("unit_price") > 0)))
    one = keep_first(typed, ["product_id"], ascending_nulls_first(
        ["product_name", "category", "sub_category", "unit_price", "unit_cost"]))
    return conform(with_profit_margin(one).withColumn("price_tier", price_tier(F.col("unit_price"))),
                   schemas.DIM_PRODUCTS)


def clean_returns(raw_returns: DataFrame) -> DataFrame:
    text = ["return_id", "original_order_id", "return_date", "product_id", "quantity", "reason",
            "refund_amount"]
    typed = (trim_all(raw_returns.select(*text), text)
             .withColumns({"return_date": strict_date("return_date"),
                           "quantity": parse_int("quantity"),
                           "refund_amount": parse_decimal("refund_amount", 15, 2)})
             .where(~is_blank("return_id") & (F.col("refund_amount") > 0) & (F.col("quantity") > 0)))
    one = keep_first(typed, ["return_id"], ascending_nulls_first(text[1:]))
    return conform(one.withColumn("return_category", return_category(F.col("reason"))),
                   schemas.FACT_RETURNS)


def clean_targets(raw_targets: DataFrame) -> DataFrame:
    """Typed targets; every raw row is kept, repeats included."""
    t = {c: F.trim(c) for c in ["year", "month", "region", "category", "target_revenue",
                                  "target_orders"]}
    return raw_targets.select(
        parse_int(t["year"]).alias("year"),
        parse_int(t["month"]).alias("month"),
        t["region"].alias("region"),
        t["category"].alias("category"),
        parse_decimal(t["target_revenue"], 15, 2).alias("target_revenue"),
        parse_int(t["target_orders"]).alias("target_orders"))


def clean_reps(raw_reps: DataFrame) -> DataFrame:
    """Trimmed reps; repeated ids and exact copies stay."""
    return trim_all(raw_reps.select("rep_id", "rep_name", "region"), ["rep_id", "rep_name", "region"])


# Reference SQL (DuckDB dialect) over the raw tables registered under their
# names. It states the silver rules independently of the DataFrame code above
# and is used by the tests to check it. ``SILVER_CTES`` defines clean_sales,
# clean_customers, clean_products, clean_returns, clean_targets and
# clean_reps as common table expressions.
def _sql_int(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+$') THEN TRY_CAST({x} AS INTEGER) END"


def _sql_dec(x: str, p: int, s: int) -> str:
    return (f"CASE WHEN regexp_matches({x}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
            f"THEN TRY_CAST({x} AS DECIMAL({p},{s})) END")


def _sql_date(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def _sql_nulls_first(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


def _sql_tier(d: str) -> str:
    return (f"CASE WHEN {d} IS NULL OR {d} < 0 OR {d} > 1 THEN NULL WHEN {d} = 0 THEN 'No Discount' "
            f"WHEN {d} <= 0.05 THEN '1-5%' WHEN {d} <= 0.10 THEN '6-10%' WHEN {d} <= 0.15 THEN '11-15%' "
            f"WHEN {d} <= 0.20 THEN '16-20%' ELSE '20%+' END")


SILVER_CTES = f"""
WITH s_trim AS (
  SELECT {", ".join(f"trim({c}) AS {c}" for c in SALES_TEXT)}, landed_at FROM raw_sales
), s_valid AS (
  SELECT * FROM s_trim
  WHERE {_sql_int("quantity")} > 0 AND {_sql_dec("total_amount", 15, 2)} > 0
    AND coalesce(customer_id, '') <> '' AND coalesce(product_id, '') <> ''
), s_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY landed_at DESC, {_sql_nulls_first(SALES_TEXT)}) AS rn
    FROM s_valid)
  WHERE rn = 1
), s_typed AS (
  SELECT order_id, {_sql_date("order_date")} AS order_date, {_sql_date("ship_date")} AS ship_date,
         customer_id, product_id, rep_id, channel, payment_method,
         {_sql_int("quantity")} AS quantity, {_sql_dec("unit_price", 10, 2)} AS unit_price,
         {_sql_dec("discount_pct", 5, 2)} AS discount_pct, {_sql_dec("total_amount", 15, 2)} AS total_amount,
         {_sql_dec("cost_amount", 15, 2)} AS cost_amount, {_sql_dec("profit", 15, 2)} AS profit
  FROM s_one
), clean_sales AS (
  SELECT *, CAST(ship_date - order_date AS INTEGER) AS shipping_days,
         CAST(round(total_amount - coalesce(discount_pct, 0) * total_amount, 2) AS DECIMAL(15,2)) AS net_amount,
         discount_pct > 0 AS has_discount, {_sql_tier("discount_pct")} AS discount_tier,
         CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month
  FROM s_typed
), c_trim AS (
  SELECT trim(customer_id) AS customer_id,
         array_to_string(list_transform(string_split(trim(customer_name), ' '),
                                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS customer_name,
         trim(segment) AS segment, trim(region) AS region, trim(country) AS country
  FROM raw_customers WHERE coalesce(trim(customer_id), '') <> ''
), clean_customers AS (
  SELECT customer_id, customer_name, segment, region, country,
         CASE region WHEN 'North America' THEN 1 WHEN 'Europe' THEN 2 WHEN 'Asia Pacific' THEN 3
                     WHEN 'Latin America' THEN 4 WHEN 'Middle East & Africa' THEN 5 ELSE 6 END AS region_sort
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
          ORDER BY {_sql_nulls_first(["customer_name", "segment", "region", "country"])}) AS rn FROM c_trim)
  WHERE rn = 1
), p_typed AS (
  SELECT trim(product_id) AS product_id, trim(product_name) AS product_name, trim(category) AS category,
         trim(sub_category) AS sub_category, {_sql_dec("trim(unit_price)", 10, 2)} AS unit_price,
         {_sql_dec("trim(unit_cost)", 10, 2)} AS unit_cost
  FROM raw_products
), clean_products AS (
  SELECT product_id, product_name, category, sub_category, unit_price, unit_cost,
         CASE WHEN unit_cost IS NOT NULL THEN
           CAST(round(CAST(unit_price - unit_cost AS DECIMAL(38,10)) / unit_price, 4) AS DOUBLE) END AS profit_margin,
         CASE WHEN unit_price >= 1000 THEN 'Premium' WHEN unit_price >= 500 THEN 'Mid-Range'
              WHEN unit_price >= 100 THEN 'Standard' ELSE 'Budget' END AS price_tier
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
          {_sql_nulls_first(["product_name", "category", "sub_category", "unit_price", "unit_cost"])}) AS rn
        FROM p_typed WHERE coalesce(product_id, '') <> '' AND unit_price > 0)
  WHERE rn = 1
), r_typed AS (
  SELECT trim(return_id) AS return_id, trim(original_order_id) AS original_order_id,
         {_sql_date("trim(return_date)")} AS return_date, trim(product_id) AS product_id,
         {_sql_int("trim(quantity)")} AS quantity, trim(reason) AS reason,
         {_sql_dec("trim(refund_amount)", 15, 2)} AS refund_amount
  FROM raw_returns
), clean_returns AS (
  SELECT * EXCLUDE (rn), CASE WHEN reason IN ('Defective', 'Quality Issue') THEN 'Quality'
                             WHEN reason = 'Damaged in Shipping' THEN 'Shipping'
                             ELSE 'Customer Decision' END AS return_category
  FROM (SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY
          {_sql_nulls_first(["original_order_id", "return_date", "product_id", "quantity", "reason", "refund_amount"])}) AS rn
        FROM r_typed WHERE coalesce(return_id, '') <> '' AND refund_amount > 0 AND quantity > 0)
  WHERE rn = 1
), clean_targets AS (
  SELECT {_sql_int("trim(year)")} AS year, {_sql_int("trim(month)")} AS month, trim(region) AS region,
         trim(category) AS category, {_sql_dec("trim(target_revenue)", 15, 2)} AS target_revenue,
         {_sql_int("trim(target_orders)")} AS target_orders
  FROM raw_targets
), clean_reps AS (
  SELECT trim(rep_id) AS rep_id, trim(rep_name) AS rep_name, trim(region) AS region FROM raw_reps
), calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS INTEGER) AS year, 'Q' || quarter(d) AS quarter, CAST(month(d) AS INTEGER) AS month,
         strftime(d, '%B') AS month_name, strftime(d, '%A') AS day_of_week,
         CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         'FY' || CASE WHEN month(d) >= 7 THEN year(d) ELSE year(d) - 1 END AS fiscal_year,
         'FQ' || (((month(d) - 7 + 12) % 12) // 3 + 1) AS fiscal_quarter
  FROM range(DATE '2023-01-01', DATE '2025-07-01', INTERVAL 1 DAY) AS t(d)
)
"""

CLEAN_SALES_SQL = SILVER_CTES + "SELECT * FROM clean_sales"
CLEAN_CUSTOMERS_SQL = SILVER_CTES + "SELECT * FROM clean_customers"
CLEAN_PRODUCTS_SQL = SILVER_CTES + "SELECT * FROM clean_products"
CLEAN_RETURNS_SQL = SILVER_CTES + "SELECT * FROM clean_returns"
CLEAN_TARGETS_SQL = SILVER_CTES + "SELECT * FROM clean_targets"
CLEAN_REPS_SQL = SILVER_CTES + "SELECT * FROM clean_reps"
