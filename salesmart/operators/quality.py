"""Data-quality gates and schema-on-read with type defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart import schemas
from salesmart.functions.columns import is_blank, parse_decimal, parse_int, strict_date

DEFAULT_DATE = "1900-01-01"


def schema_differs(actual: StructType, declared: StructType) -> bool:
    """True when column names, order or types differ (nullability ignored)."""
    a = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    d = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    return a != d


def validate_raw_sales(raw: DataFrame, declared: str = schemas.RAW_SALES) -> DataFrame:
    """Violation count per rule, all rules in one aggregate pass."""
    mismatch = 1 if schema_differs(raw.schema, StructType.fromDDL(declared)) else 0
    t = {c: F.trim(F.col(c)) for c in ["order_id", "order_date", "customer_id", "product_id",
                                         "quantity", "total_amount", "discount_pct"]}
    disc = parse_decimal(t["discount_pct"], 38, 10)
    oid = F.when(~is_blank(t["order_id"]), t["order_id"])
    counts = raw.agg(
        F.count_if(is_blank(t["order_id"])).alias("order_id_missing"),
        F.count_if(strict_date(t["order_date"]).isNull()).alias("order_date_invalid"),
        F.count_if(is_blank(t["customer_id"])).alias("customer_id_missing"),
        F.count_if(is_blank(t["product_id"])).alias("product_id_missing"),
        F.count_if(F.coalesce(parse_int(t["quantity"]) <= 0, F.lit(True))).alias("quantity_invalid"),
        F.count_if(F.coalesce(parse_decimal(t["total_amount"], 38, 10) <= 0, F.lit(True)))
         .alias("total_amount_invalid"),
        F.count_if(F.coalesce((disc < 0) | (disc > 1), F.lit(True))).alias("discount_invalid"),
        (F.count(F.lit(1)) - F.count_distinct(oid)).alias("duplicate_order_id"))
    rules = ["schema_mismatch", "order_id_missing", "order_date_invalid", "customer_id_missing",
             "product_id_missing", "quantity_invalid", "total_amount_invalid", "discount_invalid",
             "duplicate_order_id"]
    with_schema = counts.withColumn("schema_mismatch", F.lit(mismatch).cast("bigint"))
    return with_schema.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules
    ])).alias("v")).select("v.*")


def typed_sales_with_defaults(raw: DataFrame) -> DataFrame:
    """Every raw row typed; unreadable numbers are 0, dates 1900-01-01, null text ''."""
    text = ["order_id", "customer_id", "product_id", "rep_id", "channel", "payment_method"]

    def t(c):
        return F.trim(F.col(c))

    def zero(e, typ):
        return F.coalesce(e, F.lit(0).cast(typ))

    def day(c):
        return F.coalesce(strict_date(t(c)), F.lit(DEFAULT_DATE).cast("date"))

    return raw.select(
        F.coalesce(t("order_id"), F.lit("")).alias("order_id"),
        day("order_date").alias("order_date"), day("ship_date").alias("ship_date"),
        *[F.coalesce(t(c), F.lit("")).alias(c) for c in text[1:]],
        zero(parse_int(t("quantity")), "int").alias("quantity"),
        zero(parse_decimal(t("unit_price"), 10, 2), "decimal(10,2)").alias("unit_price"),
        zero(parse_decimal(t("discount_pct"), 5, 2), "decimal(5,2)").alias("discount_pct"),
        zero(parse_decimal(t("total_amount"), 15, 2), "decimal(15,2)").alias("total_amount"),
        zero(parse_decimal(t("cost_amount"), 15, 2), "decimal(15,2)").alias("cost_amount"),
        zero(parse_decimal(t("profit"), 15, 2), "decimal(15,2)").alias("profit"),
        "source_file", "landed_at")


# Reference SQL (DuckDB dialect) for the validation gate and typed defaults over raw_sales.
_INT = "CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+$') THEN TRY_CAST({x} AS INTEGER) END"
_DEC = ("CASE WHEN regexp_matches({x}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
        "THEN TRY_CAST({x} AS DECIMAL({p},{s})) END")
_DATE = ("CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
         "THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def _t(c: str) -> str:
    return f"trim({c})"


VALIDATE_RAW_SALES_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE coalesce({_t('order_id')}, '') = '') AS order_id_missing,
         count(*) FILTER (WHERE {_DATE.format(x=_t('order_date'))} IS NULL) AS order_date_invalid,
         count(*) FILTER (WHERE coalesce({_t('customer_id')}, '') = '') AS customer_id_missing,
         count(*) FILTER (WHERE coalesce({_t('product_id')}, '') = '') AS product_id_missing,
         count(*) FILTER (WHERE coalesce({_INT.format(x=_t('quantity'))} <= 0, true)) AS quantity_invalid,
         count(*) FILTER (WHERE coalesce({_DEC.format(x=_t('total_amount'), p=38, s=10)} <= 0, true))
           AS total_amount_invalid,
         count(*) FILTER (WHERE coalesce({_DEC.format(x=_t('discount_pct'), p=38, s=10)} NOT BETWEEN 0 AND 1, true))
           AS discount_invalid,
         count(*) - count(DISTINCT CASE WHEN coalesce({_t('order_id')}, '') <> '' THEN {_t('order_id')} END)
           AS duplicate_order_id
  FROM raw_sales)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'schema_mismatch' AS rule, 0 AS violations
  UNION ALL SELECT * FROM (UNPIVOT c ON COLUMNS(*) INTO NAME rule VALUE violations))"""

TYPED_SALES_WITH_DEFAULTS_SQL = f"""
SELECT coalesce({_t('order_id')}, '') AS order_id,
       coalesce({_DATE.format(x=_t('order_date'))}, DATE '1900-01-01') AS order_date,
       coalesce({_DATE.format(x=_t('ship_date'))}, DATE '1900-01-01') AS ship_date,
       coalesce({_t('customer_id')}, '') AS customer_id, coalesce({_t('product_id')}, '') AS product_id,
       coalesce({_t('rep_id')}, '') AS rep_id, coalesce({_t('channel')}, '') AS channel,
       coalesce({_t('payment_method')}, '') AS payment_method,
       coalesce({_INT.format(x=_t('quantity'))}, 0) AS quantity,
       coalesce({_DEC.format(x=_t('unit_price'), p=10, s=2)}, 0) AS unit_price,
       coalesce({_DEC.format(x=_t('discount_pct'), p=5, s=2)}, 0) AS discount_pct,
       coalesce({_DEC.format(x=_t('total_amount'), p=15, s=2)}, 0) AS total_amount,
       coalesce({_DEC.format(x=_t('cost_amount'), p=15, s=2)}, 0) AS cost_amount,
       coalesce({_DEC.format(x=_t('profit'), p=15, s=2)}, 0) AS profit,
       source_file, landed_at
FROM raw_sales"""


def late_landing_summary(raw: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per landing month: valid sales lines landed, how many landed late, and the longest lag.

    A line is late when it lands more than ``late_after_days`` days after its
    order date; incremental loads must still accept such lines.
    """
    from salesmart.operators.cleaning import valid_sales_line
    cols = ["quantity", "total_amount", "customer_id", "product_id", "order_date"]
    lines = (raw.select(*[F.trim(c).alias(c) for c in cols], "landed_at").where(valid_sales_line())
             .withColumn("lag_days", F.datediff(F.to_date("landed_at"), strict_date(F.col("order_date")))))
    out = lines.groupBy(F.trunc(F.to_date("landed_at"), "month").alias("landing_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lag_days") > late_after_days).alias("late_lines"),
        F.max("lag_days").alias("max_lag_days"))
    return out.withColumn("late_share", F.col("late_lines") / F.col("lines")).select(
        "landing_month", "lines", "late_lines", "late_share", F.col("max_lag_days").cast("int"))


def count_violations(df: DataFrame, rules: dict[str, "F.Column"]) -> DataFrame:
    """One row per rule with the number of rows for which its predicate is true, in one pass."""
    counts = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules.items()])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("violations")) for n in rules
    ])).alias("v")).select("v.*")
