"""The gate of the sales load: which raw rows are refused, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.functions.columns import is_blank, parse_decimal, parse_int

CHECKED = ["order_id", "customer_id", "product_id", "quantity", "total_amount"]
QUARANTINE = "order_id string, source_file string, landed_at timestamp, reasons array<string>"


class SchemaMismatch(ValueError):
    """A feed whose columns differ from its declared schema; nothing of it is loaded."""


def require_schema(actual: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` naming every column that is missing, unknown or of another type."""
    found, wanted = ({f.name: f.dataType.simpleString() for f in s.fields} for s in (actual, declared))
    differing = [f"{c}: {found.get(c, 'missing')} instead of {wanted.get(c, 'no such column')}"
                 for c in dict.fromkeys([*wanted, *found]) if found.get(c) != wanted.get(c)]
    if differing:
        raise SchemaMismatch("columns differ from the declared schema: " + "; ".join(differing))


def refusal_rules() -> dict[str, Column]:
    """Conditions, over trimmed text, under which the sales fact takes no row; each is true or false, never null."""
    positive = lambda value: F.coalesce(value > 0, F.lit(False))
    return {"customer_id_missing": is_blank("customer_id"), "product_id_missing": is_blank("product_id"),
            "quantity_invalid": ~positive(parse_int("quantity")),
            "total_amount_invalid": ~positive(parse_decimal("total_amount", 15, 2))}


def with_reasons(raw: DataFrame) -> DataFrame:
    """``order_id, source_file, landed_at, reasons`` of every raw row; a row without reasons can be loaded."""
    rules = refusal_rules()
    trimmed = raw.select(*[F.trim(c).alias(c) for c in CHECKED], "source_file", "landed_at")
    reasons = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return trimmed.select("order_id", "source_file", "landed_at", reasons.alias("reasons"))


# Reference SQL (DuckDB dialect) for the refused rows.
GATED_SALES_LOAD_SQL = """
SELECT trim(order_id) AS order_id, source_file, landed_at, list_filter([
         CASE WHEN coalesce(trim(customer_id), '') = '' THEN 'customer_id_missing' END,
         CASE WHEN coalesce(trim(product_id), '') = '' THEN 'product_id_missing' END,
         CASE WHEN NOT coalesce(regexp_matches(trim(quantity), '^[+-]?[0-9]+$') AND TRY_CAST(trim(quantity) AS INTEGER) > 0, false)
              THEN 'quantity_invalid' END,
         CASE WHEN NOT coalesce(regexp_matches(trim(total_amount), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
                                AND TRY_CAST(trim(total_amount) AS DECIMAL(15,2)) > 0, false)
              THEN 'total_amount_invalid' END], lambda x: x IS NOT NULL) AS reasons
FROM raw_sales WHERE len(reasons) > 0"""
