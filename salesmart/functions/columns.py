"""Column expressions: parsing, cleaning, safe arithmetic and formatting.

Everything here returns a ``Column`` built from Spark built-ins so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INT_SHAPE = r"^[+-]?[0-9]+$"
_NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; any other shape or an impossible day gives null."""
    c = col(c)
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_int(c: str | Column) -> Column:
    """Integer text ('07' is 7) to int; anything else gives null."""
    c = col(c)
    return F.when(c.rlike(_INT_SHAPE), c.try_cast("int"))


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Plain decimal text to ``decimal(precision, scale)``; anything else gives null."""
    c = col(c)
    return F.when(c.rlike(_NUMBER_SHAPE), c.try_cast(f"decimal({precision},{scale})"))


def is_blank(c: str | Column) -> Column:
    """Null or empty after trimming."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def div0(a: Column, b: Column) -> Column:
    """``a / b`` as a double, or 0 when ``b`` is zero or null."""
    return F.when(b.isNull() | (b == 0), F.lit(0.0)).otherwise(
        a.cast("double") / b.cast("double"))


def rounded_mean(value: str | Column, places: int) -> Column:
    """Mean of a decimal column, rounded once, half away from zero.

    Spark's own mean of decimals is already rounded before an outer ``round`` sees it.
    """
    total, n = F.sum(col(value)), F.count(col(value))
    steps = F.call_function("div", F.abs(total) * (2 * 10 ** places) + n, 2 * n)
    return F.when(n > 0, F.signum(total.cast("double")) * steps / float(10 ** places))


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest."""
    return F.initcap(col(c))


def money_text(c: Column) -> Column:
    """``$1,234,567.80``; a minus sign goes before the dollar sign."""
    body = F.format_number(F.abs(c), 2)
    return F.when(c.isNull(), F.lit(None)).when(
        c < 0, F.concat(F.lit("-$"), body)).otherwise(F.concat(F.lit("$"), body))


def conform(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Select and cast ``df`` to exactly the columns and types of ``schema``."""
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def trim_all(df: DataFrame, columns: list[str]) -> DataFrame:
    """Trim surrounding spaces of the named text columns, keeping null as null."""
    return df.withColumns({c: F.trim(F.col(c)) for c in columns})
