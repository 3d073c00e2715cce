"""Typed tables over the raw feeds where they lie, with defaults in place of unreadable values.

The tables are views over the raw files: types and defaults are applied while reading, so a
feed that grows needs no new load, and Spark still reads only the columns that a query names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.session import fresh_dir
from salesmart.sources import files
from salesmart.sources.tables import table_path

# Table: raw feed and the silver schema whose types its columns have.
TABLES = {
    "dim_customers": ("raw_customers", schemas.DIM_CUSTOMERS), "dim_products": ("raw_products", schemas.DIM_PRODUCTS),
    "dim_sales_reps": ("raw_reps", schemas.DIM_SALES_REPS), "fact_sales": ("raw_sales", schemas.FACT_SALES),
    "fact_returns": ("raw_returns", schemas.FACT_RETURNS), "fact_targets": ("raw_targets", schemas.FACT_TARGETS),
}
DELIVERY = ("source_file", "landed_at")
DEFAULTS = {"string": "''", "date": "DATE '1900-01-01'"}  # numbers: 0


def read_value(column: str, kind: str) -> str:
    """Spark SQL of a text column's value as its type; null where it is missing or unreadable."""
    text = f"trim(`{column}`)"
    if kind == "string":
        return f"nullif({text}, '')"
    if kind == "date":
        return f"CASE WHEN {text} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date({text}, 'yyyy-MM-dd') END"
    shape = "^[+-]?[0-9]+$" if kind == "int" else "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
    return f"CASE WHEN {text} RLIKE '{shape}' THEN try_cast({text} AS {kind}) END"


def typed_columns(table: str) -> dict[str, str]:
    """The feed's own columns and their types."""
    feed, silver = TABLES[table]
    raw, types = (dict(column.split(" ") for column in ddl.split(", ")) for ddl in (schemas.RAW_TABLES[feed], silver))
    return {c: types[c] for c in raw if c not in DELIVERY}


def define_table(spark: SparkSession, database: str, table: str, raw_root: str) -> None:
    """Create or replace one typed table over its feed."""
    columns = ", ".join(f"coalesce({read_value(c, kind)}, CAST({DEFAULTS.get(kind, '0')} AS {kind})) AS `{c}`"
                        for c, kind in typed_columns(table).items())
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{table} AS SELECT {columns} FROM parquet.`{table_path(raw_root, TABLES[table][0])}`")


def count_defaults(spark: SparkSession, table: str, raw_root: str) -> DataFrame:
    """Rows of a table, and how many values of each column had to be replaced, in one pass."""
    columns = typed_columns(table)
    counts = spark.read.parquet(table_path(raw_root, TABLES[table][0])).agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.expr(read_value(c, kind)).isNull()).alias(c) for c, kind in columns.items()])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), "row_count", F.col(c).alias("defaulted"))
            for c, kind in columns.items()]
    return counts.select(F.lit(table).alias("table_name"), F.explode(F.array(*rows)).alias("c")).select("table_name", "c.*")


def publish_tables(spark: SparkSession, database: str, raw_root: str, location: str) -> DataFrame:
    """Publish the six typed tables, replacing older ones, and report how many values took a default."""
    files.create_database(spark, database, f"{location}/{database}.db")
    for table in TABLES:
        define_table(spark, database, table, raw_root)
    return reduce(DataFrame.unionAll, [count_defaults(spark, table, raw_root) for table in TABLES])


def external_tables_with_defaults(spark: SparkSession, root: str) -> DataFrame:
    return publish_tables(spark, "external_sales", root, fresh_dir(spark, "external_sales"))


def _missing(column: str, kind: str) -> str:
    text = f"trim({column})"
    if kind == "string":
        return f"coalesce({text}, '') = ''"
    if kind == "date":
        return f"NOT coalesce(regexp_matches({text}, '^\\d{{4}}-\\d\\d-\\d\\d$') AND try_strptime({text}, '%Y-%m-%d') IS NOT NULL, false)"
    shape = "^[+-]?\\d+$" if kind == "int" else "^[+-]?(\\d+\\.?\\d*|\\.\\d+)$"
    return f"NOT coalesce(regexp_matches({text}, '{shape}') AND TRY_CAST({text} AS {kind}) IS NOT NULL, false)"


# Reference SQL (DuckDB dialect) for the report.
EXTERNAL_TABLES_WITH_DEFAULTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{kind}' AS data_type, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {_missing(c, kind)}) AS defaulted FROM {feed}"
    for table, (feed, _) in TABLES.items() for c, kind in typed_columns(table).items())
