"""Read the landed tables of a lakehouse root with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table as Parquet, read with its declared schema when it has one.

    A declared schema keeps raw feeds all-text even if a writer inferred types,
    and lets the scan prune columns and push filters without inference.
    """
    reader = spark.read
    ddl = schemas.RAW_TABLES.get(name)
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(root, name))
