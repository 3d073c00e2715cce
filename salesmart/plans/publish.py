"""Where jobs leave their results: tables below a folder, and views for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.functions.columns import conform
from salesmart.session import fresh_dir
from salesmart.sources import files


def write_table(df: DataFrame, name: str, out_root: str | None = None) -> DataFrame:
    """Overwrite the table ``name`` below ``out_root`` (by default a new shared folder) and read it back."""
    path = f"{out_root or fresh_dir(df.sparkSession, 'tables')}/{name}"
    files.write_parquet(df, path)
    return conform(df.sparkSession.read.parquet(path), df.schema)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register the view ``name`` for the session's SQL users, replacing an older one, and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
