"""File sources and sinks: delimited text, partitioned Parquet, catalog tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header row, comma-separated, UTF-8; every column read as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


# Text written for a null value, so that an empty string and a null stay apart.
CSV_NULL = "\\N"


def read_typed_csv(spark: SparkSession, path: str, schema: str | StructType,
                   null_value: str = CSV_NULL) -> DataFrame:
    """A declared schema over delimited text; values that do not fit become null."""
    return (spark.read.option("header", True).option("mode", "PERMISSIVE")
            .option("multiLine", True).option("nullValue", null_value)
            .schema(schema).csv(path))


def read_inferred_csv(spark: SparkSession, path: str, date_cols: tuple[str, ...] = ()) -> DataFrame:
    """Ad-hoc preview with inferred types; named columns parsed as yyyy-MM-dd dates."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    return df.withColumns({c: F.try_to_date(F.col(c).cast("string"), "yyyy-MM-dd")
                           for c in date_cols})


# In a local or mounted folder, Hadoop's usual file system adds a checksum file to each file and starts further
# processes to set the permissions of both, which counts where files are many. Other stores are not affected.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Delimited text with a header, values exactly as given.

    Spark trims values by default when writing and writes null and empty text
    alike; here nothing is trimmed and null is written as ``\\N``.
    """
    writer = (df.write.mode("overwrite").options(**PLAIN_LOCAL_FILES).option("header", True).option("nullValue", CSV_NULL)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                  max_records_per_file: int = 5_000_000) -> None:
    """Overwrite Snappy Parquet, optionally laid out in partition folders.

    Rows of one partition folder are dealt out to a few tasks that follow each other, so each
    task writes a few folders and a large one is split over several files. Ranges would balance
    tasks as well, but finding them computes all rows once more.
    """
    if partition_by:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        share = F.pmod(F.xxhash64(*df.columns), F.lit(math.ceil(math.sqrt(n))))
        df = df.repartitionById(n, F.pmod(F.xxhash64(*partition_by) % n + share, F.lit(n)).cast("int"))
    writer = (df.write.mode("overwrite").option("compression", "snappy")
              .option("maxRecordsPerFile", max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_partition(spark: SparkSession, path: str, filters: dict[str, object]) -> DataFrame:
    """Read only the partition folders matching ``filters`` (partition pruning)."""
    df = spark.read.parquet(path)
    for c, v in filters.items():
        df = df.where(F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)))
    return df


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def save_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite a catalog table stored as Parquet files at ``path``; read it back by name."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register existing Parquet files as a catalog table, replacing an older definition."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    if spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = '# Partition Information'").count():
        # Partition folders written before registration are added to the catalog.
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def overwrite_merging_schema(spark: SparkSession, df: DataFrame, path: str,
                             existing: StructType | None) -> DataFrame:
    """Overwrite ``path`` with ``df``, keeping columns of ``existing`` that ``df`` lacks as null.

    ``existing`` is the schema of the table before the overwrite (read it
    before calling: Spark cannot overwrite a path it is still reading).
    """
    merged = df
    if existing is not None:
        old = spark.createDataFrame([], existing)
        merged = old.unionByName(df, allowMissingColumns=True)
        extra = [c for c in df.columns if c not in existing.fieldNames()]
        merged = merged.select(*existing.fieldNames(), *extra)
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
