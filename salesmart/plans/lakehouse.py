"""Access to the raw feeds and the silver star of one lakehouse root."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas
from salesmart.operators import calendar, cleaning
from salesmart.sources.tables import read_table


class Lakehouse:
    """Lazily built silver tables over the raw feeds found under ``root``.

    Each property is a lazy DataFrame; nothing is read until an action runs,
    and Catalyst prunes the columns each job needs down to the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def sales(self) -> DataFrame:
        return cleaning.clean_sales(self.raw("raw_sales"))

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw("raw_customers"))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("raw_products"))

    @cached_property
    def returns(self) -> DataFrame:
        return cleaning.clean_returns(self.raw("raw_returns"))

    @cached_property
    def targets(self) -> DataFrame:
        return cleaning.clean_targets(self.raw("raw_targets"))

    @cached_property
    def reps(self) -> DataFrame:
        return cleaning.clean_reps(self.raw("raw_reps"))

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar.build_calendar(self.spark)


class SilverLakehouse(Lakehouse):
    """The same accessors over silver tables already written by the daily load.

    Marts and measures then scan typed Parquet with pruned columns and pushed
    filters (and partition pruning on the sales fact) instead of re-cleaning
    the raw feeds; raw feeds stay readable from ``raw_root``.
    """

    def __init__(self, spark: SparkSession, silver_root: str, raw_root: str | None = None):
        super().__init__(spark, raw_root or silver_root)
        self.silver_root = silver_root.rstrip("/")

    def _silver(self, name: str, ddl: str) -> DataFrame:
        from salesmart.functions.columns import conform
        return conform(self.spark.read.parquet(f"{self.silver_root}/{name}"), ddl)

    @cached_property
    def sales(self) -> DataFrame:
        return self._silver("fact_sales", schemas.FACT_SALES)

    @cached_property
    def customers(self) -> DataFrame:
        return self._silver("dim_customers", schemas.DIM_CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self._silver("dim_products", schemas.DIM_PRODUCTS)

    @cached_property
    def returns(self) -> DataFrame:
        return self._silver("fact_returns", schemas.FACT_RETURNS)

    @cached_property
    def targets(self) -> DataFrame:
        return self._silver("fact_targets", schemas.FACT_TARGETS)

    @cached_property
    def reps(self) -> DataFrame:
        return self._silver("dim_sales_reps", schemas.DIM_SALES_REPS)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._silver("dim_date", schemas.DIM_DATE)
