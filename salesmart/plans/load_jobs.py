"""Lakehouse loads: raw landing, silver and gold tables, exports and the SQL catalog.

Jobs that write take their output location from the caller; the ``(spark,
root)`` entry points write below a fresh folder of the shared folder named
by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.columns import conform
from salesmart.operators import marts, quality, rfm
from salesmart.operators.cleaning import SILVER_CTES
from salesmart.plans.lakehouse import Lakehouse
from salesmart.sources import files
from salesmart.sources.tables import table_path
from salesmart.session import fresh_dir

SILVER_TABLES = ("dim_customers", "dim_products", "dim_sales_reps", "dim_date", "fact_sales",
                 "fact_returns", "fact_targets")
GOLD_TABLES = ("gold_monthly_summary", "gold_customer_rfm")
SALES_PARTITIONS = ("order_year", "order_month")

SILVER_SCHEMAS = {
    "dim_customers": schemas.DIM_CUSTOMERS, "dim_products": schemas.DIM_PRODUCTS,
    "dim_sales_reps": schemas.DIM_SALES_REPS, "dim_date": schemas.DIM_DATE,
    "fact_sales": schemas.FACT_SALES, "fact_returns": schemas.FACT_RETURNS,
    "fact_targets": schemas.FACT_TARGETS,
}


def write_silver(lh: Lakehouse, out_root: str) -> dict[str, str]:
    """Write the seven silver tables (overwrite); the sales fact by order year and month."""
    frames = {"dim_customers": lh.customers, "dim_products": lh.products,
              "dim_sales_reps": lh.reps, "dim_date": lh.calendar, "fact_sales": lh.sales,
              "fact_returns": lh.returns, "fact_targets": lh.targets}
    paths = {name: f"{out_root}/{name}" for name in frames}
    write_all({name: (df, paths[name], SALES_PARTITIONS if name == "fact_sales" else ())
               for name, df in frames.items()})
    return paths


def write_all(outputs: dict[str, tuple[DataFrame, str, tuple[str, ...]]], parallel: int = 4) -> None:
    """Write independent tables as concurrent Spark jobs.

    Small dimension writes are single-task jobs; submitting them together lets
    them share the executors with the large fact write instead of queueing.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(files.write_parquet, df, path, by) for df, path, by in outputs.values()]
        for f in futures:
            f.result()


def read_silver(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Silver tables read back from their files, columns in their declared order."""
    return {name: conform(spark.read.parquet(p), SILVER_SCHEMAS[name]) for name, p in paths.items()}


def profile(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row and column count of each written table, in one job over all of them."""
    parts = []
    for name, p in paths.items():
        df = spark.read.parquet(p)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count")))
    return reduce(DataFrame.unionByName, parts)


def run_medallion(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Raw feeds → silver star → gold tables → profile. Rerunning overwrites every table.

    Gold tables are built from the silver files just written, so the silver
    plans run once.
    """
    lh = Lakehouse(spark, raw_root)
    paths = write_silver(lh, out_root)
    s = read_silver(spark, paths)
    gold = {
        "gold_monthly_summary": marts.gold_monthly_summary(s["fact_sales"], s["dim_customers"],
                                                           s["dim_products"]),
        "gold_customer_rfm": rfm.customer_rfm(s["fact_sales"], s["dim_customers"]),
    }
    for name in gold:
        paths[name] = f"{out_root}/{name}"
    write_all({name: (df, paths[name], ()) for name, df in gold.items()})
    return profile(spark, paths)


def medallion_load(spark: SparkSession, root: str) -> DataFrame:
    return run_medallion(spark, root, fresh_dir(spark, "lakehouse"))


def ingest_raw(spark: SparkSession, raw: DataFrame, raw_zone: str,
               folders_per_task: int = 50) -> DataFrame:
    """Land every row unchanged as CSV with a header, one folder per delivered file.

    The write is split by file name into enough tasks that each creates about
    ``folders_per_task`` folders (a fixed count, so adaptive execution does not
    merge them into one task that creates every folder in turn). Rows copied
    per file are counted from the same input in one pass over its file-name
    column; the write commits all files or none.
    """
    per_file = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_copied")).cache()
    n_files = per_file.count()
    tasks = max(spark.sparkContext.defaultParallelism, -(-n_files // folders_per_task))
    files.write_csv(raw.repartition(tasks, "source_file"), raw_zone, partition_by=("source_file",))
    return per_file


def ingest_raw_copy(spark: SparkSession, root: str) -> DataFrame:
    raw = Lakehouse(spark, root).raw("raw_sales")
    return ingest_raw(spark, raw, fresh_dir(spark, "raw_zone"))


def export_partitioned_sales(spark: SparkSession, sales: DataFrame, path: str) -> DataFrame:
    """Write sales in order_year/order_month folders; rows per written partition."""
    files.write_parquet(sales, path, partition_by=SALES_PARTITIONS)
    written = spark.read.parquet(path)
    return conform(written.groupBy(*SALES_PARTITIONS).agg(F.count(F.lit(1)).alias("row_count")),
                   "order_year int, order_month int, row_count bigint")


def partitioned_sales_export(spark: SparkSession, root: str) -> DataFrame:
    return export_partitioned_sales(spark, Lakehouse(spark, root).sales, fresh_dir(spark, "sales_by_month"))


def read_sales_since(spark: SparkSession, fact_path: str, since: str = "2025-01-01") -> DataFrame:
    """Seven typed columns of lines ordered on or after ``since``.

    The date filter reaches the Parquet scan as a pushed filter and also
    prunes the year folders before ``since``; only the seven columns are read.
    """
    start_year = int(since[:4])
    df = spark.read.parquet(fact_path)
    return (df.where((F.col("order_year") >= start_year)
                     & (F.col("order_date") >= F.lit(since).cast("date")))
            .select("order_id", "order_date", "customer_id", "product_id", "quantity",
                    "total_amount", "profit"))


def sales_since(spark: SparkSession, root: str, since: str = "2025-01-01") -> DataFrame:
    path = fresh_dir(spark, "fact_sales")
    files.write_parquet(Lakehouse(spark, root).sales, path, partition_by=SALES_PARTITIONS)
    return read_sales_since(spark, path, since)


def materialize_monthly_summary(spark: SparkSession, raw_root: str, database: str,
                                location: str) -> DataFrame:
    """Store the curated monthly summary as a named table over Parquet files."""
    lh = Lakehouse(spark, raw_root)
    files.create_database(spark, database, f"{location}/{database}.db")
    summary = marts.curated_monthly_summary(lh.sales, lh.customers, lh.products)
    return files.save_table(summary, f"`{database}`.curated_monthly_summary",
                            f"{location}/curated_monthly_summary")


def curated_monthly_materialize(spark: SparkSession, root: str) -> DataFrame:
    return materialize_monthly_summary(spark, root, "curated", fresh_dir(spark, "curated"))


def view_sql(db: str, rfm_path: str) -> dict[str, str]:
    """Spark SQL of the five analytical views over the registered silver tables."""

    def t(name: str) -> str:
        return f"`{db}`.{name}"

    lines_rc = (f"SELECT s.*, c.region, p.category FROM {t('fact_sales')} s "
                f"JOIN {t('dim_customers')} c ON c.customer_id = s.customer_id "
                f"JOIN {t('dim_products')} p ON p.product_id = s.product_id")
    return {
        "vw_sales_denormalized": f"""
SELECT s.order_id, s.order_date, s.ship_date, s.shipping_days, s.customer_id, c.customer_name, c.segment,
       c.region, c.country, s.product_id, p.product_name, p.category, p.sub_category, s.rep_id,
       r.rep_name AS sales_rep, s.channel, s.payment_method, s.quantity, s.unit_price, s.discount_pct,
       s.total_amount, s.cost_amount, s.profit, d.year, d.quarter, d.month, d.month_name, d.fiscal_year,
       d.fiscal_quarter
FROM {t('fact_sales')} s JOIN {t('dim_customers')} c ON c.customer_id = s.customer_id
JOIN {t('dim_products')} p ON p.product_id = s.product_id JOIN {t('dim_sales_reps')} r ON r.rep_id = s.rep_id
JOIN {t('dim_date')} d ON d.full_date = s.order_date""",
        "vw_monthly_summary": f"""
SELECT d.year, d.month, d.month_name, d.quarter, l.region, l.category,
       count(DISTINCT l.order_id) AS total_orders, count(DISTINCT l.customer_id) AS unique_customers,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity, sum(l.total_amount) AS total_revenue,
       sum(l.cost_amount) AS total_cost, sum(l.profit) AS total_profit,
       avg(CAST(l.discount_pct AS DOUBLE)) AS avg_discount,
       CAST(sum(l.total_amount) AS DOUBLE) / count(DISTINCT l.order_id) AS avg_order_value
FROM ({lines_rc}) l JOIN {t('dim_date')} d ON d.full_date = l.order_date
GROUP BY d.year, d.month, d.month_name, d.quarter, l.region, l.category""",
        "vw_returns_analysis": f"""
SELECT r.return_id, r.original_order_id, r.return_date, p.product_name, p.category, p.sub_category,
       r.quantity AS return_quantity, r.reason AS return_reason, r.refund_amount,
       d.year AS return_year, d.month AS return_month
FROM {t('fact_returns')} r JOIN {t('dim_products')} p ON p.product_id = r.product_id
JOIN {t('dim_date')} d ON d.full_date = r.return_date""",
        "vw_target_vs_actual": f"""
WITH actuals AS (
  SELECT order_year AS year, order_month AS month, region, category,
         sum(total_amount) AS actual_revenue, count(DISTINCT order_id) AS actual_orders
  FROM ({lines_rc}) l GROUP BY order_year, order_month, region, category)
SELECT t.year, t.month, t.region, t.category, t.target_revenue, t.target_orders,
       coalesce(a.actual_revenue, 0) AS actual_revenue, coalesce(a.actual_orders, 0) AS actual_orders,
       coalesce(a.actual_revenue, 0) - t.target_revenue AS revenue_variance,
       CASE WHEN t.target_revenue IS NULL OR t.target_revenue <= 0 THEN 0.0
            ELSE CAST(coalesce(a.actual_revenue, 0) AS DOUBLE) / CAST(t.target_revenue AS DOUBLE) * 100 END
         AS achievement_pct
FROM {t('fact_targets')} t LEFT JOIN actuals a
  ON a.year = t.year AND a.month = t.month AND a.region = t.region AND a.category = t.category""",
        # Quintiles over all customers are computed by the distributed RFM job and
        # stored; the view publishes that table.
        "vw_customer_rfm": f"SELECT * FROM parquet.`{rfm_path}`",
    }


def publish_catalog(spark: SparkSession, paths: dict[str, str], rfm_path: str, out_root: str, database: str) -> list[tuple[str, str]]:
    """Register written silver tables and (re)create the views over them; the name and kind of each object."""
    files.create_database(spark, database, f"{out_root}/{database}.db")
    for name, p in paths.items():
        files.register_table(spark, f"`{database}`.{name}", p)
    views = view_sql(database, rfm_path)
    for name, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS {sql}")
    return [(n, "table") for n in paths] + [(n, "view") for n in views]


def register_catalog(spark: SparkSession, raw_root: str, out_root: str,
                     database: str = "sales") -> DataFrame:
    """Create the database, register the seven silver tables and (re)create five views."""
    lh = Lakehouse(spark, raw_root)
    paths = write_silver(lh, f"{out_root}/silver")
    s = read_silver(spark, paths)
    rfm_path = f"{out_root}/gold/gold_customer_rfm"
    files.write_parquet(rfm.customer_rfm(s["fact_sales"], s["dim_customers"]), rfm_path)
    objects = publish_catalog(spark, paths, rfm_path, out_root, database)
    return reduce(DataFrame.unionByName, [
        spark.table(f"`{database}`.{n}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("object_name"), F.lit(kind).alias("object_type"), "row_count")
        for n, kind in objects])


def register_star_catalog(spark: SparkSession, root: str) -> DataFrame:
    return register_catalog(spark, root, fresh_dir(spark, "catalog"))


def validate_raw_sales(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of the sales landing, read with its own file schema to check it."""
    return quality.validate_raw_sales(spark.read.parquet(table_path(root, "raw_sales")))


def typed_sales_with_defaults(spark: SparkSession, root: str) -> DataFrame:
    return quality.typed_sales_with_defaults(Lakehouse(spark, root).raw("raw_sales"))


def late_landing_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_landing_summary(Lakehouse(spark, root).raw("raw_sales"))


RAW_FEEDS = ("raw_sales", "raw_returns", "raw_customers", "raw_products", "raw_reps", "raw_targets")


def register_external_tables(spark: SparkSession, database: str, raw_root: str, location: str) -> list[str]:
    """A database with one table per landed feed, defined over the files where they lie (no load)."""
    files.create_database(spark, database, f"{location}/{database}.db")
    names = []
    for feed in RAW_FEEDS:
        name = f"`{database}`.{feed}"
        files.register_table(spark, name, table_path(raw_root, feed))
        names.append(name)
    return names


# Reference SQL (DuckDB dialect) for the rows the load jobs return, over the silver CTEs.
SALES_SINCE_SQL = SILVER_CTES + """
SELECT order_id, order_date, customer_id, product_id, quantity, total_amount, profit FROM clean_sales
WHERE order_date >= DATE '2025-01-01'"""

PARTITIONED_SALES_EXPORT_SQL = SILVER_CTES + """
SELECT order_year, order_month, count(*) AS row_count FROM clean_sales GROUP BY ALL"""

INGEST_RAW_COPY_SQL = "SELECT source_file, count(*) AS rows_copied FROM raw_sales GROUP BY 1"

MEDALLION_LOAD_SQL = SILVER_CTES + """, lines_rc AS (
  SELECT s.*, c.region, p.category FROM clean_sales s
  JOIN clean_customers c USING (customer_id) JOIN clean_products p USING (product_id))
SELECT 'dim_customers' AS table_name, count(*) AS row_count, 6 AS column_count FROM clean_customers
UNION ALL SELECT 'dim_products', count(*), 8 FROM clean_products
UNION ALL SELECT 'dim_sales_reps', count(*), 3 FROM clean_reps
UNION ALL SELECT 'dim_date', count(*), 10 FROM calendar
UNION ALL SELECT 'fact_sales', count(*), 20 FROM clean_sales
UNION ALL SELECT 'fact_returns', count(*), 8 FROM clean_returns
UNION ALL SELECT 'fact_targets', count(*), 6 FROM clean_targets
UNION ALL SELECT 'gold_monthly_summary', count(*), 11
  FROM (SELECT DISTINCT order_year, order_month, region, category FROM lines_rc)
UNION ALL SELECT 'gold_customer_rfm', count(DISTINCT s.customer_id), 11
  FROM clean_sales s SEMI JOIN clean_customers c USING (customer_id) WHERE s.order_date IS NOT NULL"""

LATE_LANDING_SUMMARY_SQL = """
WITH lines AS (
  SELECT CAST(date_trunc('month', landed_at) AS DATE) AS landing_month,
         date_diff('day', CASE WHEN regexp_matches(trim(order_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                               THEN CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE) END,
                   CAST(landed_at AS DATE)) AS lag_days
  FROM raw_sales
  WHERE CASE WHEN regexp_matches(trim(quantity), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(quantity) AS INTEGER) END > 0
    AND CASE WHEN regexp_matches(trim(total_amount), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
             THEN TRY_CAST(trim(total_amount) AS DECIMAL(15,2)) END > 0
    AND coalesce(trim(customer_id), '') <> '' AND coalesce(trim(product_id), '') <> '')
SELECT landing_month, count(*) AS lines, count(*) FILTER (WHERE lag_days > 30) AS late_lines,
       count(*) FILTER (WHERE lag_days > 30) / count(*) AS late_share, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM lines GROUP BY 1"""

REGISTER_STAR_CATALOG_SQL = SILVER_CTES + """
SELECT 'dim_customers' AS object_name, 'table' AS object_type, count(*) AS row_count FROM clean_customers
UNION ALL SELECT 'dim_products', 'table', count(*) FROM clean_products
UNION ALL SELECT 'dim_sales_reps', 'table', count(*) FROM clean_reps
UNION ALL SELECT 'dim_date', 'table', count(*) FROM calendar
UNION ALL SELECT 'fact_sales', 'table', count(*) FROM clean_sales
UNION ALL SELECT 'fact_returns', 'table', count(*) FROM clean_returns
UNION ALL SELECT 'fact_targets', 'table', count(*) FROM clean_targets
UNION ALL SELECT 'vw_sales_denormalized', 'view', count(*)
  FROM clean_sales s JOIN clean_customers c USING (customer_id) JOIN clean_products p USING (product_id)
  JOIN clean_reps r ON r.rep_id = s.rep_id JOIN calendar d ON d.full_date = s.order_date
UNION ALL SELECT 'vw_monthly_summary', 'view', count(*) FROM (
  SELECT DISTINCT d.year, d.month, c.region, p.category
  FROM clean_sales s JOIN clean_customers c USING (customer_id) JOIN clean_products p USING (product_id)
  JOIN calendar d ON d.full_date = s.order_date)
UNION ALL SELECT 'vw_returns_analysis', 'view', count(*)
  FROM clean_returns r JOIN clean_products p USING (product_id) JOIN calendar d ON d.full_date = r.return_date
UNION ALL SELECT 'vw_target_vs_actual', 'view', count(*) FROM clean_targets
UNION ALL SELECT 'vw_customer_rfm', 'view', count(DISTINCT s.customer_id)
  FROM clean_sales s SEMI JOIN clean_customers c USING (customer_id) WHERE s.order_date IS NOT NULL"""
