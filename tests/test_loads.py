"""Loads, exports and the catalog: plans prune, reruns are idempotent, counts add up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import quality
from salesmart.plans import load_jobs
from salesmart.plans.lakehouse import Lakehouse
from salesmart.sources import files
from tests.conftest import scale_dir


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_since_prunes_columns_partitions_and_pushes_the_filter(spark, workdir):
    lh = Lakehouse(spark, scale_dir("sf0.001"))
    path = os.path.join(workdir, "fact_sales")
    files.write_parquet(lh.sales, path, partition_by=load_jobs.SALES_PARTITIONS)
    df = load_jobs.read_sales_since(spark, path, "2025-01-01")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2025-01-01)]" in plan
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert "ReadSchema: struct<order_id:string,order_date:date,customer_id:string,product_id:string," \
           "quantity:int,total_amount:decimal(15,2),profit:decimal(15,2)>" in plan
    want = lh.sales.where(F.col("order_date") >= F.lit("2025-01-01").cast("date")).count()
    assert df.count() == want


def test_partitioned_export_counts_and_single_partition_read(spark, workdir):
    lh = Lakehouse(spark, scale_dir("sf0.001"))
    path = os.path.join(workdir, "by_month")
    counts = load_jobs.export_partitioned_sales(spark, lh.sales, path).collect()
    assert sum(r.row_count for r in counts) == lh.sales.count()
    one = files.read_partition(spark, path, {"order_year": 2024, "order_month": 2})
    assert "PartitionFilters" in _plan(one)
    want = [r.row_count for r in counts if (r.order_year, r.order_month) == (2024, 2)][0]
    assert one.count() == want


def test_medallion_rerun_gives_same_tables(spark, workdir):
    out = os.path.join(workdir, "lake")
    first = {r.table_name: (r.row_count, r.column_count)
             for r in load_jobs.run_medallion(spark, scale_dir("sf0.001"), out).collect()}
    second = {r.table_name: (r.row_count, r.column_count)
              for r in load_jobs.run_medallion(spark, scale_dir("sf0.001"), out).collect()}
    assert first == second and len(first) == 9
    lh = Lakehouse(spark, scale_dir("sf0.001"))
    assert first["fact_sales"] == (lh.sales.count(), 20)
    assert first["dim_date"] == (912, 10)


def test_catalog_registers_tables_and_views(spark, workdir):
    rows = {r.object_name: r for r in
            load_jobs.register_catalog(spark, scale_dir("sf0.001"), workdir, "sales_test").collect()}
    assert sum(r.object_type == "table" for r in rows.values()) == 7
    assert sum(r.object_type == "view" for r in rows.values()) == 5
    lh = Lakehouse(spark, scale_dir("sf0.001"))
    assert rows["fact_sales"].row_count == lh.sales.count()
    assert spark.sql("SELECT count(*) FROM sales_test.vw_customer_rfm").first()[0] == \
        rows["vw_customer_rfm"].row_count


def test_ingest_copies_every_row_per_file(spark, workdir):
    t = dt.datetime(2024, 1, 1)
    # made-up landed rows, one of them an exact copy
    rows = [("O1", "2024-01-01", None, "C1", "P1", None, "Online", "Cash", "1", "n/a", "", "1.00",
             "1.00", "0.00", "landing/sales_a.csv", t)] * 2 + \
           [("O2", "2024-01-02", "", " C2", "P1", "R1", "x", "y", "abc", "1", "0", "2", "1", "1",
             "landing/sales_b.csv", t)]
    raw = spark.createDataFrame(rows, schemas.RAW_SALES)
    got = {r.source_file: r.rows_copied for r in
           load_jobs.ingest_raw(spark, raw, os.path.join(workdir, "raw")).collect()}
    assert got == {"landing/sales_a.csv": 2, "landing/sales_b.csv": 1}
    landed = files.read_typed_csv(spark, os.path.join(workdir, "raw"), schemas.RAW_SALES)
    assert landed.where("order_id = 'O2'").first().customer_id == " C2"
    ordered = landed.select(*raw.columns)
    assert ordered.exceptAll(raw).count() == 0 and raw.exceptAll(ordered).count() == 0


def test_ingest_writes_one_file_for_each_delivered_file(spark, workdir):
    raw = Lakehouse(spark, scale_dir("sf0.001")).raw("raw_sales").where("landed_at < '2023-03-01'")
    delivered = {r.source_file: r.rows_copied for r in load_jobs.ingest_raw(spark, raw, os.path.join(workdir, "raw")).collect()}
    written = [name for folder, _, names in os.walk(os.path.join(workdir, "raw")) for name in names if name != "_SUCCESS"]
    assert len(written) == len(delivered) > 1 and all(name.endswith(".csv") for name in written)


def test_validation_rules(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("O1", "2024-02-30", None, "", "P1", None, None, None, "0", None, "1.01", "-1", None,
             None, "f", t),
            ("O1", "2024-02-01", None, "C1", " ", None, None, None, "2", None, "", "5", None, None, "f", t),
            ("", "2024-02-01", None, "C1", "P1", None, None, None, "x", None, "0.1", "5", None, None,
             "f", t)]
    raw = spark.createDataFrame(rows, schemas.RAW_SALES)
    got = {r.rule: r.violations for r in quality.validate_raw_sales(raw).collect()}
    assert got == {"schema_mismatch": 0, "order_id_missing": 1, "order_date_invalid": 1,
                   "customer_id_missing": 1, "product_id_missing": 1, "quantity_invalid": 2,
                   "total_amount_invalid": 1, "discount_invalid": 2, "duplicate_order_id": 2}
    wrong = raw.withColumn("quantity", F.col("quantity").try_cast("int"))
    assert {r.rule: r.violations for r in quality.validate_raw_sales(wrong).collect()}["schema_mismatch"] == 1


def test_typed_defaults(spark):
    t = dt.datetime(2024, 1, 1)
    raw = spark.createDataFrame([(None, "bad", None, " C1 ", None, None, None, None, "abc", "", None,
                                  "1.5", None, None, "f", t)], schemas.RAW_SALES)
    r = quality.typed_sales_with_defaults(raw).first()
    assert r.order_id == "" and r.customer_id == "C1" and r.quantity == 0
    assert r.order_date == dt.date(1900, 1, 1) and str(r.total_amount) == "1.50"


def test_merge_schema_overwrite_keeps_old_columns(spark, workdir):
    path = os.path.join(workdir, "t")
    old = spark.createDataFrame([(1, "a")], "id int, old_col string")
    old.write.parquet(path)
    existing = spark.read.parquet(path).schema
    new = spark.createDataFrame([(2, 3.5)], "id int, new_col double")
    out = files.overwrite_merging_schema(spark, new, path, existing)
    assert out.columns == ["id", "old_col", "new_col"]
    assert [tuple(r) for r in out.collect()] == [(2, None, 3.5)]


def test_marts_over_written_silver_equal_marts_over_raw(spark, workdir):
    from salesmart.operators import marts
    from salesmart.plans.lakehouse import SilverLakehouse
    from tests.conftest import assert_same_rows
    out = os.path.join(workdir, "lake")
    load_jobs.run_medallion(spark, scale_dir("odd"), out).collect()
    raw, silver = Lakehouse(spark, scale_dir("odd")), SilverLakehouse(spark, out)
    for build in (lambda lh: marts.gold_monthly_summary(lh.sales, lh.customers, lh.products),
                  lambda lh: marts.returns_analysis(lh.returns, lh.products, lh.calendar),
                  lambda lh: marts.target_vs_actual(lh.targets, lh.sales, lh.customers, lh.products)):
        assert_same_rows(build(silver), [tuple(r) for r in build(raw).collect()])


def test_late_landing_summary(spark):
    t = dt.datetime(2024, 3, 5, 10)
    base = ("O1", "2024-01-01", None, "C1", "P1", None, "Online", "Cash", "1", "1", "0", "5", "1", "4", "f", t)
    rows = [base, base[:1] + ("2024-03-01",) + base[2:], base[:8] + ("0",) + base[9:]]
    raw = spark.createDataFrame(rows, schemas.RAW_SALES)
    r = quality.late_landing_summary(raw).first()
    assert (r.landing_month, r.lines, r.late_lines, r.max_lag_days) == (dt.date(2024, 3, 1), 2, 1, 64)
    assert r.late_share == 0.5


def test_count_violations_custom_rules(spark):
    df = spark.createDataFrame([(1, None), (-1, "x"), (None, "y")], "a int, b string")
    got = {r.rule: r.violations for r in quality.count_violations(
        df, {"a_negative": F.col("a") < 0, "b_missing": F.col("b").isNull()}).collect()}
    assert got == {"a_negative": 1, "b_missing": 1}


def test_one_month_is_written_by_several_tasks(spark, workdir):
    import glob
    rows = spark.range(4000).selectExpr("id", "2024 AS year", "3 AS month")
    files.write_parquet(rows, f"{workdir}/months", partition_by=("year", "month"))
    assert len(glob.glob(f"{workdir}/months/year=2024/month=3/part-*")) > 1
    assert files.read_partition(spark, f"{workdir}/months", {"year": 2024, "month": 3}).count() == 4000


def test_a_partitioned_write_computes_each_row_once(spark, workdir):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(4000).selectExpr("id", "id % 12 AS month").mapInArrow(count, "id long, month long")
    files.write_parquet(rows, f"{workdir}/months", partition_by=("month",))
    assert seen.value == 4000 == spark.read.parquet(f"{workdir}/months").count()


def test_inferred_csv_parses_named_dates(spark, workdir):
    spark.createDataFrame([("2024-02-29", 1), ("2024-02-30", 2)], "day string, n int").write.option("header", True).csv(f"{workdir}/csv")
    got = files.read_inferred_csv(spark, f"{workdir}/csv", ("day",)).orderBy("n").collect()
    assert str(got[0].day) == "2024-02-29" and got[1].day is None
