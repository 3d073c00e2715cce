"""The gated load, edit forms and typed tables: what they write, refuse and leave alone."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from salesmart import schemas
from salesmart.operators import cleaning, edits, gate, quality
from salesmart.plans import external_tables, gated_load, ops_jobs
from salesmart.plans.lakehouse import Lakehouse
from salesmart.sources.tables import table_path
from tests.conftest import assert_same_rows, scale_dir


def test_gated_load_writes_good_rows_refusals_counts_and_a_notification(spark, workdir):
    raw = Lakehouse(spark, scale_dir("odd")).raw("raw_sales")
    refused = gated_load.load_sales(spark, table_path(scale_dir("odd"), "raw_sales"), workdir)
    loaded = spark.read.parquet(f"{workdir}/fact_sales").select(*cleaning.clean_sales(raw).columns)
    assert_same_rows(loaded, [tuple(r) for r in cleaning.clean_sales(raw).collect()])
    passing = raw.select(*[gate.F.trim(c).alias(c) for c in gate.CHECKED]).where(cleaning.valid_sales_line()).count()
    assert refused.count() + passing == raw.count() and refused.count() > 0
    counts = {r.rule: r.violations for r in spark.read.parquet(f"{workdir}/violations").collect()}
    known = {r.rule: r.violations for r in quality.validate_raw_sales(raw).collect()}
    assert counts == {rule: known[rule] for rule in gate.refusal_rules()}
    (note,) = spark.read.parquet(f"{workdir}/outbox").collect()
    assert note.subject == f"Sales load succeeded: {raw.count():,} rows read"


def test_gated_load_stops_on_other_columns(spark, workdir):
    feed = os.path.join(workdir, "feed")
    raw = Lakehouse(spark, scale_dir("odd")).raw("raw_sales")
    raw.withColumn("quantity", raw.quantity.try_cast("int")).withColumnRenamed("channel", "sales_channel").write.parquet(feed)
    with pytest.raises(gate.SchemaMismatch, match="(?s)channel: missing.*quantity: int instead of string.*sales_channel"):
        gated_load.load_sales(spark, feed, workdir)
    assert sorted(n for n in os.listdir(workdir) if n != "feed") == ["outbox"]
    (note,) = spark.read.parquet(f"{workdir}/outbox").collect()
    assert note.importance == "High" and "quantity" in note.body and "0 rows read" in note.subject


def test_latest_valid_form_wins_and_refused_forms_are_reported(spark, workdir):
    t = dt.datetime(2025, 6, 1)
    items = spark.createDataFrame([(i, "Desk", "Furniture", f"SKU-000{i}", 5, 2, None, "S", None, None, "n", "ann", t, "ann", t, "Active")
                                   for i in (1, 2, 3)], schemas.INVENTORY)

    def form(n, item, name="Lamp", category="Electronics", stock=1, action="Edit", hours=0):
        return (n, action, item, name, category, stock, 1, None if stock is None else 9, None, None, None, "bob", t + dt.timedelta(hours=hours))

    forms = spark.createDataFrame([form(1, 1), form(2, 1, "Lamp 2", action=" edit "), form(3, 1, "Late but blank category", None, hours=9),
                                   form(4, 2, " "), form(5, 2, stock=None), form(6, 3, action="Delete"), form(7, 9)],
                                  schemas.PRODUCT_EDITS.replace("unit_price decimal(10,2)", "unit_price int"))
    got = ops_jobs.apply_edits(spark, items, forms, workdir)
    assert sorted((r.item_id, r.product_name, r.category, r.notes, r.modified_by, r.sku, r.status) for r in got.collect()) == [
        (1, "Lamp 2", "Electronics", None, "bob", "SKU-0001", "Active"), (2, "Desk", "Furniture", "n", "ann", "SKU-0002", "Active"),
        (3, "Desk", "Furniture", "n", "ann", "SKU-0003", "Active")]
    assert_same_rows(edits.update_products(got, forms), [tuple(r) for r in got.collect()])
    refused = {r.edit_id: r.problems for r in spark.read.parquet(f"{workdir}/refused_forms").collect()}
    assert refused == {3: ["category is not an allowed choice"], 4: ["product_name is required"],
                       5: ["quantity_in_stock is required", "unit_price is required"], 7: ["item is not in the list"]}


def test_typed_tables_follow_their_files_and_can_be_replaced(spark, workdir):
    root = scale_dir("odd")
    first = external_tables.publish_tables(spark, "typed_test", root, workdir)
    again = external_tables.publish_tables(spark, "typed_test", root, workdir)
    assert_same_rows(again, [tuple(r) for r in first.collect()])
    sales = spark.table("typed_test.fact_sales")
    want = quality.typed_sales_with_defaults(Lakehouse(spark, root).raw("raw_sales")).select(*sales.columns)
    assert_same_rows(sales, [tuple(r) for r in want.collect()])
    assert spark.table("typed_test.fact_targets").schema["month"].dataType.simpleString() == "int"
