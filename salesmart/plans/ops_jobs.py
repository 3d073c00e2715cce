"""Inventory and operational-feed jobs over a lakehouse root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import approvals, edits, feeds, inventory, runs
from salesmart.plans.lakehouse import Lakehouse
from salesmart.plans.publish import write_table
from salesmart.session import fresh_dir

DEFAULT_AS_OF = "2025-07-01 00:00:00"
REPORT_AS_OF = "2025-06-30"


def _inv(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).raw("inventory")


def _moves(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).raw("stock_movements")


def product_search(spark: SparkSession, root: str) -> DataFrame:
    return inventory.product_search(_inv(spark, root))


def inventory_stock_status(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_stock_status(_inv(spark, root))


def low_stock_items(spark: SparkSession, root: str) -> DataFrame:
    return inventory.low_stock_items(_inv(spark, root))


def inventory_kpis(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_kpis(_inv(spark, root), DEFAULT_AS_OF)


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return inventory.category_breakdown(_inv(spark, root))


def top_inventory_value(spark: SparkSession, root: str) -> DataFrame:
    return inventory.top_inventory_value(_inv(spark, root))


def merge_stock_into_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Merge, then write the merged list as a new snapshot and read it back."""
    from salesmart.functions.columns import conform
    merged = inventory.merge_stock(_inv(spark, root), _moves(spark, root))
    path = fresh_dir(spark, "inventory_snapshot")
    inventory.mark_reorder_pending(merged).drop("has_movement").write.mode("overwrite").parquet(path)
    return conform(spark.read.parquet(path), inventory.MERGED_COLUMNS)


def apply_edits(spark: SparkSession, items: DataFrame, forms: DataFrame, out_root: str) -> DataFrame:
    """Write the list with all edit forms applied as a new snapshot, and the refused forms beside it."""
    edits.refused_forms(items, forms).write.mode("overwrite").parquet(f"{out_root}/refused_forms")
    edits.update_products(items, forms).write.mode("overwrite").parquet(f"{out_root}/inventory")
    return spark.read.parquet(f"{out_root}/inventory")


def update_products(spark: SparkSession, root: str) -> DataFrame:
    from salesmart.functions.columns import conform
    forms = Lakehouse(spark, root).raw("product_edits")
    return conform(apply_edits(spark, _inv(spark, root), forms, fresh_dir(spark, "edited_inventory")), edits.UPDATED)


def reorder_requests(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Requests for items that ran low; ``inventory``, the list with their new status, is written with them."""
    out_root = out_root or fresh_dir(spark, "reorders")
    merged = inventory.merge_stock(_inv(spark, root), _moves(spark, root))
    write_table(inventory.mark_reorder_pending(merged).drop("has_movement"), "inventory", out_root)
    return write_table(inventory.reorder_requests(merged), "reorder_requests", out_root)


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_ledger(_moves(spark, root))


def stock_movement_trend(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_movement_trend(_moves(spark, root), DEFAULT_AS_OF)


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return runs.parse_runs(Lakehouse(spark, root).raw("run_payloads"))


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_log(_runs(spark, root))


def run_history_latest(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_history_latest(_runs(spark, root))


def pipeline_outages(spark: SparkSession, root: str) -> DataFrame:
    return runs.pipeline_outages(run_history_latest(spark, root))


def run_failure_monitor(spark: SparkSession, root: str, out_root: str | None = None, recipient: str | None = None) -> DataFrame:
    """Write ``incidents``, one message for each in ``outbox``, and all other runs in ``run_log``; return the incidents."""
    out_root = out_root or fresh_dir(spark, "run_monitor")
    write_table(runs.run_log(_runs(spark, root)), "run_log", out_root)
    incidents = write_table(runs.run_failure_monitor(_runs(spark, root)), "incidents", out_root)
    write_table(feeds.incident_messages(incidents, recipient), "outbox", out_root)
    return incidents


def _approval_inputs(spark: SparkSession, root: str):
    lh = Lakehouse(spark, root)
    return lh.raw("purchase_orders"), lh.raw("approval_responses"), lh.raw("staff_directory")


def purchase_approval_flow(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write ``decisions``, the request list with their outcome in ``purchase_orders``, and a message for each in ``outbox``."""
    out_root = out_root or fresh_dir(spark, "purchase_approvals")
    orders, responses, directory = _approval_inputs(spark, root)
    decisions = write_table(approvals.purchase_approval_flow(orders, responses, directory), "decisions", out_root)
    write_table(approvals.write_back(orders, decisions), "purchase_orders", out_root)
    write_table(feeds.decision_messages(decisions, orders), "outbox", out_root)
    return decisions


def overdue_approvals(spark: SparkSession, root: str) -> DataFrame:
    return approvals.overdue_approvals(*_approval_inputs(spark, root), as_of=DEFAULT_AS_OF)


def weekly_sales_report(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, out_root: str | None = None,
                        recipient: str | None = None) -> DataFrame:
    """Report rows, exported as CSV to a dated folder, with their ``summary`` and a message in ``outbox``."""
    out_root = out_root or fresh_dir(spark, "weekly_report")
    lh = Lakehouse(spark, root)
    rows = feeds.weekly_report_rows(lh.sales, lh.customers, lh.products, as_of)
    path = feeds.export_report(rows, out_root, as_of)
    from salesmart.functions.columns import conform
    columns = ("order_id string, customer_name string, product string, quantity int, unit_price decimal(10,2), "
               "order_date date, region string, amount decimal(21,2)")
    exported = conform(spark.read.option("header", True).schema(columns).csv(path), columns)
    summary = write_table(feeds.weekly_report_summary(exported, as_of), "summary", out_root)
    write_table(feeds.report_message(summary, as_of, recipient), "outbox", out_root)
    return exported


def notification_outbox(spark: SparkSession, root: str, ops_recipient: str | None = None,
                        report_recipient: str | None = None, as_of: str = REPORT_AS_OF) -> DataFrame:
    lh = Lakehouse(spark, root)
    orders, responses, directory = _approval_inputs(spark, root)
    decisions = approvals.purchase_approval_flow(orders, responses, directory)
    incidents = runs.run_failure_monitor(_runs(spark, root))
    rows = feeds.weekly_report_rows(lh.sales, lh.customers, lh.products, as_of)
    summary = feeds.weekly_report_summary(rows, as_of)
    return feeds.notification_outbox([
        feeds.decision_messages(decisions, orders),
        feeds.incident_messages(incidents, ops_recipient),
        feeds.report_message(summary, as_of, report_recipient)])


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_reconciliation(_moves(spark, root))


def stock_cover(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_cover(_inv(spark, root), _moves(spark, root), DEFAULT_AS_OF)
