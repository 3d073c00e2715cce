"""Operational feeds: the weekly sales report and the notification outbox."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import conform
from salesmart.operators.approvals import APPROVED, REJECTED
from salesmart.operators.cleaning import SILVER_CTES

REPORT_ROW_CAP = 5000
REPORT_SUBJECT = "Weekly Sales Report - "
DECISION_SUBJECT = "PO {po} — {status}"
INCIDENT_SUBJECT = "🚨 Pipeline Failure — {n} failed run(s)"

OUTBOX = "kind string, ref string, recipient string, subject string, importance string, body string"


def weekly_report_rows(sales: DataFrame, customers: DataFrame, products: DataFrame,
                       as_of: str = "2025-06-30", cap: int | None = REPORT_ROW_CAP) -> DataFrame:
    """Lines ordered on or after ``as_of`` − 7 days, newest first, capped (a distributed top-k)."""
    since = F.date_sub(F.lit(as_of).cast("date"), 7)
    rows = (sales.where(F.col("order_date") >= since)
            .join(customers.select("customer_id", "customer_name", "region"), "customer_id", "left")
            .join(products.select("product_id", F.col("product_name").alias("product")), "product_id",
                  "left")
            .select("order_id", "customer_name", "product", "quantity", "unit_price", "order_date",
                    "region", (F.col("quantity") * F.col("unit_price")).alias("amount"))
            .orderBy(F.col("order_date").desc(), F.col("order_id").asc()))
    if cap is not None:
        rows = rows.limit(cap)
    return conform(rows, "order_id string, customer_name string, product string, quantity int, "
                         "unit_price decimal(10,2), order_date date, region string, amount decimal(21,2)")


def weekly_report_summary(rows: DataFrame, as_of: str = "2025-06-30") -> DataFrame:
    """Row count, revenue (also as ``1,234.50``) and the period label of the report rows."""
    d = F.lit(as_of).cast("date")
    return rows.agg(F.count(F.lit(1)).alias("row_count"),
                    F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")).withColumns({
        "revenue_text": F.format_number(F.col("revenue"), 2),
        "period": F.concat(F.date_format(F.date_sub(d, 7), "MMM dd, yyyy"), F.lit(" - "),
                           F.date_format(d, "MMM dd, yyyy"))})


def report_folder_name(as_of: str) -> str:
    return f"WeeklySalesReport_{as_of}"


def export_report(rows: DataFrame, root: str, as_of: str) -> str:
    """Write the report rows as CSV with a header; returns the folder written."""
    path = f"{root.rstrip('/')}/{report_folder_name(as_of)}"
    rows.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def _html_escape(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "&", "&amp;"), "<", "&lt;"), ">", "&gt;")


def decision_messages(decisions: DataFrame, orders: DataFrame) -> DataFrame:
    """One message per Approved or Rejected request, to the requester as recorded."""
    requester = (orders.select("po_number", F.col("requester.email").alias("recipient"))
                 .groupBy("po_number").agg(F.min("recipient").alias("recipient")))
    done = decisions.where(F.col("status").isin(APPROVED, REJECTED)).join(requester, "po_number", "left")
    out = done.select(
        F.lit("decision").alias("kind"), F.col("po_number").alias("ref"), "recipient",
        F.concat(F.lit("PO "), F.col("po_number"), F.lit(" — "), F.col("status")).alias("subject"),
        F.lit("High").alias("importance"),
        F.concat(F.lit("<p>Purchase order <b>"), _html_escape(F.col("po_number")), F.lit("</b> was "),
                 F.lower("status"), F.lit(".</p><p>"),
                 _html_escape(F.coalesce(F.col("approver_comments"), F.lit(""))), F.lit("</p>"))
        .alias("body"))
    return conform(out, OUTBOX)


def incident_messages(incidents: DataFrame, recipient: str | None) -> DataFrame:
    from salesmart.operators.runs import incident_html
    out = incidents.select(
        F.lit("incident").alias("kind"), F.col("poll_id").cast("string").alias("ref"),
        F.lit(recipient).cast("string").alias("recipient"),
        F.concat(F.lit("🚨 Pipeline Failure — "), F.col("failed_count").cast("string"),
                 F.lit(" failed run(s)")).alias("subject"),
        F.lit("High").alias("importance"),
        F.concat(F.lit("<p>"), _html_escape(F.col("title")), F.lit("</p>"),
                 incident_html(F.col("run_ids"))).alias("body"))
    return conform(out, OUTBOX)


def report_message(summary: DataFrame, as_of: str, recipient: str | None) -> DataFrame:
    d = F.lit(as_of).cast("date")
    out = summary.select(
        F.lit("report").alias("kind"), F.lit(as_of).alias("ref"),
        F.lit(recipient).cast("string").alias("recipient"),
        F.concat(F.lit(REPORT_SUBJECT), F.date_format(d, "MMM dd, yyyy")).alias("subject"),
        F.lit("Normal").alias("importance"),
        F.concat(F.lit("<p>Orders: "), F.col("row_count").cast("string"), F.lit("<br>Revenue: "),
                 F.col("revenue_text"), F.lit("<br>Period: "), F.col("period"), F.lit("</p>"))
        .alias("body"))
    return conform(out, OUTBOX)


def notification_outbox(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) for the weekly report rows, over the silver CTEs.

WEEKLY_SALES_REPORT_SQL = SILVER_CTES + """
SELECT s.order_id, c.customer_name, p.product_name AS product, s.quantity, s.unit_price, s.order_date, c.region,
       s.quantity * s.unit_price AS amount
FROM clean_sales s LEFT JOIN clean_customers c USING (customer_id) LEFT JOIN clean_products p USING (product_id)
WHERE s.order_date >= DATE '2025-06-30' - INTERVAL 7 DAY
ORDER BY s.order_date DESC, s.order_id LIMIT 5000"""
