"""Reports that follow orders, returns and requests through time: refunds, vendors, customer cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import conform
from salesmart.operators import approvals
from salesmart.operators.cleaning import SILVER_CTES


def refund_reconciliation(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns that don't tie up with the order they name, each with all its issues.

    Quantities and refunds are compared over all returns of an order. What is null can't be compared and raises no issue.
    """
    orders = sales.select(F.col("order_id").alias("original_order_id"), F.col("product_id").alias("_product"), "order_date",
                          F.col("quantity").alias("_quantity"), F.col("total_amount").alias("order_amount"), F.lit(True).alias("_known"))
    totals = returns.groupBy("original_order_id").agg(F.sum("quantity").alias("_returned"), F.sum("refund_amount").alias("_refunded"))
    joined = returns.join(orders, "original_order_id", "left").join(totals, "original_order_id", "left")
    known = F.col("_known").isNotNull()
    issues = {"unknown_order": ~known, "other_product": known & (F.col("product_id") != F.col("_product")),
              "before_order": known & (F.col("return_date") < F.col("order_date")),
              "quantity_exceeded": known & (F.col("_returned") > F.col("_quantity")),
              "refund_exceeded": known & (F.col("_refunded") > F.col("order_amount"))}
    out = joined.withColumn("issues", F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in issues.items()])))
    return conform(out.where(F.size("issues") > 0), "return_id string, original_order_id string, issues array<string>, "
                                                    "refund_amount decimal(15,2), order_amount decimal(15,2)")


def vendor_spend(orders: DataFrame, responses: DataFrame, directory: DataFrame) -> DataFrame:
    """Requests, approved and open amounts per vendor, and the mean days until a decision; spellings of a vendor count as one."""
    named = approvals.distinct_requests(orders).select(
        "po_number", "created_at", F.lower(F.trim(F.regexp_replace("vendor_name", r"\s+", " "))).alias("vendor"))
    requests = approvals.purchase_approval_flow(orders, responses, directory).join(named, "po_number")
    has = lambda status: F.col("status") == status
    amount = lambda status: F.coalesce(F.sum(F.when(has(status), F.col("total_amount"))), F.lit(0))
    waited = F.when(~has(approvals.PENDING), F.unix_micros("approval_date") - F.unix_micros("created_at"))
    out = requests.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(has(approvals.APPROVED)).alias("approved"),
        F.count_if(has(approvals.REJECTED)).alias("rejected"), F.count_if(has(approvals.PENDING)).alias("pending"),
        amount(approvals.APPROVED).alias("approved_amount"), amount(approvals.PENDING).alias("pending_amount"),
        F.avg(waited / 86_400_000_000).alias("mean_days_to_decision"))
    return conform(out, "vendor string, requests bigint, approved bigint, rejected bigint, pending bigint, "
                        "approved_amount decimal(25,2), pending_amount decimal(25,2), mean_days_to_decision double")


def customer_retention_cohorts(sales: DataFrame) -> DataFrame:
    """Of the customers won in each month, how many buy, and for how much, in each month after.

    Lines are summed per customer and month first; a customer's first month comes from these sums.
    """
    monthly = sales.where("order_date IS NOT NULL").groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("total_amount").alias("revenue"))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = lambda month: F.months_between(month, F.col("cohort_month")).cast("int")
    active = monthly.join(first, "customer_id").groupBy("cohort_month", since(F.col("month")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.crossJoin(F.broadcast(monthly.agg(F.max("month").alias("last")))).select(  # one-row frame
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), since(F.col("last")))).alias("months_since"))
    count = F.coalesce("active_customers", F.lit(0))
    out = grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", count.alias("active_customers"), (count / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).alias("revenue"))
    return conform(out, "cohort_month date, months_since int, cohort_size bigint, active_customers bigint, retention double, revenue decimal(25,2)")


# Reference SQL (DuckDB dialect).
REFUND_RECONCILIATION_SQL = SILVER_CTES + """, totals AS (
  SELECT original_order_id, sum(quantity) AS returned, sum(refund_amount) AS refunded FROM clean_returns GROUP BY 1)
SELECT r.return_id, r.original_order_id, list_filter([
         CASE WHEN s.order_id IS NULL THEN 'unknown_order' END, CASE WHEN r.product_id <> s.product_id THEN 'other_product' END,
         CASE WHEN r.return_date < s.order_date THEN 'before_order' END,
         CASE WHEN t.returned > s.quantity THEN 'quantity_exceeded' END,
         CASE WHEN t.refunded > s.total_amount THEN 'refund_exceeded' END], lambda x: x IS NOT NULL) AS issues,
       r.refund_amount, s.total_amount AS order_amount
FROM clean_returns r LEFT JOIN clean_sales s ON s.order_id = r.original_order_id
LEFT JOIN totals t ON t.original_order_id = r.original_order_id
WHERE len(issues) > 0"""

VENDOR_SPEND_SQL = f"""
WITH flow AS ({approvals.PURCHASE_APPROVAL_FLOW_SQL}),
named AS (
  SELECT po_number, created_at, lower(trim(regexp_replace(vendor_name, '\\s+', ' ', 'g'))) AS vendor FROM purchase_orders
  QUALIFY row_number() OVER (PARTITION BY po_number ORDER BY created_at, total_amount NULLS FIRST, requester.email NULLS FIRST) = 1)
SELECT vendor, count(*) AS requests, count(*) FILTER (WHERE status = 'Approved') AS approved,
       count(*) FILTER (WHERE status = 'Rejected') AS rejected, count(*) FILTER (WHERE status = 'Pending') AS pending,
       coalesce(sum(total_amount) FILTER (WHERE status = 'Approved'), 0) AS approved_amount,
       coalesce(sum(total_amount) FILTER (WHERE status = 'Pending'), 0) AS pending_amount,
       avg(epoch_us(approval_date) - epoch_us(created_at)) FILTER (WHERE status <> 'Pending') / 86400000000 AS mean_days_to_decision
FROM flow JOIN named USING (po_number) GROUP BY vendor"""

CUSTOMER_RETENTION_COHORTS_SQL = SILVER_CTES + """, lines AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, total_amount FROM clean_sales WHERE order_date IS NOT NULL
), firsts AS (SELECT customer_id, min(month) AS cohort_month FROM lines GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1),
grid AS (SELECT cohort_month, cohort_size, CAST(unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM lines)) + 1)) AS INTEGER)
                AS months_since FROM sizes),
active AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(DISTINCT customer_id) AS n, sum(total_amount) AS revenue
           FROM lines JOIN firsts USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since, g.cohort_size, coalesce(a.n, 0) AS active_customers, coalesce(a.n, 0) / g.cohort_size AS retention,
       coalesce(a.revenue, 0) AS revenue
FROM grid g LEFT JOIN active a ON a.cohort_month = g.cohort_month AND a.months_since = g.months_since"""
