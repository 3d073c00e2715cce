"""Recency, frequency and monetary value per buying customer, with segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import conform
from salesmart.operators.cleaning import SILVER_CTES
from salesmart.operators.ranking import global_ntile

# Segment rules, first match wins; r, f, m are quintile scores where 5 is best.
def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
             .when((r >= 3) & (f >= 3), "Loyal Customers")
             .when((r >= 4) & (f <= 2), "New Customers")
             .when((r <= 2) & (f >= 3), "At Risk")
             .when((r <= 2) & (f <= 2), "Lost")
             .otherwise("Potential Loyalists"))


def as_of_frame(sales: DataFrame, as_of: Column | None = None, days_after_last: int = 0) -> DataFrame:
    """One-row frame ``_as_of``: the given date, else the latest order date plus a shift."""
    if as_of is not None:
        return sales.sparkSession.range(1).select(as_of.cast("date").alias("_as_of"))
    return sales.agg(F.date_add(F.max("order_date"), days_after_last).alias("_as_of"))


def rfm_metrics(sales: DataFrame, as_of_df: DataFrame) -> DataFrame:
    """Per customer: days since last order, distinct orders, summed amount.

    Partial aggregation before the shuffle keeps a customer holding a large
    share of all lines from landing whole in one task.
    """
    dated = sales.where(F.col("order_date").isNotNull())
    per_customer = dated.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("total_amount").alias("monetary"))
    return (per_customer.crossJoin(F.broadcast(as_of_df))  # one-row frame
            .withColumn("recency_days", F.datediff("_as_of", "last_order"))
            .drop("_as_of"))


def rfm_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Three global quintiles; recency descending so that 5 is always best."""
    cid = F.col("customer_id").asc()
    scored = global_ntile(metrics, [F.col("recency_days").desc(), cid], tiles, "r_score")
    scored = global_ntile(scored, [F.col("frequency").asc(), cid], tiles, "f_score")
    scored = global_ntile(scored, [F.col("monetary").asc(), cid], tiles, "m_score")
    return scored.withColumn("rfm_code", F.concat(
        F.col("r_score").cast("string"), F.col("f_score").cast("string"),
        F.col("m_score").cast("string")))


def customer_rfm(sales: DataFrame, customers: DataFrame, as_of: Column | None = None) -> DataFrame:
    """RFM table of buying customers that exist in the customer dimension.

    Lines are summed per customer before they meet the dimension, so a busy customer is one row there.
    """
    metrics = rfm_metrics(sales, as_of_frame(sales, as_of))
    scored = rfm_scores(metrics.join(customers.select("customer_id"), "customer_id", "left_semi"))
    out = (scored.join(customers.select("customer_id", "customer_name", "region"), "customer_id")
           .withColumn("rfm_segment", rfm_segment(F.col("r_score"), F.col("f_score"),
                                                  F.col("m_score"))))
    return conform(out, "customer_id string, customer_name string, region string, recency_days int, "
                        "frequency bigint, monetary decimal(25,2), r_score int, f_score int, "
                        "m_score int, rfm_code string, rfm_segment string")


# Reference SQL (DuckDB dialect): the same table with the engine's own NTILE.

CUSTOMER_RFM_SQL = SILVER_CTES + """, metrics AS (
  SELECT s.customer_id, date_diff('day', max(s.order_date), (SELECT max(order_date) FROM clean_sales))
           AS recency_days,
         count(DISTINCT s.order_id) AS frequency, sum(s.total_amount) AS monetary
  FROM clean_sales s SEMI JOIN clean_customers c USING (customer_id)
  WHERE s.order_date IS NOT NULL GROUP BY 1
), scored AS (
  SELECT *, ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS r_score,
            ntile(5) OVER (ORDER BY frequency, customer_id) AS f_score,
            ntile(5) OVER (ORDER BY monetary, customer_id) AS m_score
  FROM metrics)
SELECT s.customer_id, c.customer_name, c.region, CAST(recency_days AS INTEGER) AS recency_days, frequency,
       monetary, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
       CAST(m_score AS INTEGER) AS m_score, r_score || f_score || m_score AS rfm_code,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost'
            ELSE 'Potential Loyalists' END AS rfm_segment
FROM scored s JOIN clean_customers c USING (customer_id)"""
