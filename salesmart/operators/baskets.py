"""Which products the same customers buy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import conform
from salesmart.operators.cleaning import SILVER_CTES

CELLS = 1 << 24  # customers times products of a matrix, about


def common_buyers(baskets: DataFrame) -> DataFrame:
    """``a, b, common_buyers`` for all products that share a buyer, ``a`` other than ``b``; takes an array ``products`` per customer.

    A task writes its customers' products as a matrix of ones and multiplies it with itself. That gives one row
    for each two products and matrix, however many customers share them, so a customer who buys everything costs
    no more than any other. Spark adds up the rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("products")
            names = lists.flatten().dictionary_encode()
            bought, width = names.indices.to_numpy(), len(names.dictionary)
            customer = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            step = max(1, CELLS // max(width, 1))
            for start in range(0, len(lists), step):
                own = (customer >= start) & (customer < start + step)
                matrix = np.zeros((step if start + step <= len(lists) else len(lists) - start, width), np.float32)
                matrix[customer[own] - start, bought[own]] = 1
                for low in range(0, width, 2048):
                    counts = matrix[:, low:low + 2048].T @ matrix  # exact: float32 holds whole numbers up to 2 ** 24
                    a, b = np.nonzero(counts)
                    a, b, n = a[a + low != b] + low, b[a + low != b], counts[a, b][a + low != b]
                    yield pa.record_batch([names.dictionary.take(pa.array(a)), names.dictionary.take(pa.array(b)), pa.array(n.astype(np.int64))],
                                          ["a", "b", "n"])

    return baskets.select("products").mapInArrow(run, "a string, b string, n long").groupBy("a", "b").agg(F.sum("n").alias("common_buyers"))


def cross_sell_products(sales: DataFrame, top: int = 10) -> DataFrame:
    """For each product, the ``top`` other products with most common buyers, by confidence and lift."""
    bought = sales.groupBy("customer_id").agg(F.collect_set("product_id").alias("products"))  # at most the catalogue
    buyers = sales.select("customer_id", "product_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    customers = sales.agg(F.count_distinct("customer_id").alias("customers"))
    best = Window.partitionBy("a").orderBy(F.desc("common_buyers"), "b")
    ranked = common_buyers(bought).withColumn("product_rank", F.row_number().over(best)).where(F.col("product_rank") <= top)
    confidence = F.col("common_buyers") / F.col("buyers")
    out = (ranked.withColumnsRenamed({"a": "product_id", "b": "other_product_id"}).join(buyers, "product_id")
           .join(buyers.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("_others")), "other_product_id")
           .crossJoin(F.broadcast(customers))  # one-row frame
           .withColumns({"confidence": confidence, "lift": confidence / (F.col("_others") / F.col("customers"))}))
    return conform(out, "product_id string, product_rank int, other_product_id string, buyers bigint, common_buyers bigint, "
                        "confidence double, lift double")


# Reference SQL (DuckDB dialect).
CROSS_SELL_PRODUCTS_SQL = SILVER_CTES + """, bought AS (SELECT DISTINCT customer_id, product_id FROM clean_sales),
buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY 1),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS common_buyers
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY common_buyers DESC, other_product_id) AS product_rank FROM pairs)
SELECT r.product_id, product_rank, other_product_id, p.buyers, common_buyers, common_buyers / p.buyers AS confidence,
       common_buyers / p.buyers / (o.buyers / (SELECT count(DISTINCT customer_id) FROM bought)) AS lift
FROM ranked r JOIN buyers p ON p.product_id = r.product_id JOIN buyers o ON o.product_id = r.other_product_id
WHERE product_rank <= 10"""
