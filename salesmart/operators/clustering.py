"""Customer segmentation: standardised RFM features and k-means with MLlib."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import conform
from salesmart.operators.cleaning import SILVER_CTES
from salesmart.operators.rfm import as_of_frame

FEATURES = ("recency_z", "frequency_z", "monetary_z")

# Cluster names by mean monetary value, highest first.
CLUSTER_LABELS = ("Champions", "Loyal", "At Risk", "Lost")


def rfm_standardized(sales: DataFrame) -> DataFrame:
    """Per customer raw R, F, M and z-scores with the population deviation (0 when constant)."""
    dated = sales.where(F.col("order_date").isNotNull())
    as_of = as_of_frame(dated, days_after_last=1)
    raw = (dated.groupBy("customer_id").agg(F.max("order_date").alias("_last"),
                                            F.count_distinct("order_id").alias("frequency"),
                                            F.sum("total_amount").alias("monetary"))
           .crossJoin(F.broadcast(as_of))  # one-row frame
           .withColumn("recency", F.datediff("_as_of", "_last")).drop("_last", "_as_of"))
    feats = {"recency": "recency_z", "frequency": "frequency_z", "monetary": "monetary_z"}
    moments = raw.agg(*[F.avg(F.col(c).cast("double")).alias(f"_mu_{c}") for c in feats],
                      *[F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{c}") for c in feats])
    scaled = raw.crossJoin(F.broadcast(moments))  # one-row frame
    for c, z in feats.items():
        sd = F.col(f"_sd_{c}")
        scaled = scaled.withColumn(z, F.when(sd > 0, (F.col(c).cast("double") - F.col(f"_mu_{c}")) / sd)
                                   .otherwise(F.lit(0.0)))
    return conform(scaled, "customer_id string, recency int, frequency bigint, monetary decimal(25,2), "
                           "recency_z double, frequency_z double, monetary_z double")


def _vectors(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)


# The library asks for a number of iterations; the largest one leaves the end to the centres.
UNTIL_FIXED = 2**31 - 1
# Sums differ in their last digits from one order of tasks to another. Centres that move less than
# this change no customer's cluster; without it a fit might never end.
STANDING_STILL = 1e-10


def _fit(vectors: DataFrame, k: int, seed: int) -> tuple[float, int, KMeansModel]:
    model = KMeans(k=k, seed=seed, maxIter=UNTIL_FIXED, tol=STANDING_STILL,
                   featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.summary.trainingCost, seed, model


def best_kmeans(vectors: DataFrame, k: int, seed: int = 42, restarts: int = 10,
                parallel: int = 8) -> KMeansModel:
    """Fit ``restarts`` models (seeds ``seed``, ``seed + 1``, …) and keep the lowest cost.

    Lloyd's iterations run until no centre moves, so the result is a fixed point: every point is nearest to the mean of its own cluster.
    Restarts are independent Spark jobs submitted from a few driver threads,
    so small fits share the cluster instead of queueing; ties in cost go to
    the lower seed, so the choice does not depend on completion order.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, restarts))) as pool:
        fits = list(pool.map(lambda i: _fit(vectors, k, seed + i), range(restarts)))
    return min(fits, key=lambda f: (f[0], f[1]))[2]


def _cached_vectors(features: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Feature vectors cached and filled once, before concurrent fits read them.

    Starting centres depend on how rows are partitioned, so customers are always dealt
    out by their id over the session's number of shuffle partitions.
    """
    n = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vectors = (_vectors(features).repartition(n, "customer_id").sortWithinPartitions("customer_id")
               .select(*cols).cache())
    vectors.count()
    return vectors


def kmeans_segments(features: DataFrame, k: int = 4, seed: int = 42, restarts: int = 10) -> DataFrame:
    vectors = _cached_vectors(features, ("customer_id", "features"))
    model = best_kmeans(vectors, k, seed, restarts)
    out = model.transform(vectors).select("customer_id", F.col("cluster").cast("int"))
    return out


def cluster_profile(assigned: DataFrame, features: DataFrame) -> DataFrame:
    """Size and mean raw R, F, M per cluster; named by mean monetary rank (4 rows)."""
    prof = (assigned.join(features.select("customer_id", "recency", "frequency", "monetary"),
                          "customer_id")
            .groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                    F.avg(F.col("recency").cast("double")).alias("mean_recency"),
                                    F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
                                    F.avg(F.col("monetary").cast("double")).alias("mean_monetary")))
    order = F.row_number().over(Window.orderBy(F.col("mean_monetary").desc(), F.col("cluster")))
    labels = F.array(*[F.lit(x) for x in CLUSTER_LABELS])
    out = prof.withColumn("label", F.coalesce(
        F.element_at(labels, order), F.concat(F.lit("Cluster "), F.col("cluster"))))
    return conform(out, "cluster int, size bigint, mean_recency double, mean_frequency double, "
                        "mean_monetary double, label string")


SUMS = "fit int, cluster int, size double, cost double, " + ", ".join(f"{c} double" for c in FEATURES)
DRAWN = "fit int, " + ", ".join(f"{c} double" for c in FEATURES)


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point and the squared distance to it."""
    distances = (centres ** 2).sum(axis=1) - 2 * points @ centres.T
    nearest = distances.argmin(axis=1)
    return nearest, np.maximum((points ** 2).sum(axis=1) + distances[np.arange(len(points)), nearest], 0)


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy() for c in FEATURES])


def _cluster_sums(points: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Size, cost and feature sums of each cluster of several fits, in one pass over the customers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {fit: np.zeros((len(c), 2 + len(FEATURES))) for fit, c in centres.items()}
        for batch in batches:
            found = _points(batch)
            for fit, c in centres.items():
                nearest, cost = _nearest(found, c)
                for i, weights in enumerate([None, cost, *found.T]):
                    sums[fit][:, i] += np.bincount(nearest, weights, len(c))
        fits = np.repeat(np.array(list(sums), np.int32), [len(c) for c in sums.values()])
        clusters = np.concatenate([np.arange(len(c), dtype=np.int32) for c in sums.values()])
        yield pa.record_batch([pa.array(fits), pa.array(clusters), *map(pa.array, np.concatenate(list(sums.values())).T)],
                              ["fit", "cluster", "size", "cost", *FEATURES])

    columns, totals = ["size", "cost", *FEATURES], {fit: np.zeros((len(c), 2 + len(FEATURES))) for fit, c in centres.items()}
    for row in points.mapInArrow(run, SUMS).groupBy("fit", "cluster").agg(*[F.sum(c).alias(c) for c in columns]).collect():
        totals[row.fit][row.cluster] = [row[c] for c in columns]
    return totals


def _draw(points: DataFrame, centres: dict[int, np.ndarray], chances: dict[int, float], seeds: dict[int, list[int]]) -> dict[int, np.ndarray]:
    """The centres and further customers, each drawn with a chance in proportion to its squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rngs = {fit: np.random.default_rng([*seed, TaskContext.get().partitionId()]) for fit, seed in seeds.items()}
        for batch in batches:
            found = _points(batch)
            for fit, c in centres.items():
                drawn = found[rngs[fit].random(len(found)) < chances[fit] * _nearest(found, c)[1]]
                yield pa.record_batch([pa.array(np.full(len(drawn), fit, np.int32)), *map(pa.array, drawn.T)], ["fit", *FEATURES])

    more = {fit: [c] for fit, c in centres.items()}
    for row in sorted(points.mapInArrow(run, DRAWN).collect()):
        more[row.fit].append(np.array([row[1:]]))
    return {fit: np.concatenate(c) for fit, c in more.items()}


def _starting_centres(points: DataFrame, fits: list[tuple[int, int]], rounds: int = 2) -> dict[int, np.ndarray]:
    """Starting centres of all fits by k-means||: about ``2 * k`` customers drawn a round, then ``k`` of them by k-means++."""
    some = [list(r) for r in points.orderBy(F.xxhash64(*FEATURES, F.lit(fits[0][1]))).limit(len(fits)).collect()]
    if not some:
        raise ValueError("no customers to cluster")
    drawn = {i: np.array([some[i % len(some)]]) for i in range(len(fits))}
    for n in range(rounds):
        costs = {i: sums[:, 1].sum() for i, sums in _cluster_sums(points, drawn).items()}
        drawn = _draw(points, drawn, {i: 2 * fits[i][0] / cost if cost else 0.0 for i, cost in costs.items()},
                      {i: [*fits[i], n] for i in drawn})
    centres = {}
    for i, sums in _cluster_sums(points, drawn).items():
        (k, seed), weights = fits[i], sums[:, 0]
        rng, chance, chosen = np.random.default_rng([k, seed, rounds]), weights, []
        while len(chosen) < k and chance.sum() > 0:  # fewer different customers than clusters leave fewer centres
            chosen.append(rng.choice(len(weights), p=chance / chance.sum()))
            chance = weights * ((drawn[i][:, None] - drawn[i][chosen]) ** 2).sum(axis=2).min(axis=1)
        centres[i] = drawn[i][chosen]
    return centres


def fit_together(points: DataFrame, fits: list[tuple[int, int]]) -> list[float]:
    """Within-cluster sum of squares of k-means fits, each given as ``(k, seed)`` and run until its centres stand still.

    One pass over the customers moves the centres of all fits, so the number of jobs is that of
    the slowest fit, not the sum over all.
    """
    moving, costs = _starting_centres(points, fits), [0.0] * len(fits)
    while moving:
        after = {}
        for fit, sums in _cluster_sums(points, moving).items():
            costs[fit] = float(sums[:, 1].sum())
            size = sums[:, :1]  # an empty cluster keeps its centre
            centres = np.where(size > 0, sums[:, 2:] / np.maximum(size, 1), moving[fit])
            if np.linalg.norm(centres - moving[fit], axis=1).max() > STANDING_STILL:
                after[fit] = centres
        moving = after
    return costs


def elbow_curve(features: DataFrame, ks: range = range(2, 9), seed: int = 42,
                restarts: int = 10) -> DataFrame:
    """Within-cluster sum of squares of the best of ``restarts`` fits for each k."""
    points = _cached_vectors(features, FEATURES)
    fits = [(k, seed + i) for k in ks for i in range(restarts)]
    best: dict[int, float] = {}
    for (k, _), cost in zip(fits, fit_together(points, fits)):
        best[k] = min(cost, best.get(k, cost))
    points.unpersist()
    return features.sparkSession.createDataFrame(list(best.items()), "k int, wcss double")


# Reference SQL (DuckDB dialect) for the standardised features, over the silver CTEs.
RFM_STANDARDIZED_SQL = SILVER_CTES + """, raw AS (
  SELECT customer_id,
         CAST(date_diff('day', max(order_date), (SELECT max(order_date) + 1 FROM clean_sales
                                                 WHERE order_date IS NOT NULL)) AS INTEGER) AS recency,
         count(DISTINCT order_id) AS frequency, sum(total_amount) AS monetary
  FROM clean_sales WHERE order_date IS NOT NULL GROUP BY 1
), m AS (
  SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf, stddev_pop(frequency) AS sf,
         avg(CAST(monetary AS DOUBLE)) AS mm, stddev_pop(CAST(monetary AS DOUBLE)) AS sm FROM raw)
SELECT customer_id, recency, frequency, monetary,
       CASE WHEN sr > 0 THEN (recency - mr) / sr ELSE 0.0 END AS recency_z,
       CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0.0 END AS frequency_z,
       CASE WHEN sm > 0 THEN (CAST(monetary AS DOUBLE) - mm) / sm ELSE 0.0 END AS monetary_z
FROM raw, m"""
