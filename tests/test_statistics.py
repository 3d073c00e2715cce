"""Statistics: closed-form p-values, brute-force correlations, decomposition and k-means laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart.functions import distributions
from salesmart.operators import clustering, statistics
from salesmart.plans import analysis_jobs
from salesmart.plans.lakehouse import Lakehouse
from tests.conftest import scale_dir


def test_t_tail_closed_forms():
    assert distributions.t_two_sided_p(1.0, 1.0) == pytest.approx(0.5)
    assert distributions.t_two_sided_p(0.0, 7.0) == pytest.approx(1.0)
    # df = 2: p = 1 - |t| / sqrt(t^2 + 2)
    assert distributions.t_two_sided_p(1.5, 2.0) == pytest.approx(1 - 1.5 / math.sqrt(1.5 ** 2 + 2))


@pytest.mark.parametrize("x", [0.1, 1.0, 5.0, 30.0])
def test_chi_square_tail_with_two_dof(x):
    assert distributions.chi2_upper_p(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-9)


def _frame(spark, cols):
    pdf = pd.DataFrame(cols)
    return spark.createDataFrame(pdf)


def test_pearson_and_spearman_match_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 300
    x = rng.integers(0, 6, n).astype(float)            # many ties
    y = x * 2 + rng.normal(0, 1, n)
    z = np.where(rng.random(n) < 0.2, np.nan, rng.normal(0, 1, n))   # pairwise deletion
    const = np.ones(n)
    pdf = pd.DataFrame({"x": x, "y": y, "z": z, "c": const})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None))
    names = ("x", "y", "z", "c")
    pear = {(r.x, r.y): r.correlation for r in statistics.pearson_correlation(df, names).collect()}
    spear = {(r.x, r.y): r.correlation for r in statistics.spearman_correlation(df, names).collect()}
    assert len(pear) == len(spear) == 16
    for a in names:
        for b in names:
            if a == b:
                expect_p = 1.0 if pdf[a].dropna().nunique() > 1 else None
                assert pear[(a, b)] == expect_p and spear[(a, b)] == expect_p
                continue
            both = pdf[[a, b]].dropna()
            if both[a].nunique() < 2 or both[b].nunique() < 2:
                assert pear[(a, b)] is None and spear[(a, b)] is None
                continue
            assert pear[(a, b)] == pytest.approx(both[a].corr(both[b]), abs=1e-9)
            ra, rb = both[a].rank(method="average"), both[b].rank(method="average")
            assert spear[(a, b)] == pytest.approx(ra.corr(rb), abs=1e-9)
            assert spear[(a, b)] == pytest.approx(spear[(b, a)])


def test_welch_against_numpy(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(10, 2, 40), rng.normal(11, 5, 25)
    df = spark.createDataFrame([("A", float(v)) for v in a] + [("B", float(v)) for v in b] + [("C", 1.0)],
                               "g string, v double")
    r = statistics.welch_test(df, F.col("v"), F.col("g") == "A", F.col("g") == "B").first()
    u, v = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(u + v)
    nu = (u + v) ** 2 / (u ** 2 / (len(a) - 1) + v ** 2 / (len(b) - 1))
    assert (r.n_a, r.n_b) == (40, 25)
    assert r.t == pytest.approx(t) and r.df == pytest.approx(nu)
    assert r.p_value == pytest.approx(distributions.t_two_sided_p(t, nu))
    single = statistics.welch_test(df, F.col("v"), F.col("g") == "A", F.col("g") == "C").first()
    assert single.t is None and single.p_value is None


def test_chi_square_counts_empty_cells_and_yates(spark):
    rows = [("r1", "a")] * 10 + [("r1", "b")] * 3 + [("r2", "a")] * 2 + [("r3", "b")] * 5
    df = spark.createDataFrame(rows, "region string, category string")
    r = statistics.chi_square_independence(df, "region", "category").first()
    obs = np.array([[10, 3], [2, 0], [0, 5]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    assert r.dof == 2 and r.chi2 == pytest.approx(((obs - exp) ** 2 / exp).sum())
    assert r.p_value == pytest.approx(math.exp(-r.chi2 / 2))
    two = spark.createDataFrame([("x", "a")] * 8 + [("x", "b")] * 2 + [("y", "a")] * 3 + [("y", "b")] * 7,
                                "region string, category string")
    r2 = statistics.chi_square_independence(two, "region", "category").first()
    o = np.array([[8, 2], [3, 7]], dtype=float)
    e = o.sum(1, keepdims=True) * o.sum(0, keepdims=True) / o.sum()
    assert r2.dof == 1 and r2.chi2 == pytest.approx(((np.abs(o - e) - 0.5) ** 2 / e).sum())


def test_decomposition_recovers_line_plus_wave(spark):
    import datetime as dt
    days = 120
    start = dt.date(2024, 1, 1)
    wave = [math.sin(2 * math.pi * i / 30) * 10 for i in range(days)]
    values = [100 + 0.5 * i + wave[i] for i in range(days)]
    df = spark.createDataFrame([(start + dt.timedelta(days=i), values[i]) for i in range(days)],
                               "order_date date, revenue double")
    rows = sorted(statistics.seasonal_decomposition(df).collect(), key=lambda r: r.order_date)
    assert all(r.trend is None for r in rows[:15] + rows[-15:])
    for r in rows[15:-15]:
        assert r.observed == pytest.approx(r.trend + r.seasonal + r.residual)
    mid = rows[60]
    assert mid.trend == pytest.approx(100 + 0.5 * 60, abs=0.5)


def test_kmeans_finds_planted_clusters_and_is_a_fixed_point(spark):
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0, 0], [8, 0, 0], [0, 8, 0], [0, 0, 8]])
    pts = np.vstack([c + rng.normal(0, 0.3, (25, 3)) for c in centres])
    feats = spark.createDataFrame([(f"c{i}", 1, 1, 1.0, *map(float, p)) for i, p in enumerate(pts)],
                                  "customer_id string, recency int, frequency bigint, monetary double, "
                                  "recency_z double, frequency_z double, monetary_z double")
    assigned = clustering.kmeans_segments(feats, k=4, restarts=3)
    pdf = pd.DataFrame({"customer_id": [f"c{i}" for i in range(100)], "truth": np.repeat(np.arange(4), 25)}).merge(
        assigned.toPandas(), on="customer_id")  # in the order of the points
    assert pdf.groupby("truth")["cluster"].nunique().max() == 1
    assert pdf["cluster"].nunique() == 4
    means = {c: pts[pdf.index[pdf.cluster == c]].mean(axis=0) for c in range(4)}
    for i, p in enumerate(pts):
        own = np.linalg.norm(p - means[pdf.cluster[i]])
        assert all(own <= np.linalg.norm(p - m) + 1e-9 for m in means.values())


def test_rfm_standardized_population_scaling(spark):
    df = analysis_jobs.rfm_standardized(spark, scale_dir("sf0.001")).toPandas()
    for c in ("recency", "frequency", "monetary"):
        z = df[f"{c}_z"]
        assert z.mean() == pytest.approx(0, abs=1e-9)
        assert z.std(ddof=0) == pytest.approx(1, abs=1e-9)
    lh = Lakehouse(spark, scale_dir("sf0.001"))
    assert len(df) == lh.sales.where("order_date IS NOT NULL").select("customer_id").distinct().count()
