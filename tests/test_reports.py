"""Previews, raw files, cluster profiles and the datasets behind the dashboard pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import clustering, measures, reports, rfm
from salesmart.operators.evaluate import Star, evaluate
from salesmart.plans import measure_jobs, star_jobs
from salesmart.plans.lakehouse import Lakehouse
from salesmart.sources import files
from tests.conftest import scale_dir


def test_preview_shows_rows_of_the_feed(spark):
    raw = Lakehouse(spark, scale_dir("sf0.001")).raw("raw_sales")
    preview = star_jobs.preview_rows(spark, scale_dir("sf0.001"), 30)
    assert preview.columns == raw.columns and preview.count() == 30 and preview.exceptAll(raw).count() == 0


def test_raw_files_are_read_as_text(spark, workdir):
    files.write_csv(spark.createDataFrame([("007", 1.5)], "id string, price double"), f"{workdir}/feed")
    assert [tuple(r) for r in files.read_raw_csv(spark, f"{workdir}/feed").collect()] == [("007", "1.5")]


def test_cluster_profile_names_clusters_by_spend(spark):
    features = spark.createDataFrame([("a", 1, 2, 10.0), ("b", 3, 4, 30.0), ("c", 9, 1, 500.0)], "customer_id string, recency int, frequency long, monetary double")
    assigned = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1)], "customer_id string, cluster int")
    got = sorted(clustering.cluster_profile(assigned, features).collect())
    assert [tuple(r)[:5] for r in got] == [(0, 2, 2.0, 3.0, 20.0), (1, 1, 9.0, 1.0, 500.0)]
    assert [r.label for r in got] == [clustering.CLUSTER_LABELS[1], clustering.CLUSTER_LABELS[0]]


def test_more_clusters_never_fit_worse(spark):
    points = [(str(i), float(i % 4 * 10 + i / 50), float(i % 3), 0.0) for i in range(48)]
    features = spark.createDataFrame(points, "customer_id string, recency_z double, frequency_z double, monetary_z double")
    curve = [r.wcss for r in clustering.elbow_curve(features, range(2, 5), restarts=3).orderBy("k").collect()]
    assert curve == sorted(curve, reverse=True) and curve[-1] < curve[0] / 2


def test_fits_made_together_end_at_fixed_points(spark):
    places = [(0.0, 0.0, 0.0), (50.0, 0.0, 0.0), (0.0, 50.0, 0.0)]
    points = spark.createDataFrame([(x + i % 2, y, z) for x, y, z in places for i in range(10)], "recency_z double, frequency_z double, monetary_z double")
    costs = clustering.fit_together(points, [(1, 7), (3, 7), (3, 8), (40, 7)])
    rows = points.collect()
    whole = sum(sum((r[i] - sum(q[i] for q in rows) / len(rows)) ** 2 for i in range(3)) for r in rows)
    assert abs(costs[0] - whole) < 1e-6 and abs(min(costs[1:3]) - 7.5) < 1e-6 and costs[3] < 1e-6  # 30 points, 6 different ones


def _page(pages, dataset):
    """``key: {metric: value}`` of one dataset."""
    out = {}
    for r in pages:
        if r.dataset == dataset:
            out.setdefault(r.key, {})[r.metric] = r.value
    return out


@pytest.fixture(scope="module")
def lakehouse(spark):
    return Lakehouse(spark, scale_dir("sf0.001"))


@pytest.fixture(scope="module")
def pages(spark):
    return measure_jobs.report_page_datasets(spark, scale_dir("sf0.001")).collect()


@pytest.mark.parametrize("dataset,by,names", [
    ("monthly_kpis", ["year", "month"], {
        "revenue": "Total Revenue", "gross_profit": "Gross Profit", "gross_margin": "Gross Margin %", "orders": "Total Orders",
        "avg_order_value": "Average Order Value", "quantity": "Total Quantity Sold"}),
    ("region_category_revenue", ["region", "category"], {"revenue": "Total Revenue"}),
    ("new_customers", ["year", "month"], {"new_customers": "New Customers"}),
    ("region_vs_target", ["region"], {"revenue": "Total Revenue", "target_revenue": "Target Revenue", "achievement_rate": "Target Achievement Rate"}),
])
def test_page_datasets_agree_with_their_measures(lakehouse, pages, dataset, by, names):
    lh = lakehouse
    star = Star(lh.sales, lh.customers, lh.products, lh.reps, lh.calendar, lh.returns, lh.targets)
    shown, seen = _page(pages, dataset), 0
    for r in evaluate(star, list(names.values()), by=by).collect():
        if None not in (r[k] for k in by) and any(r[m] for m in names.values()):
            got = shown["|".join(str(r[k]) for k in by)]
            assert {m: float(r[name] or 0) for m, name in names.items()} == pytest.approx({m: got[m] or 0 for m in names}, rel=1e-9)
            seen += 1
    assert seen and len({r.page for r in pages}) == 5


def test_customer_and_product_pages_agree_with_their_tables(lakehouse, pages):
    lh = lakehouse
    segments = rfm.customer_rfm(lh.sales, lh.customers).groupBy("rfm_segment").agg(F.count("*").alias("n"), F.sum("monetary").alias("m")).collect()
    assert {k: (v["customers"], v["monetary"]) for k, v in _page(pages, "segment_mix").items()} == {r[0]: (r.n, float(r.m)) for r in segments}
    ranks = measures.product_revenue_rank(lh.sales, lh.products).where("product_name IS NOT NULL").collect()
    assert {k: v["revenue_rank"] for k, v in _page(pages, "product_rank").items()} == {f"{r.year}|{r.product_name}": r.revenue_rank for r in ranks}
    returned = measures.product_performance(lh.sales, lh.returns, lh.products).collect()
    assert {k: v["return_rate"] for k, v in _page(pages, "return_rate").items()} == {r.product_id: r.return_rate for r in returned}
    spent = [float(r[0]) for r in lh.sales.where("order_date IS NOT NULL").groupBy("customer_id").agg(F.sum("total_amount")).select(F.col("sum(total_amount)")).collect()]
    bands = {float(k): v["customers"] for k, v in _page(pages, "spend_distribution").items()}
    ends = sorted({m * 10.0 ** e for m in (1, 2, 5) for e in range(-2, 12)})
    assert bands == {low: n for low, high in zip(ends, ends[1:]) if (n := sum(low <= x < high for x in spent))}


def test_pages_scan_sales_once(lakehouse):
    lh = lakehouse
    plan = reports.page_sums(lh.sales, lh.customers, lh.products)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("landed_at") and sum("Relation" in line and "landed_at" in line for line in plan.splitlines()) == 1
