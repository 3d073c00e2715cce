"""Row and column security."""

from __future__ import annotations

import pytest

from salesmart.operators import security
from salesmart.plans import analysis_jobs
from salesmart.plans.lakehouse import Lakehouse
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def lh(spark):
    return Lakehouse(spark, scale_dir("sf0.001"))


def test_region_role_sees_only_its_customers_and_orders(spark, lh):
    view = security.restrict_region(lh.sales, lh.customers, lh.targets, lh.returns, "Europe")
    rows = view.sales.collect()
    assert rows and {r.region for r in rows} == {"Europe"}
    assert len({r.order_id for r in rows}) == len(rows)
    assert {r.region for r in view.targets.collect()} == {"Europe"}
    visible = {r.order_id for r in rows}
    assert all(r.original_order_id in visible for r in view.returns.collect())


def test_user_grants(spark, lh):
    # made-up directory entries for the test
    directory = spark.createDataFrame([
        ("a@x.example", "A", None, None, None, "Read", ["Europe", " Europe ", "Europe"]),
        ("b@x.example", "B", None, None, None, None, None),
        ("c@x.example", "C", None, None, None, "Full", []),
    ], "email string, display_name string, manager_email string, director_email string, "
       "vp_email string, access_level string, regions array<string>")
    a = security.restrict_user(lh.sales, lh.customers, directory, " A@X.example ")
    europe = security.restrict_region(lh.sales, lh.customers, lh.targets, lh.returns, "Europe").sales
    assert a.count() == europe.count() > 0
    assert security.restrict_user(lh.sales, lh.customers, directory, "b@x.example").count() == 0
    assert security.restrict_user(lh.sales, lh.customers, directory, "c@x.example").count() == 0
    assert security.restrict_user(lh.sales, lh.customers, directory, "nobody@x.example").count() == 0
    audit = {r.email: r for r in security.visible_revenue_by_user(lh.sales, lh.customers, directory).collect()}
    assert audit["a@x.example"].granted_regions == 1
    assert audit["a@x.example"].visible_orders == europe.count()
    assert audit["b@x.example"].visible_orders == 0 and audit["c@x.example"].granted_regions == 0


def test_rep_role_hides_cost_and_refuses_cost_measures(spark):
    wide = analysis_jobs.hide_cost_columns(spark, scale_dir("sf0.001"))
    assert not {"cost_amount", "profit", "unit_cost", "profit_margin"} & set(wide.columns)
    with pytest.raises(PermissionError):
        security.require_visible(["total_amount", "cost_amount"])
    security.require_visible(["total_amount", "quantity"])


def test_rep_sees_only_own_lines(spark, lh):
    rows = analysis_jobs.restrict_to_rep(spark, scale_dir("sf0.001")).collect()
    ids = {r.rep_id for r in lh.reps.where("rep_name = 'Gaga Çokilin'").collect()}
    assert rows and {r.rep_id for r in rows} <= ids
    assert security.restrict_rep(lh.sales, lh.reps, "No Such Rep").count() == 0
