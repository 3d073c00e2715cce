"""Evaluate named business measures at any grain, with filters and a role.

Each fact (sales, returns, targets) is filtered by the filters that apply to
its own columns, joined only to the dimensions the request needs, and
aggregated to the requested grain. Facts are then aligned on the grain keys
they share with a null-safe join; a key a fact cannot see (returns have no
customer region, targets have no channel) leaves that fact's value repeated
across it. Ratios are computed after aggregation, never summed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import div0
from salesmart.operators import measures as m
from salesmart.operators import security
from salesmart.operators.context_measures import context_values, filtered

CUSTOMER_ATTRS = ("customer_name", "segment", "region", "country")
PRODUCT_ATTRS = ("product_name", "category", "sub_category", "price_tier")
REP_ATTRS = ("sales_rep",)
DATE_ATTRS = ("full_date", "year", "quarter", "month", "month_name", "fiscal_year", "fiscal_quarter")
SALES_ATTRS = ("channel", "payment_method", "customer_id", "product_id", "rep_id")
TARGET_KEYS = ("year", "quarter", "month", "region", "category")


@dataclass(frozen=True)
class Star:
    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    reps: DataFrame
    calendar: DataFrame
    returns: DataFrame
    targets: DataFrame


# Base aggregates per fact; measures are built from these.
def _sales_aggs() -> dict[str, Column]:
    q, price, disc = F.col("quantity"), F.col("unit_price"), F.col("discount_pct")
    return {
        "_revenue": F.sum(m.line_revenue()),
        "_cost": F.sum(q * F.col("unit_cost")),
        "_orders": F.count_distinct("order_id"),
        "_quantity": F.sum(q),
        "_customers": F.count_distinct("customer_id"),
        "_avg_discount": F.avg(disc.cast("double")),
        "_gross_revenue": F.sum(q * price),
    }


def _or0(name: str) -> Column:
    """A base value; 0 where a cell has none."""
    return F.coalesce(F.col(name), F.lit(0))


def _achieved() -> Column:
    return div0(_or0("_revenue"), F.col("_target"))


def _margin() -> Column:
    """Lines without a known cost count as costing nothing."""
    return div0(F.col("_revenue") - _or0("_cost"), F.col("_revenue"))


def _growth(before: str) -> Column:
    return div0(_or0("_revenue") - _or0(before), F.col(before))


# Measure name → (base aggregates it needs, expression over them).
MEASURES: dict[str, tuple[tuple[str, ...], object]] = {
    "Total Revenue": (("_revenue",), lambda: F.col("_revenue")),
    "Total Cost": (("_cost",), lambda: F.col("_cost")),
    "Gross Profit": (("_revenue", "_cost"), lambda: F.col("_revenue") - _or0("_cost")),
    "Gross Margin %": (("_revenue", "_cost"), _margin),
    "Total Orders": (("_orders",), lambda: F.col("_orders")),
    "Total Quantity Sold": (("_quantity",), lambda: F.col("_quantity")),
    "Average Order Value": (("_revenue", "_orders"), lambda: div0(F.col("_revenue"), F.col("_orders"))),
    "Total Customers": (("_customers",), lambda: F.col("_customers")),
    "Revenue Per Customer": (("_revenue", "_customers"), lambda: div0(F.col("_revenue"), F.col("_customers"))),
    "Average Discount": (("_avg_discount",), lambda: F.col("_avg_discount")),
    "Revenue Without Discount": (("_gross_revenue",), lambda: F.col("_gross_revenue")),
    "Discount Impact": (("_gross_revenue", "_revenue"), lambda: F.col("_gross_revenue") - F.col("_revenue")),
    "Target Revenue": (("_target",), lambda: F.col("_target")),
    "Revenue vs Target": (("_revenue", "_target"),
                          lambda: F.coalesce(F.col("_revenue"), F.lit(0)) - F.coalesce(F.col("_target"), F.lit(0))),
    "Revenue vs Target %": (("_revenue", "_target"), lambda: _achieved() - 1),
    "Target Achievement Rate": (("_revenue", "_target"), _achieved),
    "Target Achievement Indicator": (("_revenue", "_target"),
                                     lambda: m.achievement_indicator(_achieved())),
    "Total Returns": (("_returns",), lambda: F.coalesce(F.col("_returns"), F.lit(0))),
    "Return Rate %": (("_returns", "_orders"), lambda: div0(F.coalesce(F.col("_returns"), F.lit(0)), F.col("_orders"))),
    "Total Refund Amount": (("_refund",), lambda: F.col("_refund")),
    "Net Revenue": (("_revenue", "_refund"),
                    lambda: F.coalesce(F.col("_revenue"), F.lit(0)) - F.coalesce(F.col("_refund"), F.lit(0))),
    "Margin Status Color": (("_revenue", "_cost"),
                            lambda: m.margin_color(_margin())),
    "Target Count": (("_target_rows",), lambda: _or0("_target_rows")),
    "Revenue YTD": (("_ytd",), lambda: _or0("_ytd")),
    "Revenue QTD": (("_qtd",), lambda: _or0("_qtd")),
    "Revenue MTD": (("_mtd",), lambda: _or0("_mtd")),
    "Revenue Previous Year": (("_prev_year",), lambda: _or0("_prev_year")),
    "Revenue YoY Growth": (("_revenue", "_prev_year"), lambda: _growth("_prev_year")),
    "Revenue Previous Month": (("_prev_month",), lambda: _or0("_prev_month")),
    "Revenue MoM Growth %": (("_revenue", "_prev_month"), lambda: _growth("_prev_month")),
    "Revenue Trend Color": (("_revenue", "_prev_year"), lambda: m.trend_color(_growth("_prev_year"))),
    "Revenue Rolling 3M": (("_rolling_3",), lambda: _or0("_rolling_3")),
    "Revenue Rolling 12M": (("_rolling_12",), lambda: _or0("_rolling_12")),
    "Revenue 7Day Moving Avg": (("_mean_7",), lambda: F.col("_mean_7")),
    "Revenue 30Day Moving Avg": (("_mean_30",), lambda: F.col("_mean_30")),
    "New Customers": (("_new_customers",), lambda: _or0("_new_customers")),
    "Customer Lifetime Value": (("_lifetime",), lambda: F.col("_lifetime")),
    "Top Product Revenue": (("_top_product",), lambda: _or0("_top_product")),
    "Product Rank by Revenue": (("_product_rank",), lambda: F.col("_product_rank")),
    "Category Contribution %": (("_revenue", "_all_categories"), lambda: div0(_or0("_revenue"), F.col("_all_categories"))),
    "Channel Contribution %": (("_revenue", "_all_channels"), lambda: div0(_or0("_revenue"), F.col("_all_channels"))),
}

# Measures that need product cost; a role without cost visibility may not ask for them.
COST_MEASURES = {"Total Cost", "Gross Profit", "Gross Margin %", "Margin Status Color"}


def _with_dims(fact: DataFrame, star: Star, wanted: set[str], date_col: str,
               customer: bool = True) -> DataFrame:
    """Join only the dimensions whose attributes are wanted."""
    out = fact
    if customer and wanted & set(CUSTOMER_ATTRS) and "customer_id" in fact.columns:
        cols = [c for c in CUSTOMER_ATTRS if c in wanted]
        out = out.join(star.customers.select("customer_id", *cols), "customer_id", "left")
    if wanted & set(PRODUCT_ATTRS) or "unit_cost" in wanted:
        cols = [c for c in (*PRODUCT_ATTRS, "unit_cost") if c in wanted]
        out = out.join(star.products.select("product_id", *cols), "product_id", "left")
    if wanted & set(REP_ATTRS) and "rep_id" in fact.columns:
        out = out.join(star.reps.select("rep_id", F.col("rep_name").alias("sales_rep")).distinct(),
                       "rep_id", "left")
    if wanted & set(DATE_ATTRS):
        cols = [c for c in DATE_ATTRS if c in wanted]
        named = star.calendar.select(F.col("full_date").alias(date_col), *cols)
        out = out.join(F.broadcast(named), date_col, "left")  # one row a calendar day
    return out


def _align(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    if not keys:
        return left.crossJoin(right)  # both sides are single-row totals
    cond = None
    for k in keys:
        c = F.col(f"_l.`{k}`").eqNullSafe(F.col(f"_r.`{k}`"))
        cond = c if cond is None else cond & c
    joined = left.alias("_l").join(right.alias("_r"), cond, how)
    return joined.select(*[F.coalesce(F.col(f"_l.`{k}`"), F.col(f"_r.`{k}`")).alias(k) for k in keys],
                         *[F.col(f"_l.`{c}`") for c in left.columns if c not in keys],
                         *[F.col(f"_r.`{c}`") for c in right.columns if c not in keys])


def evaluate(star: Star, measures: list[str], by: list[str] = (), filters: dict | None = None,
             role: str | None = None) -> DataFrame:
    """One row per combination of ``by`` with a column per requested measure.

    ``filters`` maps a column to a value or a list of values. ``role`` is
    ``None``, ``"rep"`` (cost measures refused) or ``"region:<name>"`` (the
    star restricted to that region's customers, targets and returns).
    """
    filters = dict(filters or {})
    by = list(by)
    unknown = [x for x in measures if x not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures: {', '.join(unknown)}")
    if role == "rep":
        security.require_visible(["cost_amount"] if set(measures) & COST_MEASURES else [])
    elif role and role.startswith("region:"):
        view = security.restrict_region(star.sales, star.customers, star.targets, star.returns,
                                        role.split(":", 1)[1])
        star = replace(star, sales=star.sales.join(view.sales.select("order_id"), "order_id", "left_semi"),
                       targets=view.targets, returns=view.returns,
                       customers=star.customers.where(F.col("region") == role.split(":", 1)[1]))
    needed = {a for x in measures for a in MEASURES[x][0]}
    wanted = set(by) | set(filters)

    sales_aggs = {k: v for k, v in _sales_aggs().items() if k in needed}
    if "_cost" in needed:
        wanted_s = wanted | {"unit_cost"}
    else:
        wanted_s = wanted
    lines = filtered(_with_dims(star.sales, star, wanted_s, "order_date"), filters)
    result = lines.groupBy(*by).agg(*[v.alias(k) for k, v in sales_aggs.items()] or [F.count(F.lit(1)).alias("_lines")])

    if needed & {"_returns", "_refund"}:
        r = star.returns.withColumnRenamed("return_date", "_day")
        r_keys = [k for k in by if k in set(PRODUCT_ATTRS) | set(DATE_ATTRS) | {"product_id"}]
        r_lines = filtered(_with_dims(r, star, wanted & (set(PRODUCT_ATTRS) | set(DATE_ATTRS)), "_day",
                                       customer=False), {k: v for k, v in filters.items()
                                                         if k in set(PRODUCT_ATTRS) | set(DATE_ATTRS)})
        r_agg = r_lines.groupBy(*r_keys).agg(F.count(F.lit(1)).alias("_returns"),
                                             F.sum("refund_amount").alias("_refund"))
        result = _align(result, r_agg, r_keys, "full" if len(r_keys) == len(by) else "left")
    if needed & {"_target", "_target_rows"}:
        t_keys = [k for k in by if k in TARGET_KEYS]
        # Monthly targets roll up to calendar quarters and years.
        targets = star.targets.withColumn(
            "quarter", F.concat(F.lit("Q"), (F.floor((F.col("month") - 1) / 3) + 1).cast("string")))
        t_lines = filtered(targets, {k: v for k, v in filters.items() if k in TARGET_KEYS})
        t_agg = t_lines.groupBy(*t_keys).agg(F.sum("target_revenue").alias("_target"),
                                              F.count(F.lit(1)).alias("_target_rows"))
        result = _align(result, t_agg, t_keys, "full" if len(t_keys) == len(by) else "left")

    def sales_lines(attributes: set[str], under: dict[str, object]) -> DataFrame:
        return filtered(_with_dims(star.sales, star, attributes | set(under), "order_date"), under)

    for values, keys, how in context_values(sales_lines, star.calendar, needed, by, filters, DATE_ATTRS):
        result = _align(result, values, keys, how)
    return result.select(*by, *[MEASURES[x][1]().alias(x) for x in measures])


def display_name(column: str, table: str | None = None) -> str:
    """Report label of a column: words title-cased, ``id`` written ``ID``, with stated exceptions."""
    if table == "fact_returns" and column in RETURN_LABELS:
        return RETURN_LABELS[column]
    if column in LABEL_EXCEPTIONS:
        return LABEL_EXCEPTIONS[column]
    return " ".join("ID" if w == "id" else w.capitalize() for w in column.split("_"))


# Report labels that do not follow the title-case rule.
LABEL_EXCEPTIONS = {"discount_pct": "Discount %", "sub_category": "Sub-Category", "month": "Month Number",
                    "month_name": "Month", "full_date": "Date"}
# Labels of the returns table's own columns.
RETURN_LABELS = {"quantity": "Return Quantity", "reason": "Return Reason"}


def to_display_names(df: DataFrame, table: str | None = None) -> DataFrame:
    """Rename columns to report labels; for the presentation edge only."""
    return df.withColumnsRenamed({c: display_name(c, table) for c in df.columns})
