"""Report datasets: drill-through and the tables behind dashboard pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import div0
from salesmart.operators import rfm
from salesmart.operators.measures import line_revenue


def customer_order_history(wide: DataFrame, customer_id: str = "CUST-5000") -> DataFrame:
    """Every wide-view line of one customer, newest first."""
    return (wide.where(F.col("customer_id") == customer_id)
            .select("order_id", "order_date", "product_name", "category", "quantity", "unit_price",
                    "discount_pct", "total_amount", "channel", "sales_rep")
            .orderBy(F.col("order_date").desc_nulls_last(), F.col("order_id").asc()))


def _long(df: DataFrame, page: str, dataset: str, keys: list[str], metrics: list[str]) -> DataFrame:
    """Reshape a dataset to (page, dataset, key, metric, value) rows."""
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) \
        if keys else F.lit("")
    stacked = df.select(key.alias("key"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])).alias("mv"))
    return stacked.select(F.lit(page).alias("page"), F.lit(dataset).alias("dataset"), "key",
                          "mv.metric", "mv.value")


# Keys of the sums behind the dashboard pages.
PAGE_SUMS = {
    "month": ("year", "month"),
    "cell": ("region", "category"),
    "customer": ("customer_id", "known"),
    "product_year": ("year", "product_name"),
    "product": ("product_id",),
}


def page_sums(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sums of the sales lines for every page in one pass: ``level`` names the keys in ``PAGE_SUMS``, other keys are null."""
    keys = sorted({k for level in PAGE_SUMS.values() for k in level})
    dated = lambda c: F.when(F.col("order_date").isNotNull(), F.col(c))
    lines = (sales.withColumnsRenamed({"order_year": "year", "order_month": "month"})
             .join(customers.select("customer_id", "region", F.lit(True).alias("known")), "customer_id", "left")
             .join(products.select("product_id", "product_name", "category", "unit_cost"), "product_id", "left"))
    levels = {sum(2 ** i for i, k in enumerate(reversed(keys)) if k not in level): name for name, level in PAGE_SUMS.items()}
    names = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])
    return lines.groupingSets([[F.col(k) for k in level] for level in PAGE_SUMS.values()], *keys).agg(
        F.grouping_id().cast("int").alias("_id"), F.sum(line_revenue()).alias("revenue"),
        F.sum(F.col("quantity") * F.col("unit_cost")).alias("cost"), F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"), F.count("order_date").alias("frequency"),
        F.sum(dated("total_amount")).alias("monetary")).withColumn("level", names[F.col("_id")]).drop("_id")


def spend_band(amount: Column) -> Column:
    """Lower end of the band 1, 2 or 5 times a power of ten that holds a positive amount."""
    power = F.pow(F.lit(10.0), F.floor(F.log10(amount.cast("double"))))
    lead = amount / power
    return (F.when(lead >= 5, 5).when(lead >= 2, 2).otherwise(1) * power).cast("decimal(25,2)")


def report_page_datasets(sums: DataFrame, returns: DataFrame, products: DataFrame, targets: DataFrame) -> DataFrame:
    """The five dashboard pages as one long table of (page, dataset, key, metric, value).

    Pages: executive overview (KPIs by month), region by category matrix, customer mix, growth and
    spend distribution, product rank and returns, region versus target. ``sums`` are the ``page_sums``,
    best written first, as every page reads its level of them. Revenue is that of the measures.
    """
    level = lambda name: sums.where(F.col("level") == name)
    revenue, profit = F.col("revenue"), F.col("revenue") - F.coalesce("cost", F.lit(0))
    monthly = level("month").withColumns({"gross_profit": profit, "gross_margin": div0(profit, revenue), "avg_order_value": div0(revenue, F.col("orders"))})
    buyers = level("customer").where("frequency > 0")
    as_of = buyers.agg(F.max("last_order").alias("_as_of"))
    scored = rfm.rfm_scores(buyers.where("known").crossJoin(F.broadcast(as_of)).select(  # one-row frame
        "customer_id", F.datediff("_as_of", "last_order").alias("recency_days"), "frequency", "monetary"))
    count = F.count(F.lit(1)).alias("customers")
    segments = scored.groupBy(rfm.rfm_segment(*map(F.col, ("r_score", "f_score", "m_score"))).alias("rfm_segment")).agg(count, F.sum("monetary").alias("monetary"))
    growth = buyers.groupBy(F.year("first_order").alias("year"), F.month("first_order").alias("month")).agg(count.alias("new_customers"))
    spend = buyers.groupBy(spend_band(F.col("monetary")).alias("band")).agg(count, F.sum("monetary").alias("monetary"))
    ranked = level("product_year").where("year IS NOT NULL AND product_name IS NOT NULL").withColumn(
        "revenue_rank", F.dense_rank().over(Window.partitionBy("year").orderBy(revenue.desc_nulls_last())))
    back = returns.groupBy("product_id").agg(F.sum("quantity").alias("units_returned"))
    sold = products.select("product_id").join(level("product").select("product_id", F.col("quantity").alias("units_sold")), "product_id", "left").join(
        back, "product_id", "left").fillna(0, ["units_sold", "units_returned"]).withColumn("return_rate", div0(F.col("units_returned"), F.col("units_sold")))
    planned = targets.groupBy("region").agg(F.sum("target_revenue").alias("target_revenue"))
    against = level("cell").groupBy("region").agg(F.sum("revenue").alias("revenue")).join(planned, "region", "full").fillna(0, ["revenue", "target_revenue"]).where(
        "region IS NOT NULL").withColumn("achievement_rate", div0(revenue, F.col("target_revenue")))
    parts = [
        _long(monthly, "overview", "monthly_kpis", ["year", "month"],
              ["revenue", "gross_profit", "gross_margin", "orders", "avg_order_value", "quantity"]),
        _long(level("cell"), "regions_products", "region_category_revenue", ["region", "category"], ["revenue"]),
        _long(segments, "customers", "segment_mix", ["rfm_segment"], ["customers", "monetary"]),
        _long(growth, "customers", "new_customers", ["year", "month"], ["new_customers"]),
        _long(spend, "customers", "spend_distribution", ["band"], ["customers", "monetary"]),
        _long(ranked, "products", "product_rank", ["year", "product_name"], ["revenue", "revenue_rank"]),
        _long(sold, "products", "return_rate", ["product_id"], ["units_sold", "units_returned", "return_rate"]),
        _long(against, "targets", "region_vs_target", ["region"], ["revenue", "target_revenue", "achievement_rate"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) for the drill-through, over the wide view's SQL.
def _order_history_sql() -> str:
    from salesmart.operators.marts import SALES_DENORMALIZED_SQL
    return ("SELECT order_id, order_date, product_name, category, quantity, unit_price, discount_pct, "
            "total_amount, channel, sales_rep FROM (" + SALES_DENORMALIZED_SQL + ") WHERE customer_id = 'CUST-5000'")


CUSTOMER_ORDER_HISTORY_SQL = _order_history_sql()


def drill_through(wide: DataFrame, customer_id: str | None = None, product_id: str | None = None) -> DataFrame:
    """Order history of one customer and/or one product from the wide view, newest first."""
    rows = wide
    if customer_id is not None:
        rows = rows.where(F.col("customer_id") == customer_id)
    if product_id is not None:
        rows = rows.where(F.col("product_id") == product_id)
    return rows.orderBy(F.col("order_date").desc_nulls_last(), F.col("order_id").asc())
