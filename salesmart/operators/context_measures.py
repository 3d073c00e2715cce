"""Measures that look beyond their own cell: other periods, all categories, a customer's first order.

``evaluate`` asks for base values by name. Each is computed from lines to which only the
filters apply that the measure keeps, at the grain it needs, and comes back with the keys of
the requested cells. Periods are ranges of calendar days. Lines are summed per day and group
before they meet them, so the size of that join follows the calendar, not the lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.measures import line_revenue

Lines = Callable[[set[str], dict[str, object]], DataFrame]  # lines with these attributes, under these filters


def _months_back(day: Column, months: int) -> Column:
    """The same day ``months`` earlier; a month's last day stays a last day."""
    moved = F.add_months(day, -months)
    return F.when(day == F.last_day(day), F.last_day(moved)).otherwise(moved)


# First and last day that a value covers, given the first and last day of its cell.
PERIODS: dict[str, Callable[[Column, Column], tuple[Column, Column]]] = {
    "_ytd": lambda first, last: (F.trunc(last, "year"), last),
    "_qtd": lambda first, last: (F.trunc(last, "quarter"), last),
    "_mtd": lambda first, last: (F.trunc(last, "month"), last),
    "_prev_year": lambda first, last: (_months_back(first, 12), _months_back(last, 12)),
    "_prev_month": lambda first, last: (_months_back(first, 1), _months_back(last, 1)),
    "_rolling_3": lambda first, last: (F.date_add(_months_back(last, 3), 1), last),
    "_rolling_12": lambda first, last: (F.date_add(_months_back(last, 12), 1), last),
    "_mean_7": lambda first, last: (F.date_sub(last, 6), last),
    "_mean_30": lambda first, last: (F.date_sub(last, 29), last),
}

# Attributes whose filter and grouping a value ignores.
TOTALS = {"_all_categories": "category", "_all_channels": "channel"}


def filtered(df: DataFrame, filters: dict[str, object]) -> DataFrame:
    """Rows that pass the filters on columns that the table has; a filter is a value or a list of values."""
    for c, v in filters.items():
        if c in df.columns:
            df = df.where(F.col(c).isin(*v) if isinstance(v, (list, tuple, set)) else F.col(c) == v)
    return df


def period_values(lines: Lines, days: DataFrame, names: list[str], date_keys: list[str], keys: list[str],
                  filters: dict[str, object]) -> DataFrame:
    """Revenue of other periods for each cell of ``date_keys`` and ``keys``; means are taken over days with revenue."""
    cells = days.groupBy(*date_keys).agg(F.min("full_date").alias("_first"), F.max("full_date").alias("_last"))
    ranges = F.array(*[F.struct(F.lit(n).alias("name"), F.sequence(*PERIODS[n](F.col("_first"), F.col("_last"))).alias("days"))
                       for n in names])
    covered = (cells.select(*date_keys, F.explode(ranges).alias("_r")).select(*date_keys, F.col("_r.name").alias("_name"),
                                                                            F.explode("_r.days").alias("order_date")))
    daily = lines(set(keys), filters).groupBy("order_date", *keys).agg(F.sum(line_revenue()).alias("_value"))
    value = lambda n: F.when(F.col("_name") == n, F.col("_value"))
    total = lambda n: F.avg(value(n).cast("double")) if n.startswith("_mean") else F.sum(value(n))
    return daily.join(covered, "order_date").groupBy(*date_keys, *keys).agg(*[total(n).alias(n) for n in names])


def context_values(lines: Lines, calendar: DataFrame, needed: set[str], by: list[str], filters: dict[str, object],
                   date_attributes: tuple[str, ...]) -> Iterator[tuple[DataFrame, list[str], str]]:
    """Frames with the needed values, the keys they share with the cells, and how to join them."""
    date_keys, keys = [k for k in by if k in date_attributes], [k for k in by if k not in date_attributes]
    kept = {c: v for c, v in filters.items() if c not in date_attributes}
    days = filtered(calendar, {c: v for c, v in filters.items() if c in date_attributes})
    names = [n for n in PERIODS if n in needed]
    if (names or "_new_customers" in needed) and any(c.startswith("order_") and c != "order_id" for c in (*by, *filters)):
        raise ValueError("measures of other periods take year, quarter, month and other calendar attributes, not those of the order")
    if names:
        yield period_values(lines, days, names, date_keys, keys, kept), date_keys + keys, "full"
    if "_new_customers" in needed:
        firsts = lines(set(keys), kept).groupBy("customer_id", *[k for k in keys if k != "customer_id"]).agg(F.min("order_date").alias("full_date"))
        found = firsts.join(F.broadcast(days.select(*{"full_date": 0, **dict.fromkeys(date_keys)})), "full_date")  # one row a calendar day
        yield found.groupBy(*date_keys, *keys).agg(F.count(F.lit(1)).alias("_new_customers")), date_keys + keys, "left"
    if "_lifetime" in needed:
        each = lines(set(by), filters).groupBy(*dict.fromkeys([*by, "customer_id"])).agg(F.sum(line_revenue()).cast("double").alias("_value"))
        yield each.groupBy(*by).agg(F.avg("_value").alias("_lifetime")), by, "left"
    if "_top_product" in needed:
        each = lines({*by, "product_name"}, filters).where("product_name IS NOT NULL").groupBy(*dict.fromkeys([*by, "product_name"])).agg(
            F.sum(line_revenue()).alias("_value"))
        yield each.groupBy(*by).agg(F.max("_value").alias("_top_product")), by, "left"
    if "_product_rank" in needed:
        others = [k for k in by if k != "product_name"]
        each = lines({*by, "product_name"}, {c: v for c, v in filters.items() if c != "product_name"}).where(
            "product_name IS NOT NULL").groupBy(*others, "product_name").agg(
            F.sum(line_revenue()).alias("_value"))  # a row for each product and cell
        rank = F.dense_rank().over(Window.partitionBy(*others).orderBy(F.desc_nulls_last("_value")))
        yield each.select(*others, "product_name", rank.alias("_product_rank")), others + ["product_name"], "left"
    for name, free in TOTALS.items():
        if name in needed:
            wider = [k for k in by if k != free]
            total = lines(set(wider), {c: v for c, v in filters.items() if c != free}).groupBy(*wider).agg(F.sum(line_revenue()).alias(name))
            yield total, wider, "left"
