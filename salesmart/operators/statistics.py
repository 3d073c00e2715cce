"""Statistics over the sales star, each pass over the data a Spark job.

The data is reduced in Spark to a handful of sums per test; only those
one-row summaries reach the Arrow-batched UDFs that evaluate p-values.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import conform
from salesmart.operators.cleaning import SILVER_CTES
from salesmart.functions.distributions import chi2_upper_p_udf, t_two_sided_p_udf
from salesmart.operators.ranking import running_totals_before
from salesmart.session import ensure_checkpoint_dir

# The six numeric measures of a sales line, in matrix order.
SALES_MEASURES = ("quantity", "unit_price", "discount_pct", "total_amount", "cost_amount", "profit")

SIGNIFICANCE = 0.05

BROADCAST_VALUES = 50_000  # distinct values whose ranks, a few numbers each, are sent to every task


def _matrix(pairs: DataFrame, variables: tuple[str, ...], diag: DataFrame) -> DataFrame:
    """Symmetric long matrix from unordered off-diagonal pairs and the diagonal."""
    mirrored = pairs.select(F.col("y").alias("x"), F.col("x").alias("y"), "correlation")
    return conform(pairs.unionByName(mirrored).unionByName(diag),
                   "x string, y string, correlation double")


def _pairwise_corr(x: str, y: str) -> Column:
    """Pearson coefficient over rows where both are non-null; null when undefined.

    Built from Spark's numerically stable central moments; the ratio is taken
    only when both deviations are positive (``corr`` itself raises a division
    error on a constant column under ANSI mode).
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    sd = F.stddev_pop(xs) * F.stddev_pop(ys)
    ratio = F.covar_pop(xs, ys) / sd
    return F.when((F.count(xs) >= 2) & (sd > 0),
                  F.least(F.greatest(ratio, F.lit(-1.0)), F.lit(1.0)))


def _correlations(vals: DataFrame, variables: tuple[str, ...], column: Callable[[str, str], str]) -> DataFrame:
    """Matrix of all pairs in one aggregate pass; ``column`` names what stands for a variable beside another. Diagonal exactly 1."""
    pairs = [*combinations(variables, 2), *[(v, v) for v in variables]]
    row = vals.agg(*[_pairwise_corr(column(a, b), column(b, a)).alias(f"{a}|{b}") for a, b in pairs])
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"`{a}|{b}`").alias("correlation"))
        for a, b in pairs])).alias("c")).select("c.*")
    off = stacked.where(F.col("x") != F.col("y"))
    diag = stacked.where(F.col("x") == F.col("y")).withColumn(
        "correlation", F.when(F.col("correlation").isNotNull(), F.lit(1.0)))
    return _matrix(off, variables, diag)


def pearson_correlation(df: DataFrame, variables: tuple[str, ...] = SALES_MEASURES) -> DataFrame:
    """Pearson matrix with pairwise deletion."""
    vals = df.select(*[F.col(v).cast("double").alias(v) for v in variables])
    return _correlations(vals, variables, lambda v, other: v)


def spearman_correlation(df: DataFrame, variables: tuple[str, ...] = SALES_MEASURES) -> DataFrame:
    """Spearman matrix: Pearson on mid-ranks, each variable ranked among the rows where the other is not null.

    Every variable is ranked once. Beside a variable that has nulls its ranks differ, so distinct values carry one
    more count and rank for each such variable. Counts run over distinct values without a global window.
    """
    ensure_checkpoint_dir(df.sparkSession)
    vals = df.select(*[F.col(v).cast("double").alias(v) for v in variables]).checkpoint()
    nulls = vals.agg(*[F.count_if(F.col(v).isNull()).alias(v) for v in variables]).first()
    beside = {v: f"beside_{v}" for v in variables if nulls[v]} | {None: "beside_any"}
    value = F.explode(F.array(*[F.struct(F.lit(i).alias("p"), F.col(v).alias("v")) for i, v in enumerate(variables)])).alias("c")
    shown = [(F.col(v).isNotNull() if v else F.lit(True)).alias(name) for v, name in beside.items()]
    counts = vals.select(value, *shown).where("c.v IS NOT NULL").groupBy("c.p", "c.v").agg(*[F.count_if(name).alias(name) for name in beside.values()])
    before = running_totals_before(counts, ["p"], ["v"], {f"before_{name}": name for name in beside.values()}).checkpoint()
    distinct = {r.p: r["count"] for r in before.groupBy("p").count().collect()}  # one row per variable
    for i, v in enumerate(variables):
        ranks = before.where(F.col("p") == i).select(F.col("v").alias(v), *[
            (F.col(f"before_{name}") + (F.col(name) + 1) / 2.0).alias(f"{v}_{name}") for name in beside.values()])
        vals = vals.join(F.broadcast(ranks) if distinct.get(i, 0) <= BROADCAST_VALUES else ranks, v, "left")
    return _correlations(vals, variables, lambda v, other: f"{v}_{beside.get(other, beside[None])}")


def welch_test(values: DataFrame, value: Column, in_a: Column, in_b: Column) -> DataFrame:
    """Welch's two-sample t test on ``value`` between rows in group a and group b."""
    v = value.cast("double")
    va, vb = F.when(in_a, v), F.when(in_b, v)
    s = values.agg(F.count(va).alias("n_a"), F.count(vb).alias("n_b"),
                   F.avg(va).alias("mean_a"), F.avg(vb).alias("mean_b"),
                   F.var_samp(va).alias("var_a"), F.var_samp(vb).alias("var_b"))
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    u = F.col("var_a") / F.col("n_a")
    w = F.col("var_b") / F.col("n_b")
    t = F.when(ok & ((u + w) > 0), (F.col("mean_a") - F.col("mean_b")) / F.sqrt(u + w))
    df_ = F.when(ok & ((u + w) > 0), (u + w) * (u + w) / (
        u * u / (F.col("n_a") - 1) + w * w / (F.col("n_b") - 1)))
    out = s.withColumns({"t": t, "df": df_}).withColumn(
        "p_value", t_two_sided_p_udf(F.col("t"), F.col("df")))
    out = out.withColumns({
        "mean_a": F.when(F.col("n_a") >= 1, F.col("mean_a")),
        "mean_b": F.when(F.col("n_b") >= 1, F.col("mean_b")),
        "significant": F.col("p_value") < SIGNIFICANCE})
    return conform(out, "n_a bigint, n_b bigint, mean_a double, mean_b double, t double, df double, "
                        "p_value double, significant boolean")


def channel_order_value_welch(sales: DataFrame, a: str = "Online", b: str = "Retail Store") -> DataFrame:
    return welch_test(sales, F.col("total_amount"), F.col("channel") == a, F.col("channel") == b)


def discount_margin_welch(sales: DataFrame) -> DataFrame:
    margin = F.try_divide(F.col("profit").cast("double"), F.col("total_amount").cast("double"))
    d = F.col("discount_pct")
    return welch_test(sales, margin, (d > 0) & margin.isNotNull(), (d == 0) & margin.isNotNull())


def chi_square_independence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chi-square test of independence on row counts, with Yates' correction at one dof.

    Observed cells are counted in Spark; the expected grid is the cross product
    of the distinct values of ``a`` and ``b`` (bounded by their cardinalities).
    """
    rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = rows.groupBy(a, b).agg(F.count(F.lit(1)).alias("o"))
    ra = cells.groupBy(a).agg(F.sum("o").alias("ra"))
    cb = cells.groupBy(b).agg(F.sum("o").alias("cb"))
    total = cells.agg(F.sum("o").alias("n"), F.count_distinct(a).alias("r"),
                      F.count_distinct(b).alias("k"))
    grid = (ra.crossJoin(cb)  # distinct a × distinct b: the full contingency table
            .join(cells, [a, b], "left").crossJoin(F.broadcast(total))
            .withColumn("o", F.coalesce("o", F.lit(0)))
            .withColumn("e", F.col("ra") * F.col("cb") / F.col("n")))
    dof = (F.col("r") - 1) * (F.col("k") - 1)
    diff = F.abs(F.col("o") - F.col("e"))
    term = F.when(dof == 1, F.pow(F.greatest(diff - 0.5, F.lit(0.0)), 2)).otherwise(
        F.pow(diff, 2)) / F.col("e")
    stat = grid.groupBy("r", "k").agg(F.sum(term).alias("chi2")).withColumn("dof", dof.cast("int"))
    out = stat.withColumn("p_value", chi2_upper_p_udf(F.col("chi2"), F.col("dof"))).withColumn(
        "dependent", F.col("p_value") < SIGNIFICANCE)
    return conform(out, "chi2 double, dof int, p_value double, dependent boolean")


def seasonal_decomposition(series: DataFrame, period: int = 30, date_col: str = "order_date",
                           value_col: str = "revenue", keys: tuple[str, ...] = ()) -> DataFrame:
    """Additive decomposition with a centred moving-average trend.

    For an even period the trend is the 2 × period moving average: the mean
    of two ``period``-wide windows offset by one day. A series has one row
    per day, so its windows are bounded by the number of days. With ``keys``, every
    combination of them is a series of its own; null is a key like any other.
    """
    half = period // 2
    x = F.col("observed")
    w = Window.partitionBy(*keys).orderBy(date_col)
    base = series.select(*keys, date_col, F.col(value_col).cast("double").alias("observed")).withColumns({
        "_i": F.row_number().over(w) - 1, "_n": F.count(F.lit(1)).over(Window.partitionBy(*keys))})
    if period % 2 == 0:
        trend = (F.sum(x).over(w.rowsBetween(-half, half - 1))
                 + F.sum(x).over(w.rowsBetween(-half + 1, half))) / (2 * period)
    else:
        trend = F.avg(x).over(w.rowsBetween(-half, half))
    edge = (F.col("_i") < half) | (F.col("_i") > F.col("_n") - 1 - half)
    with_trend = base.withColumn("trend", F.when(~edge, trend)).withColumn(
        "_phase", F.pmod(F.col("_i"), F.lit(period)))
    # Each phase's mean, less the mean of all phases; both are taken over the days of one series.
    deviation = F.when(F.col("trend").isNotNull(), x - F.col("trend"))
    in_phase = with_trend.withColumn("_m", F.avg(deviation).over(Window.partitionBy(*keys, "_phase")))
    first_of_phase = F.when(F.col("_i") < period, F.col("_m"))
    out = in_phase.withColumn("seasonal", F.col("_m") - F.avg(first_of_phase).over(Window.partitionBy(*keys))).select(
        *keys, date_col, "observed", "trend", "seasonal", (x - F.col("trend") - F.col("seasonal")).alias("residual"))
    return conform(out, "".join(f"`{k}` {series.schema[k].dataType.simpleString()}, " for k in keys)
                   + f"{date_col} date, observed double, trend double, seasonal double, residual double")


# Reference SQL (DuckDB dialect) for the correlation matrices, over the silver CTEs.
def _correlation_sql(rank: bool) -> str:
    pairs = [(a, b) for a in SALES_MEASURES for b in SALES_MEASURES]
    parts = []
    for a, b in pairs:
        src = (f"SELECT CAST({a} AS DOUBLE) AS va, CAST({b} AS DOUBLE) AS vb FROM clean_sales "
               f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL")
        if rank:
            src = (f"SELECT (rank() OVER (ORDER BY va) + (count(*) OVER (PARTITION BY va) - 1) / 2.0) AS va, "
                   f"(rank() OVER (ORDER BY vb) + (count(*) OVER (PARTITION BY vb) - 1) / 2.0) AS vb "
                   f"FROM ({src})")
        value = ("CASE WHEN count(*) >= 2 AND stddev_pop(va) > 0 AND stddev_pop(vb) > 0 THEN "
                 + ("1.0" if a == b else "greatest(-1.0, least(1.0, covar_pop(va, vb) / (stddev_pop(va) * stddev_pop(vb))))")
                 + " END")
        parts.append(f"SELECT '{a}' AS x, '{b}' AS y, {value} AS correlation FROM ({src})")
    return SILVER_CTES + "\nUNION ALL\n".join(parts)


PEARSON_CORRELATION_SQL = _correlation_sql(rank=False)
SPEARMAN_CORRELATION_SQL = _correlation_sql(rank=True)


SEASONAL_DECOMPOSITION_SQL = SILVER_CTES + """, daily AS (
  SELECT order_date, sum(total_amount) AS revenue FROM clean_sales WHERE order_date IS NOT NULL GROUP BY 1
), series AS (
  SELECT CAST(d AS DATE) AS order_date, CAST(coalesce(daily.revenue, 0) AS DOUBLE) AS x
  FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM daily) b,
       range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
  LEFT JOIN daily ON daily.order_date = CAST(t.d AS DATE)
), indexed AS (
  SELECT *, row_number() OVER (ORDER BY order_date) - 1 AS i, count(*) OVER () AS n FROM series
), trended AS (
  SELECT *, CASE WHEN i >= 15 AND i <= n - 16 THEN
              (sum(x) OVER (ORDER BY i ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)
               + sum(x) OVER (ORDER BY i ROWS BETWEEN 14 PRECEDING AND 15 FOLLOWING)) / 60 END AS trend,
            i % 30 AS phase
  FROM indexed
), phases AS (
  SELECT phase, avg(x - trend) AS m FROM trended WHERE trend IS NOT NULL GROUP BY 1
), centred AS (SELECT phase, m - avg(m) OVER () AS seasonal FROM phases)
SELECT t.order_date, t.x AS observed, t.trend, c.seasonal, t.x - t.trend - c.seasonal AS residual
FROM trended t LEFT JOIN centred c USING (phase)"""
