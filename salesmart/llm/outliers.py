"""Quality rules: reject texts whose statistics lie far from those of their language and source.

Each group's centre and covariance come from the minimum covariance determinant:
the covariance of the half or more of its documents that lie closest together, so
that junk does not widen what counts as normal. Statistics are kept as whole
thousandths, which makes sums exact and results the same in any order of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.mixing import SPACES
from salesmart.session import ensure_checkpoint_dir

FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words")
UNIT = 1000  # features are stored as whole thousandths
BINS = 64  # steps of squared distance in each doubling
FLOOR = 0.3  # added spread of every feature: one repeated phrase or stray symbol is not unusual, also where most texts have none


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that the text holds twice or more."""
    def marked(hashes: Column) -> Column:
        # The window's place fills the low bits, so that equal windows are neighbours once sorted.
        bits = F.length(F.bin(F.size(hashes))).cast("int")
        mask = (F.pow(F.lit(2.0), bits) - 1).cast("long")

        def repeats(ordered: Column) -> Column:
            # Neighbours lost some bits of their hash to the place, so the whole hashes are compared.
            whole = lambda v: F.get(hashes, v.bitwiseAND(mask).cast("int"))
            same = lambda x, i: F.coalesce(whole(F.get(ordered, i)) == whole(x), F.lit(False))
            twice = F.filter(ordered, lambda x, i: same(x, i + 1) | same(x, i - 1))
            return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: let(
                x.bitwiseAND(mask), lambda p: F.array(p, p + 1, p + 2))))))

        keyed = F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long")))
        return let(F.sort_array(keyed), repeats)

    windows = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(
        F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return F.when(F.size(words) >= 3, let(let(words, windows), marked)).otherwise(0)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts for every whole text, beside ``doc_id, lang, source``; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    split = documents.select("doc_id", "lang", "source", F.array_remove(F.split(text, SPACES), "").alias("_words"),
                             F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).alias("n_symbols"),
                             let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
                             let(lines, F.size).alias("n_lines"))
    count = lambda c: c.cast("long")
    return split.select("doc_id", "lang", "source", count(F.size("_words")).alias("n_words"),
                        count(F.length(F.array_join("_words", ""))).alias("word_chars"), count(F.col("n_symbols")).alias("n_symbols"),
                        count(F.col("n_dup_lines")).alias("n_dup_lines"),
                        count(repeated_words(F.col("_words"))).alias("n_repeat_words"), "n_lines")


def features() -> dict[str, Column]:
    """Logarithms of rates, in whole units; texts of any length compare."""
    rate = lambda part, whole: F.log1p(100.0 * F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    raw = (F.log1p(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))), rate("n_symbols", "word_chars"),
           rate("n_dup_lines", "n_lines"), rate("n_repeat_words", "n_words"))
    return {name: F.round(x * UNIT).cast("long") for name, x in zip(FEATURES, raw)}


def _cholesky(model: DataFrame, n: int) -> DataFrame:
    """Factor the covariance columns ``c00, c10, c11, ...`` into ``l00, l10, l11, ...``."""
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            model = model.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return model


def _with_group(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Join each row to its group's row; a null key is a value like any other."""
    groups = groups.withColumnsRenamed({k: f"_{k}" for k in keys})
    return rows.join(groups, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]).drop(*[f"_{k}" for k in keys])


def _distances(rows: DataFrame, model: DataFrame, keys: list[str], names: tuple[str, ...]) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance to the centre of the row's group."""
    rows = _with_group(rows, _cholesky(model, len(names)), keys)
    for i, name in enumerate(names):
        off = F.col(name) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * F.col(f"_z{k}") for k in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"_z{i}", off / F.col(f"l{i}{i}"))
    return rows.withColumn("distance", sum((F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(len(names))), F.lit(0.0)))


def _closest(rows: DataFrame, keys: list[str], names: tuple[str, ...], share: float) -> DataFrame:
    """Centre and covariance of the ``share`` of each group with the smallest distances.

    Distances are binned; each bin carries counts and sums, so a group of any size
    shrinks to a few hundred rows before it is put in order.
    """
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    col = lambda i: F.col(names[i])
    bins = rows.withColumn("_bin", F.floor(F.log2(F.col("distance") + 1) * BINS)).groupBy(*keys, "_bin").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(col(i)).alias(f"s{i}") for i in range(len(names))],
        *[F.sum(col(i) * col(j)).alias(f"p{i}{j}") for i, j in pairs])
    group = Window.partitionBy(*keys)
    inner = (bins.withColumn("_before", F.sum("_n").over(group.orderBy("_bin")) - F.col("_n"))
             .withColumn("_all", F.sum("_n").over(group)).where(F.col("_before") < F.col("_all") * share))
    sums = inner.groupBy(*keys).agg(F.sum("_n").alias("n"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(names))],
                                    *[F.sum(f"p{i}{j}").alias(f"p{i}{j}") for i, j in pairs])
    floor = (FLOOR * UNIT) ** 2
    return sums.select(*keys, *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(len(names))],
                       *[(F.col(f"p{i}{j}") / F.col("n") - F.col(f"s{i}") / F.col("n") * F.col(f"s{j}") / F.col("n")
                          + F.lit(floor if i == j else 0.0)).alias(f"c{i}{j}") for i, j in pairs])


def fit(rows: DataFrame, keys: list[str], names: tuple[str, ...] = FEATURES, share: float = 0.75) -> DataFrame:
    """Minimum-covariance-determinant centre and covariance of each group.

    Starts from medians and median deviations and repeats: take the closest ``share``
    of each group, estimate anew. Each step can only shrink a group's determinant; a
    group keeps its estimate once a step no longer does, and the last such group ends
    the fit. A floor on every variance keeps groups of one or of equal rows regular.
    """
    medians = rows.groupBy(*keys).agg(*[F.median(n).alias(f"m{i}") for i, n in enumerate(names)])
    spread = _with_group(rows, medians, keys).select(*keys, *[f"m{i}" for i in range(len(names))], *[
        F.abs(F.col(n) - F.col(f"m{i}")).alias(f"_a{i}") for i, n in enumerate(names)])
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    model = spread.groupBy(*keys).agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in range(len(names))],
        *[(F.pow(1.4826 * F.median(f"_a{i}"), F.lit(2)) + (FLOOR * UNIT) ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}")
          for i, j in pairs]).checkpoint()
    size = lambda m: _cholesky(m, len(names)).withColumn("_size", sum((F.log(f"l{i}{i}") for i in range(len(names))), F.lit(0.0)))
    model = size(_closest(_distances(rows, model, keys, names), keys, names, share)).checkpoint()
    columns = [*[f"m{i}" for i in range(len(names))], *[f"c{i}{j}" for i, j in pairs], "_size"]
    while True:
        new = size(_closest(_distances(rows, model, keys, names), keys, names, share))
        both = _with_group(model, new.withColumnsRenamed({c: f"new_{c}" for c in columns}), keys)
        better = F.col("new__size") < F.col("_size") - 0.01
        step = both.select(*keys, better.alias("_better"), *[
            F.when(better, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in columns]).checkpoint()
        model = step.drop("_better")
        if step.where("_better").isEmpty():
            return model.drop("_size")


def chi_square_tail(x: float, freedom: int) -> float:
    """Probability of a value above ``x``; an even number of degrees of freedom."""
    return math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def chi_square_quantile(tail: float, freedom: int) -> float:
    """The value that is exceeded with probability ``tail``."""
    low, high = 0.0, 2000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, freedom) > tail else (low, middle)
    return low


def quality_rules(documents: DataFrame, share: float = 0.75, tail: float = 1e-3,
                  shortest: int = 50, most_repeated: int = 50) -> DataFrame:
    """Statistics and verdict for every document.

    Takes ``doc_id, text, lang, source``; other columns are ignored. Texts of fewer
    than ``shortest`` words, or with over ``most_repeated`` percent repeated words,
    fail the base rules. The rest form groups by language and source (null is a value
    like any other), and a text is kept if its distance from the group's robust centre
    is one that normal texts exceed with probability over ``tail``. Returns ``doc_id``,
    the counts, ``base_failed``, ``kept`` and ``distance`` (null where base rules
    failed), one row per input row. Null and blank texts have zero words and fail.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    failed = (F.col("n_words") < shortest) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = text_statistics(documents).withColumns(features()).withColumn("base_failed", failed).checkpoint()
    keys, names = ["lang", "source"], FEATURES
    passed = rows.where("NOT base_failed")
    model = fit(passed, keys, names, share)
    # The closest part of a normal group spreads less than the whole; this factor makes up for it.
    inner = chi_square_quantile(1 - share, len(names))
    factor = share / (1 - chi_square_tail(inner, len(names) + 2))
    judged = _distances(passed, model, keys, names).withColumn("distance", F.col("distance") / factor)
    out = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    limit = chi_square_quantile(tail, len(names))
    return judged.select(*out, (F.col("distance") <= limit).alias("kept"), "distance").unionAll(
        rows.where("base_failed").select(*out, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")))
