"""Mix sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / size of the source``
times. Documents stand in order of size; the running sum of these expectations
plus one offset per source crosses whole numbers, and a document is taken once
for each number crossed at its place. Neighbours in this order are about as long
as each other, so the words taken come near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.ranking import global_positions
from salesmart.session import ensure_checkpoint_dir

SPACES = "[\\x20\\x09-\\x0D]+"
OFFSETS = 32  # offsets tried for each source


def count_words(text: Column) -> Column:
    """Number of runs of characters other than blanks; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeat: float) -> DataFrame:
    """Add ``target`` to rows of ``source, source_size``.

    Sources in code point order, null last, take the weights in turn and share the
    total size. No target exceeds ``max_repeat`` times the source's size; what is
    above goes to the other sources by weight, until none is above.
    """
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = global_positions(sources, [F.asc_nulls_last("source")], "_place").withColumn(
        "_weight", F.get(turn, ((F.col("_place") - 1) % len(weights)).cast("int"))).drop("_place").checkpoint()
    most = F.col("source_size") * float(max_repeat)
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    share, capped = 0.0, -1
    while True:
        above = F.col("_weight") * share > most
        n, used, open_weight = weighed.agg(F.count_if(above), F.sum(F.when(above, most)),
                                           F.sum(F.when(~above, F.col("_weight")))).first()
        if n <= capped or not open_weight:
            break
        capped, share = n, (total - (used or 0.0)) / open_weight
    return weighed.withColumn("target", F.least(most, F.col("_weight") * share)).drop("_weight")


def plan_mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeat: int = 3,
             seed: int = 7) -> DataFrame:
    """How often each document goes into the mix.

    Takes ``doc_id, text, source``; other columns are ignored. Returns one row per
    input row: ``doc_id, size`` (words), ``source_size, target`` (of its source),
    ``taken`` (words the mix takes, repeats counted), ``copies, source``. Null or
    blank texts have size 0. Equal sizes are ordered by ``doc_id``; null is a source
    like any other. The same rows and seed give the same mix. An empty table gives
    no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sized = documents.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    placed = global_positions(sized, [F.asc_nulls_last("source"), F.col("size"), F.col("doc_id")], "_pos").checkpoint()
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_pos").alias("_first"))
    targets = source_targets(sources, weights, max_repeat).withColumn(
        "_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    rows = placed.alias("d").join(targets.withColumn("_start", start).alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))

    def copies(offset: Column) -> Column:
        before = F.col("_pos") - F.col("_first")
        return F.least(F.lit(max_repeat), F.floor(F.col("_rate") * (before + 1) + offset)
                       - F.floor(F.col("_rate") * before + offset)).cast("long")

    # The offset is the one, of a few evenly spaced from a random start, that meets the target best.
    tried = [F.pmod(F.col("_start") + i / OFFSETS, F.lit(1.0)) for i in range(OFFSETS)]
    misses = rows.groupBy("t.source").agg(*[
        F.abs(F.sum(copies(o) * F.col("size")) - F.first("target")).alias(f"_m{i}") for i, o in enumerate(tried)])
    best = misses.select("source", (F.array_position(F.array(*[f"_m{i}" for i in range(OFFSETS)]),
                                    F.least(*[f"_m{i}" for i in range(OFFSETS)])) - 1).alias("_best"))
    chosen = F.pmod(F.col("_start") + F.col("_best") / OFFSETS, F.lit(1.0))
    return (rows.join(best.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")))
            .withColumn("copies", copies(chosen))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "copies", F.col("d.source").alias("source")))


def mix_documents(documents: DataFrame, **options: object) -> DataFrame:
    """The mix itself: every column of a document, once for each time it is taken.

    Rows that share a ``doc_id`` are taken alike, as often as the one taken most.
    """
    plan = plan_mix(documents, **options).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    plan = plan.select(F.col("doc_id").alias("_mixed_id"), F.sequence(F.lit(1), F.col("copies")).alias("_mixed_copies"))
    joined = documents.join(plan, documents["doc_id"].eqNullSafe(plan["_mixed_id"]))
    return joined.withColumn("_mixed_copy", F.explode("_mixed_copies")).select(*[documents[c] for c in documents.columns])
