"""Score documents by how much better a target model predicts them than a background model.

Both are word-pair models over all words of the corpus. The logarithm of a word's
probability after another is a sum of three weights: of the word, of the word before and of
their pair, which is 0 for a pair never seen. So a model is a table of weights that grows
with the corpus, and a text's score a sum over its keys. Common keys are few by definition
and go to every task; only the others are joined, so no key gathers many rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.links import stored
from salesmart.llm.words import factors, mix, slices, word_hashes

PRIOR = 8.0  # words that the share of a word in the corpus weighs against its pairs
COMMON = 1e-6  # share of all words from which a key counts as common
WORD, BEFORE, PAIR = range(3)


class Models(NamedTuple):
    """``key, gain, n`` for each word, word before and pair, and the gain of a word never seen."""

    weights: DataFrame
    unseen: float
    words: int


def keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, its three keys in as many rows, and the index of each row's first word."""
    words, rows = word_hashes(column, fold_case=True)
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])[:len(words)]
    before[rows[:-1][np.diff(rows) > 0]] = 0  # start of a text
    one, two, three = factors(3)
    return words, np.stack([mix(words * one), mix(before * two + np.uint64(1)), mix(words * three + mix(before + two))]), rows


def key_counts(documents: DataFrame) -> DataFrame:
    """``kind, key, word, n, n_target``: how often each key occurs in all texts, and in those marked ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches):
            words, found, rows = keys(batch.column("text"))
            held.append((words, found, np.repeat(batch.column("wanted").to_numpy(zero_copy_only=False), np.diff(rows))))
            size += len(words)
            if size > 1_000_000:
                yield from counted(held)
                held, size = [], 0
        if held:
            yield from counted(held)

    def counted(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        words, found, wanted = (np.concatenate(x, axis=-1) for x in zip(*held))
        for kind in (WORD, BEFORE, PAIR):
            key, first, place, n = np.unique(found[kind], return_index=True, return_inverse=True, return_counts=True)
            word = np.zeros(len(key), np.uint64) if kind == BEFORE else words[first]
            yield pa.record_batch([pa.array(np.full(len(key), kind, np.int32)), pa.array(key.view(np.int64)), pa.array(word.view(np.int64)),
                                   pa.array(n), pa.array(np.bincount(place[wanted], minlength=len(key)))], ["kind", "key", "word", "n", "n_target"])

    return documents.select("text", "wanted").mapInArrow(run, "kind int, key long, word long, n long, n_target long").groupBy(
        "kind", "key", "word").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))


def train(documents: DataFrame, target: DataFrame) -> Models:
    """Count words and pairs of all documents, and of those whose ``doc_id`` is in ``target``."""
    ids = target.select(F.col("doc_id").cast("long").alias("_id")).distinct()
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        ids, F.col("doc_id") == F.col("_id"), "left").select("text", F.col("_id").isNotNull().alias("wanted"))
    counts = stored(key_counts(texts), "word-counts")
    words = counts.where(F.col("kind") == WORD)
    size, *totals = words.agg(F.count("key"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_target"), F.lit(0))).first()
    share = lambda n, total: (n + 1) / F.lit(float(total + size + 1))  # add-one estimate of single words
    unseen = float(np.log((totals[0] + size + 1) / (totals[1] + size + 1)))
    row = lambda gain: (F.col("key"), gain.alias("gain"), F.col("n"))
    n, n_target = F.col("n"), F.col("n_target")
    beyond = lambda c, w, total: F.log1p(c / (PRIOR * share(w, total)))
    single = words.select(*row(F.log(n_target + 1.0) - F.log(n + 1.0)))
    before = counts.where(F.col("kind") == BEFORE).select(*row(F.log(n + PRIOR) - F.log(n_target + PRIOR)))
    pairs = counts.where(F.col("kind") == PAIR).join(words.select("word", F.col("n").alias("_n"), F.col("n_target").alias("_t")), "word").select(
        *row(beyond(n_target, F.col("_t"), totals[1]) - beyond(n, F.col("_n"), totals[0])))
    return Models(stored(single.unionAll(before).unionAll(pairs), "word-weights"), unseen, totals[0])


def cross_entropy_difference(documents: DataFrame, models: Models) -> DataFrame:
    """``doc_id, n_words, score`` for every row; texts like the target score above 0.

    The score is the mean, over the words of a text, of the background model's loss less the
    target model's, in nats. Null and blank texts score 0. Rows are independent.
    """
    limit = models.words * COMMON
    common = models.weights.where(F.col("n") >= limit).select("key", "gain").toArrow()  # at most 3 / COMMON rows
    key = common.column("key").to_numpy().view(np.uint64)
    order = np.argsort(key)
    sent = documents.sparkSession.sparkContext.broadcast((key[order], common.column("gain").to_numpy()[order]))
    unseen = models.unseen

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gains = sent.value
        for batch in slices(batches):
            _, found, rows = keys(batch.column("text"))
            n, ids = np.diff(rows), batch.column("row").to_numpy()
            owner, found = np.tile(np.repeat(np.arange(len(n)), n), 3), found.ravel()
            at = np.minimum(np.searchsorted(known, found), max(0, len(known) - 1))
            held = known[at] == found if len(known) else np.zeros(len(found), bool)
            total = n * unseen + np.bincount(owner[held], gains[at[held]], minlength=len(n))
            # One row for the text itself, under a key of its own, and one for each key to look up.
            none = len(found) - int(held.sum())
            yield pa.record_batch([
                pa.array(np.concatenate([ids, ids[owner[~held]]])), pa.array(np.concatenate([mix(ids.view(np.uint64)), found[~held]]).view(np.int64)),
                pa.concat_arrays([batch.column("doc_id"), pa.nulls(none, pa.int64())]), pa.concat_arrays([pa.array(n), pa.nulls(none, pa.int64())]),
                pa.concat_arrays([pa.array(total), pa.nulls(none, pa.float64())])], ["row", "key", "doc_id", "n_words", "total"])

    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = texts.mapInArrow(run, "row long, key long, doc_id long, n_words long, total double")
    rare = models.weights.where(F.col("n") < limit).select("key", "gain")
    return parts.join(rare, "key", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.sum(F.coalesce("total", "gain", F.lit(0.0))).alias("sum")).select(
        "doc_id", "n_words", (F.col("sum") / F.greatest("n_words", F.lit(1))).alias("score"))
