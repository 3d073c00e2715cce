"""Find benchmark passages in documents, also with some words replaced.

Spaced seeds are fixed masks over a run of words: the words at marked places are hashed,
the others may differ. Benchmark seeds go to every task as a filter of fixed size, so a
pass over the documents keeps only stretches that may match; these are joined with the
seeds by hash, lined up with the benchmark item and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.links import BITS, bit_filter, stored
from salesmart.llm.words import factors, mix, slices, word_hashes

# Together they meet every stretch of ten words or more of which four fifths agree, wherever the others stand.
MASKS = ("110101011", "1101111", "111111", "11110011", "110011011")
STRETCH = 64  # words of a document that are looked at together
AROUND = 128  # words kept on either side


def seeds(words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the places where it fits inside a row, and the hash of the marked words."""
    ends = np.repeat(rows[1:], np.diff(rows))
    for number, mask in enumerate(MASKS):
        at = np.flatnonzero(np.arange(len(words)) + len(mask) <= ends)
        total = np.full(len(at), number, np.uint64)
        for k, factor in enumerate(factors(len(mask))):
            if mask[k] == "1":
                total += words[at + k] * factor
        yield at, mix(total)


def filter_bits(hashes: np.ndarray) -> list[np.ndarray]:
    """Three places in the filter for each hash."""
    return [(hashes >> np.uint64(shift)).astype(np.int64) & ((1 << BITS) - 1) for shift in (0, 20, 40)]


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """``item_id, words, places, hashes, bits``: hashed words and seeds of every benchmark item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, rows = word_hashes(batch.column("text"), fold_case=True)
            for i in range(batch.num_rows):
                own = words[rows[i]:rows[i + 1]]
                found = list(seeds(own, np.array([0, len(own)])))
                hashes = np.concatenate([h for _, h in found])
                yield pa.record_batch([batch.column("item_id").slice(i, 1), *[pa.array([x], pa.list_(pa.int64())) for x in (
                    own.view(np.int64), np.concatenate([a for a, _ in found]), hashes.view(np.int64),
                    np.concatenate(filter_bits(hashes)))]], ["item_id", "words", "places", "hashes", "bits"])

    return benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "item_id long, words array<long>, places array<long>, hashes array<long>, bits array<long>")


def likely_stretches(documents: DataFrame, bits: np.ndarray) -> DataFrame:
    """``doc_id, start, words, places, hashes``: stretches with seeds that pass the filter."""
    sent = documents.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in slices(batches):
            words, rows = word_hashes(batch.column("text"), fold_case=True)
            places, hashes = [], []
            for at, hashed in seeds(words, rows):
                for shift in range(3):
                    bit = filter_bits(hashed)[shift]
                    passed = table[bit >> 5] >> (bit & 31).astype(np.uint32) & 1 == 1
                    at, hashed = at[passed], hashed[passed]
                places.append(at)
                hashes.append(hashed)
            at, hashed = np.concatenate(places), np.concatenate(hashes)
            row = np.searchsorted(rows, at, "right") - 1
            stretch = (at - rows[row]) // STRETCH
            order = np.lexsort((at, stretch, row))
            cuts = np.flatnonzero((np.diff(row[order]) != 0) | (np.diff(stretch[order]) != 0)) + 1
            out = {c: [] for c in ("row", "start", "words", "places", "hashes")}
            for part in np.split(order, cuts) if len(order) else ():
                i = row[part[0]]
                low = max(rows[i], rows[i] + stretch[part[0]] * STRETCH - AROUND)
                out["row"].append(i)
                out["start"].append(low - rows[i])
                out["words"].append(words[low:min(rows[i + 1], rows[i] + (stretch[part[0]] + 1) * STRETCH + AROUND)].view(np.int64))
                out["places"].append(at[part] - low)
                out["hashes"].append(hashed[part].view(np.int64))
            yield pa.record_batch([batch.column("doc_id").take(pa.array(out["row"], pa.int64())), pa.array(out["start"], pa.int64()), *[
                pa.array(out[c], pa.list_(pa.int64())) for c in ("words", "places", "hashes")]], ["doc_id", "start", "words", "places", "hashes"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, words array<long>, places array<long>, hashes array<long>")


def best_run(equal: np.ndarray, percent: int) -> tuple[int, int, int]:
    """Start, end and matches of the stretch with most matches beyond ``percent`` of its length."""
    total = np.concatenate([[0], np.cumsum(np.where(equal, 100 - percent, -percent))])
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    start = int(np.argmax(total[:end + 1] == lowest[end]))
    return start, end, int(equal[start:end].sum())


def overlapping_items(documents: DataFrame, benchmark: DataFrame, percent: int = 80, least: int = 13) -> DataFrame:
    """Passages that documents share with benchmark items.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored. A passage is a
    stretch without gaps in which at least ``percent`` percent of the words agree, letters A
    to Z in either case, and which has ``least`` matching words, or that percentage of a
    shorter item. Items of six to nine words are sure to be found only if all their words
    agree, and items of fewer than six words never are. Returns one row for each document and
    item: ``doc_id, item_id, start, end`` (words of the document, end exclusive) and
    ``matched``; of equally long passages the first. Passages over a few hundred words may be
    reported in part. Null and blank texts on either side match nothing.
    """
    items = stored(benchmark_words(benchmark), "benchmark")
    found = stored(likely_stretches(documents, bit_filter(items.select(F.explode("bits").alias("bit")))), "stretches").withColumn("key", F.xxhash64("doc_id", "start", "words"))
    pairs = lambda df, *keep: df.select(*keep, F.explode(F.arrays_zip("places", "hashes")).alias("s"))
    ours = pairs(found, "key").select("key", F.col("s.places").alias("place"), F.col("s.hashes").alias("hash"))
    theirs = pairs(items, "item_id").select("item_id", F.col("s.places").alias("item_place"), F.col("s.hashes").alias("hash"))
    lined_up = ours.join(theirs, "hash").select("key", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    rows = (lined_up.join(found.select("key", "doc_id", "start", "words"), "key")
            .join(items.select("item_id", F.col("words").alias("item_words")), "item_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, item, first, shift, words, wanted in zip(*(batch.column(c) for c in (
                    "doc_id", "item_id", "start", "shift", "words", "item_words"))):
                words, wanted, shift = words.values.to_numpy(), wanted.values.to_numpy(), shift.as_py()
                low, high = max(0, shift), min(len(words), shift + len(wanted))
                equal = words[low:high] == wanted[low - shift:high - shift]
                start, end, matched = best_run(equal, percent)
                if 100 * equal.sum() >= percent * len(wanted):  # the item as a whole
                    start, end, matched = 0, len(equal), int(equal.sum())
                if 100 * matched >= min(100 * least, percent * len(wanted)):
                    at = first.as_py() + low
                    out.append((doc.as_py(), item.as_py(), at + start, at + end, matched))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "start", "end", "matched"])

    checked = rows.select("doc_id", "item_id", "start", "shift", "words", "item_words").mapInArrow(
        run, "doc_id long, item_id long, start long, end long, matched long")
    best = F.max(F.struct("matched", (-F.col("start")).alias("before"), "end")).alias("b")
    return checked.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("b.before")).alias("start"), "b.end", "b.matched")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Documents that hold no passage of the benchmark, with all their columns; rows without ``doc_id`` stay."""
    held = overlapping_items(documents, benchmark, **options).select("doc_id")
    return documents.join(held, "doc_id", "left_anti").select(*documents.columns)
