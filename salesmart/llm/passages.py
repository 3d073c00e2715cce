"""Find passages that repeat across documents, by compact windows of min-hashes.

For one hash function, the smallest shingle of a stretch of text stands for it. The nodes
of a Cartesian tree over the shingles' hashes are the shingles that are smallest in some
stretch, and each node's subtree is the widest one: a compact window. Windows of different
documents with the same smallest shingle may hold the same passage. As many texts share a
phrase, a window's key also holds the shingle half a passage before or after it; in any
passage that two documents share, one of the two is part of it. Stretches with a common key
are lined up on it and compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.links import repeated_keys, spread, stored
from salesmart.llm.words import mix, shingle_hashes, slices, word_hashes

SIZE = 5  # words in a shingle
SLACK = 8  # words by which inserted or lost words may shift a passage


def smallest(values: np.ndarray, rows: np.ndarray, length: int) -> np.ndarray:
    """Places that hold the smallest value of some run of ``length`` values inside a row."""
    if len(values) < length:
        return np.empty(0, np.int64)
    low, width = np.arange(len(values)), 1
    while width < length:  # the smallest of a run is that of two shorter ones
        step = min(width, length - width)
        left, right = low[:-step], low[step:]
        low, width = np.where(values[right] < values[left], right, left), width + step
    ends = np.repeat(rows[1:], np.diff(rows))
    return np.unique(low[np.arange(len(low)) + length <= ends[:len(low)]])


def compact_windows(values: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of each row's Cartesian tree that span ``length`` values or more, with start and end of their span."""
    nodes = smallest(values, rows, length)
    row = np.searchsorted(rows, nodes, "right") - 1
    start, end, open_nodes = rows[row].copy(), rows[row + 1].copy(), []
    at, size, owner = nodes.tolist(), values[nodes].tolist(), row.tolist()
    for i in range(len(at)):  # nodes wait on the stack until a smaller one ends their span
        if open_nodes and owner[open_nodes[-1]] != owner[i]:
            open_nodes.clear()
        while open_nodes and size[open_nodes[-1]] > size[i]:
            end[open_nodes.pop()] = at[i]
        if open_nodes:
            start[i] = at[open_nodes[-1]] + 1
        open_nodes.append(i)
    return nodes, start, end


def windows(documents: DataFrame, length: int, hashes: int) -> DataFrame:
    """``key, id, at, low, high, turn``, twice for each compact window of each document; places count shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, rows = shingle_hashes(*word_hashes(batch.column("text"), fold_case=True), SIZE)
            for k in range(hashes):
                turned = mix(values + np.uint64(k + 1))
                at, low, high = compact_windows(turned, rows, length)
                for step in (-(length // 2), length // 2):
                    inside = (low <= at + step) & (at + step < high)
                    place, start, end = at[inside], low[inside], high[inside]
                    row, key = np.searchsorted(rows, place, "right") - 1, mix(turned[place] + mix(values[place + step] + np.uint64(step > 0)))
                    yield pa.record_batch([pa.array(key.view(np.int64)), batch.column("id").take(pa.array(row)),
                                           *[pa.array(x - rows[row]) for x in (place, start, end)], pa.array(spread(key))],
                                          ["key", "id", "at", "low", "high", "turn"])

    return documents.mapInArrow(run, "key long, id long, at long, low long, high long, turn long")


def joined_runs(runs: list[tuple[int, int, int, int]], least: int) -> list[tuple[int, int]]:
    """Disjoint stretches of ``least`` places or more, the longest first, that begin and end with a run and don't lower the total."""
    out, open_parts = [], [runs]
    while open_parts:
        part = open_parts.pop()
        if not part or part[-1][1] - part[0][0] < least:
            continue
        start, end, low, high = np.array(part).T
        last = np.searchsorted(-np.maximum.accumulate(high[::-1])[::-1], -low, "right") - 1  # the last run that ends no lower than this starts
        i = int(np.argmax(end[last] - start))
        if end[last[i]] - start[i] >= least:
            out.append((int(start[i]), int(end[last[i]])))
            open_parts += [part[:i], part[last[i] + 1:]]
    return out


def dense_runs(held: np.ndarray, percent: int, least: int) -> list[tuple[int, int, int]]:
    """Start, end and matches of every stretch of ``least`` places or more in which ``percent`` percent match.

    Stretches are disjoint and begin and end with a match. They are as long as matches outweigh gaps: none gains by a
    longer or shorter end. Shorter ones are joined where together they are long enough and still match as well.
    """
    total = np.concatenate([[0], np.cumsum(np.where(held, 100 - percent, -percent))])
    edge = np.flatnonzero(np.diff(np.concatenate([[False], held, [False]]).astype(np.int8)))
    runs: list[tuple[int, int, int, int]] = []  # start, end and the totals there
    for start, end, low, high in zip(edge[::2].tolist(), edge[1::2].tolist(), total[edge[::2]].tolist(), total[edge[1::2]].tolist()):
        while True:
            k = next((k for k in range(len(runs) - 1, -1, -1) if runs[k][2] < low), -1)
            if k < 0 or runs[k][3] >= high:
                break
            start, low = runs[k][0], runs[k][2]  # the gap costs less than the earlier run is worth
            del runs[k:]
        runs.append((start, end, low, high))
    long = [-1, *(i for i, run in enumerate(runs) if run[1] - run[0] >= least), len(runs)]
    found = [runs[i][:2] for i in long[1:-1]]
    for i, j in zip(long, long[1:]):
        found += joined_runs(runs[i + 1:j], least)
    return [(start, end, int(held[start:end].sum())) for start, end in sorted(found)]


def aligned_runs(mine: np.ndarray, theirs: np.ndarray, shifts: np.ndarray, percent: int, least: int) -> list[tuple[int, int, int]]:
    """``dense_runs`` of shingles that both stretches have in the same place, once lined up by one of the shifts.

    ``mine[i]`` then meets ``theirs[i + shift]``, give or take ``SLACK``. Of overlapping runs the longest stays.
    """
    shifts = np.unique(shifts)
    padded = np.concatenate([theirs, np.zeros(1, theirs.dtype)])
    runs: list[tuple[int, int, int]] = []
    for group in np.split(shifts, np.flatnonzero(np.diff(shifts) > SLACK) + 1):
        held = np.zeros(len(mine), bool)
        for shift in range(int(group[0]) - SLACK, int(group[-1]) + SLACK + 1):
            at = np.arange(len(mine)) + shift
            inside = (at >= 0) & (at < len(theirs))
            held |= inside & (padded[np.where(inside, at, len(theirs))] == mine)
        runs += dense_runs(held, percent, least)
    kept: list[tuple[int, int, int]] = []
    for run in sorted(runs, key=lambda r: r[0] - r[1]):
        if all(run[1] <= other[0] or run[0] >= other[1] for other in kept):
            kept.append(run)
    return kept


def repeated_passages(documents: DataFrame, words: int = 50, percent: int = 80, hashes: int = 4) -> DataFrame:
    """Passages of ``words`` words or more that an earlier document has too.

    Takes ``doc_id, text``; other columns are ignored. Letters A to Z count as lower case.
    Each window is compared with the window of the smallest ``doc_id`` that has the same key,
    so a passage held by many documents costs one comparison for each. Two stretches repeat each
    other if ``percent`` percent or more of the later one's shingles are in the same place in the
    other. Two later copies can miss each other if an earlier document has the same keys but not
    the whole passage; this takes such keys for all ``hashes`` functions. Returns
    ``doc_id, start, end`` (words, end exclusive), ``first_doc_id`` and ``shared``, the number of
    shingles in common, one row for every passage. Null, blank and shorter
    texts have no passages; rows without an id take no part, and rows with one ``doc_id`` count
    as one document.
    """
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    length = words - SIZE + 1
    shared = stored(repeated_keys(windows(texts, length, hashes), "key", "turn").drop("turn"), "windows")
    # Stored, so that the join may split common keys.
    first = stored(shared.groupBy("key").agg(F.min(F.struct("id", "at", "low", "high")).alias("first"), F.max("id").alias("last"))
                   .where("last > first.id").drop("last"), "first-windows")
    met = shared.join(first, "key").where("id > first.id")
    # Lined up on the shared shingle, the passage lies where both windows are.
    before = F.least(F.col("at") - F.col("low"), F.expr("first.at - first.low"))
    after = F.least(F.col("high") - F.col("at"), F.expr("first.high - first.at"))
    spans = met.select("id", F.col("first.id").alias("other"), "key", (F.col("at") - before).alias("low"), (F.col("at") + after).alias("high"),
                       F.expr("first.at").alias("_at"), "at", "first", before.alias("_b"), after.alias("_a"))
    # A changed word may have ended a window inside the passage.
    wider = lambda end, side: F.greatest(end + side * length, F.lit(0))
    pairs = stored(spans.groupBy("id", "other").agg(
        F.collect_set(F.expr("first.at - at")).alias("shifts"), wider(F.min("low"), -1).alias("low"), wider(F.max("high"), 1).alias("high"),
        wider(F.min(F.col("_at") - F.col("_b")), -1).alias("other_low"), wider(F.max(F.col("_at") + F.col("_a")), 1).alias("other_high")), "pairs")
    ends = F.array(F.struct(F.col("id").alias("doc"), F.col("low").alias("a"), F.col("high").alias("b")),
                   F.struct(F.col("other").alias("doc"), F.col("other_low").alias("a"), F.col("other_high").alias("b")))
    sides = pairs.select("id", "other", F.explode(ends).alias("e")).select("id", "other", "e.*")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, rows = shingle_hashes(*word_hashes(batch.column("text"), fold_case=True), SIZE)
            low, high = (np.minimum(rows[:-1] + batch.column(c).to_numpy(), rows[1:]) for c in ("a", "b"))
            yield pa.record_batch([*[batch.column(c) for c in ("id", "other", "doc", "a")], pa.array(
                [values[x:y].view(np.int64) for x, y in zip(low, high)], pa.list_(pa.int64()))], ["id", "other", "doc", "a", "shingles"])

    stretches = sides.join(texts.withColumnRenamed("id", "doc"), "doc").select("id", "other", "doc", "a", "b", "text").mapInArrow(
        cut, "id long, other long, doc long, a long, shingles array<long>")
    ours, theirs = stretches.where("doc = id"), stretches.where("doc = other").select(
        "id", "other", F.col("a").alias("start"), F.col("shingles").alias("theirs"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, other, low, first_low, shifts, mine, their in zip(*(batch.column(c) for c in (
                    "id", "other", "a", "start", "shifts", "shingles", "theirs"))):
                lined_up = shifts.values.to_numpy() + low.as_py() - first_low.as_py()
                for start, end, matched in aligned_runs(mine.values.to_numpy(), their.values.to_numpy(), lined_up, percent, length):
                    out.append((doc.as_py(), low.as_py() + start, low.as_py() + end + SIZE - 1, other.as_py(), matched))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end", "first_doc_id", "shared"])

    compared = ours.join(theirs, ["id", "other"]).join(pairs.select("id", "other", "shifts"), ["id", "other"])
    return compared.select("id", "other", "a", "start", "shifts", "shingles", "theirs").mapInArrow(
        verify, "doc_id long, start long, end long, first_doc_id long, shared long").distinct()
