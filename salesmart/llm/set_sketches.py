"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Each register of its sketch keeps the smallest of
the exponentially distributed numbers that the shingles draw for it, as a truncated logarithm
to a base near 1. The registers of a union are the larger ones of both sketches, and two sets
agree in a register with at least the probability of their Jaccard similarity.

Runs of registers, the bands, are join keys. Of documents that agree in a band, those stay
together whose registers don't make the wanted similarity very unlikely, given both set sizes.
Their whole sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.links import components, link_groups, neighbours, edges, stored, unite
from salesmart.llm.near_duplicates import set_hashes, similar_sets
from salesmart.llm.words import mix, slices

BASE = 1.02  # of the registers' logarithms
BANDS = 36  # sets of similarity 0.8 share no band once in 1.6 million pairs
ROWS = 5  # registers of a band
REGISTERS = BANDS * ROWS
HIGHEST = 4000  # register value of a minimum below about 1e-33; the lowest, 0, stands for 20 and more
DOUBT = 15.0  # log-likelihood ratio that rules a similarity out: a true pair is lost once in 20 million


def smallest_draws(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each set and register, the smallest exponentially distributed number that an element draws.

    An element's draws are a sequence of growing numbers, each for a random register. Elements
    stop once their next number exceeds all minima of the set, so the work for a large set hardly
    exceeds one draw an element.
    """
    sizes = np.diff(rows)
    out = np.full(len(sizes) * REGISTERS, np.inf)
    reach = (np.log(REGISTERS) + 2) / np.maximum(sizes, 1)  # numbers above it wait
    owner, state, at = np.repeat(np.arange(len(sizes)), sizes), values.copy(), np.zeros(len(values))
    register = np.zeros(len(values), np.int64)

    def draw(which: np.ndarray) -> None:
        state[which] = drawn = mix(state[which] + np.uint64(0x9E3779B97F4A7C15))
        at[which] -= np.log(((drawn >> np.uint64(12)) + np.uint64(1)) * 2.0 ** -52) / REGISTERS
        register[which] = mix(drawn) % np.uint64(REGISTERS)

    waiting = np.arange(len(values))
    draw(waiting)
    while len(waiting):
        active = waiting[at[waiting] <= reach[owner[waiting]]]
        while len(active):
            np.minimum.at(out, owner[active] * REGISTERS + register[active], at[active])
            draw(active)
            active = active[at[active] <= reach[owner[active]]]
        open_sets = np.isinf(out.reshape(-1, REGISTERS)).any(1)
        reach[open_sets] *= 1.5
        waiting = waiting[open_sets[owner[waiting]]]
    return out.reshape(-1, REGISTERS)


def registers(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A row of registers for each set; those of an empty set are 0."""
    levels = np.floor(1 - np.log(smallest_draws(values, rows) / 20) / np.log(BASE))
    return np.clip(levels, 0, HIGHEST).astype(np.uint16)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One key for each band of each sketch."""
    bands = sketches.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * np.uint64(HIGHEST + 1) + bands[:, :, k])
    return keys


def may_be_similar(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches ``a[i]`` and ``b[i]`` of sets of ``n[i]`` and ``m[i]`` elements leave a similarity of ``percent`` possible.

    Compares the likelihood of the registers' order at that similarity with the largest one at a lower similarity.
    """
    more, less = (a > b).sum(1), (a < b).sum(1)
    u = n / (n + m)

    def likelihood(similarity: np.ndarray) -> np.ndarray:
        above, below = (-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)
                        for x in (u - (1 - u) * similarity, 1 - u - u * similarity))
        return sum(count * np.log(np.maximum(p, 1e-9)) for count, p in (
            (more, above), (less, below), (REGISTERS - more - less, 1 - above - below)))

    wanted = np.minimum(percent / 100, np.minimum(u / (1 - u), (1 - u) / u))
    low, high = np.zeros(len(u)), wanted.copy()
    for _ in range(12):  # the likelihood has one peak
        third = (high - low) / 3
        rising = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(rising, low + third, low), np.where(rising, high, high - third)
    return likelihood((low + high) / 2) - likelihood(wanted) <= DOUBT


def close_sketches(table: pa.Table, percent: int) -> pa.RecordBatch:
    """Trees over the sets of a part whose sketches leave the wanted similarity possible."""
    part, ids, n = (table.column(c).to_numpy() for c in ("part", "id", "n"))
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)
    parent = np.arange(len(part))
    for a, b in neighbours(part, n, percent):
        apart = parent[a] != parent[b]
        a, b = a[apart], b[apart]
        near = may_be_similar(sketches[a], sketches[b], n[a], n[b], percent)
        if near.any():
            unite(parent, a[near], b[near])
    return edges(ids, parent)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def sketch_documents(texts: DataFrame, size: int) -> DataFrame:
    """``id, n, f1, f2, sketch, keys``: set size, fingerprints of the whole set, registers and keys of their bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, rows = set_hashes(batch, size)
            prints = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (values, mix(values))]
            sketches = registers(values, rows)
            keys = band_keys(sketches)
            yield pa.record_batch([
                batch.column("id"), pa.array(np.diff(rows)), *[pa.array((p[rows[1:]] - p[rows[:-1]]).view(np.int64)) for p in prints],
                pa.array([s.tobytes() for s in sketches], pa.binary()),
                _lists(keys.ravel(), np.arange(len(keys) + 1) * BANDS)], ["id", "n", "f1", "f2", "sketch", "keys"])

    return texts.mapInArrow(run, "id long, n long, f1 long, f2 long, sketch binary, keys array<long>")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more, directly or through others.

    Takes ``doc_id, text``; other columns are ignored. Letters A to Z count as lower case. A
    text with fewer than ``size`` words is one shingle. Returns ``doc_id, n_shingles,
    component_id, kept`` for every row: a component is named by its smallest ``doc_id``, which
    alone is kept. Texts that are null or blank have no shingles and stand alone. Rows with one
    ``doc_id`` are one member of a group; rows without an id have no component and are kept.

    Links are found by chance of the hash functions: at a similarity of 0.8 two documents are
    missed about once in a million pairs, at higher ones hardly ever. Lower values of
    ``percent`` than 80 are refused, as pairs would be missed more often.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    rows = stored(sketch_documents(texts, size), "registers")
    known = rows.where("n > 0 AND id IS NOT NULL")
    same = stored(known.groupBy("f1", "f2", "n").agg(F.min("id").alias("id")), "distinct-sets")  # equal sets count once
    firsts = known.join(same, ["id", "f1", "f2", "n"], "left_semi").dropDuplicates(["id"])
    bands = firsts.select(F.explode("keys").alias("key"), "id")
    shared = bands.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    groups = bands.join(shared, "key").select("first", "id", F.lit(REGISTERS).alias("weight")).distinct()  # copies share many bands, but few first ones
    near = link_groups(groups, lambda parts: parts.join(known.select("id", "n", "sketch").dropDuplicates(["id"]), "id"),
                       lambda t: close_sketches(t, percent), order="n")
    clusters = components(near)
    members = clusters.unionAll(clusters.select("component", "component")).distinct().withColumnRenamed("component", "first")

    def sets(parts: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                yield pa.record_batch([batch.column("part"), batch.column("id"), _lists(*set_hashes(batch, size))], ["part", "id", "shingles"])

        return parts.join(texts, "id").select("part", "id", "text").mapInArrow(run, "part long, id long, shingles array<long>")

    weighed = members.join(same.select("id", F.col("n").alias("weight")), "id")
    linked = components(link_groups(weighed, sets, lambda t: similar_sets(t, percent)))
    named = same.join(linked, "id", "left").select("f1", "f2", "n", F.coalesce("component", "id").alias("component"))
    found = rows.select("id", "n", "f1", "f2").join(named, ["f1", "f2", "n"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
