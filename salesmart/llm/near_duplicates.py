"""Near-duplicate documents by an exact Jaccard join over parity sketches.

A document is the set of its word shingles. Each shingle's hash is XORed into one word of
a sketch, so two sketches differ in no more words than the sets differ in shingles. For a
band of set sizes the most differences that similar sets can have is known, say ``d``;
sketches of the band have more than ``d`` words, so similar sets agree in at least one.
Documents that agree in a word are compared by a second, short sketch, in which a shingle
flips one bit: sets differ in at least as many shingles as these sketches in bits. Those
still close are compared by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.links import compare_parts, components, edges, neighbours, overlaps, repeated_keys, shared_groups, stored, unite
from salesmart.llm.words import mix, shingle_hashes, slices, word_hashes
from salesmart.session import ensure_checkpoint_dir

SHORT = 16  # 64-bit words of the short sketch
LONG = 1000  # larger sets have a wide sketch too, of a size that follows theirs


def most_different(total: np.ndarray, percent: int) -> np.ndarray:
    """Most elements that two sets of ``total`` size can differ in, at this Jaccard similarity or more."""
    return total * (100 - percent) // (100 + percent)


@lru_cache
def bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest set size of each band, and the most differences of a pair whose smaller set is in it."""
    low = [1]
    while low[-1] < 1 << 40:
        low.append(max(low[-1] + 1, low[-1] * 3 // 2))
    low = np.array(low, np.int64)
    high = low[1:] - 1
    return low, most_different(high + high * 100 // percent, percent)


def set_hashes(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row in order, and the index of each row's first one."""
    hashes, rows = shingle_hashes(*word_hashes(batch.column("text"), fold_case=True), size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(rows, rows[1:])]
    return np.concatenate(sets) if sets else hashes, np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def sketch_keys(values: np.ndarray, rows: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys that similar sets have in common, one for each word of a sketch, and the row of each."""
    low, differences = bands(percent)
    sizes, keys, owners = np.diff(rows), [], []
    own = np.searchsorted(low, sizes, "right") - 1
    below = np.searchsorted(low, -(-sizes * percent // 100), "right") - 1
    for band, chosen in ((own, sizes > 0), (below, (sizes > 0) & (below != own))):
        at = np.flatnonzero(chosen)
        if not len(at):
            continue
        most = differences[band[at]]
        spare = np.where(most > 0, 1 + most // 64, 0)  # words that may be blank in a set without loss
        count = most + 1 + spare
        first = np.cumsum(count) - count
        element = np.concatenate([np.arange(rows[i], rows[i + 1]) for i in at])
        index = np.repeat(np.arange(len(at)), sizes[at])
        word = first[index] + (values[element] % count[index].astype(np.uint64)).astype(np.int64)
        sketch = np.zeros(int(count.sum()), np.uint64)
        np.bitwise_xor.at(sketch, word, mix(values[element]))
        owner = np.repeat(np.arange(len(at)), count)
        blanks = np.bincount(owner, sketch == 0, len(at))
        kept = (sketch != 0) | (blanks > spare)[owner]
        place = (np.arange(len(sketch)) - first[owner]).astype(np.uint64)
        keys.append(mix(sketch + mix(place * np.uint64(4096) + band[at][owner].astype(np.uint64)))[kept])
        owners.append(at[owner][kept])
    return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.empty(0, np.uint64), np.empty(0, np.int64))


def short_sketches(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One row of ``SHORT`` words for each set."""
    out = np.zeros((len(rows) - 1) * SHORT, np.uint64)
    bit = values >> np.uint64(20)
    word = np.repeat(np.arange(len(rows) - 1), np.diff(rows)) * SHORT + (bit % np.uint64(SHORT)).astype(np.int64)
    np.bitwise_xor.at(out, word, np.uint64(1) << (bit >> np.uint64(4) & np.uint64(63)))
    return out.reshape(-1, SHORT)


def wide_sketch(values: np.ndarray) -> bytes | None:
    """A sketch with a bit or two for each shingle of a large set; its length is a power of two."""
    if len(values) <= LONG:
        return None
    bits = 1 << int(len(values)).bit_length()
    return np.packbits(np.bincount((values >> np.uint64(12) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def wide_distances(wide: list[bytes | None], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits in which the wide sketches of rows ``a[i]`` and ``b[i]`` differ.

    The longer of two is folded to the other's length; pairs whose lengths are further
    apart than one fold differ too much in size and get the largest distance.
    """
    size = np.array([len(w or b"") for w in wide])
    out = np.full(len(a), np.iinfo(np.int64).max)
    short, long = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
    for length in np.unique(short):
        at = np.flatnonzero((short == length) & (long <= 2 * length))
        rows, place = np.unique(np.concatenate([a[at], b[at]]), return_inverse=True)
        folded = [np.frombuffer(wide[i], np.uint64).reshape(-1, length // 8) for i in rows]
        table = np.array([np.bitwise_xor.reduce(f, axis=0) for f in folded])
        left, right = place[:len(at)], place[len(at):]
        for i in range(0, len(at), 1024):
            part = slice(i, i + 1024)
            out[at[part]] = np.bitwise_count(table[left[part]] ^ table[right[part]]).sum(1, dtype=np.int64)
    return out


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def sketches(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``id, n, f1, f2, short, wide, keys``: set size, fingerprints of the whole set, sketches, join keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, rows = set_hashes(batch, size)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
            other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
            keys, owners = sketch_keys(values, rows, percent)
            order = np.argsort(owners, kind="stable")
            counts = np.bincount(owners, minlength=batch.num_rows)
            yield pa.record_batch([
                batch.column("id"), pa.array(np.diff(rows)),
                pa.array((total[rows[1:]] - total[rows[:-1]]).view(np.int64)), pa.array((other[rows[1:]] - other[rows[:-1]]).view(np.int64)),
                pa.array([s.tobytes() for s in short_sketches(values, rows)], pa.binary()),
                pa.array([wide_sketch(values[a:b]) for a, b in zip(rows, rows[1:])], pa.binary()),
                _lists(keys[order], np.concatenate([[0], np.cumsum(counts)]))], ["id", "n", "f1", "f2", "short", "wide", "keys"])

    return documents.mapInArrow(run, "id long, n long, f1 long, f2 long, short binary, wide binary, keys array<long>")


def close_sketches(table: pa.Table, percent: int) -> pa.RecordBatch:
    """Trees over the sets of a part that their short sketches don't tell apart."""
    part, ids, n = (table.column(c).to_numpy() for c in ("part", "id", "n"))
    short = np.frombuffer(b"".join(table.column("short").to_pylist()), np.uint64).reshape(-1, SHORT)
    wide, parent = table.column("wide").to_pylist(), np.arange(len(part))
    for a, b in neighbours(part, n, percent):
        near = np.bitwise_count(short[a] ^ short[b]).sum(1, dtype=np.int64) <= most_different(n[a] + n[b], percent)
        a, b = a[near], b[near]
        sure = np.minimum(n[a], n[b]) <= LONG
        large = np.flatnonzero(~sure)  # pairs of large sets that the short sketch lets pass
        if len(large):
            x, y = a[large], b[large]
            sure[large] = wide_distances(wide, x, y) <= most_different(n[x] + n[y], percent)
        if sure.any():
            unite(parent, a[sure], b[sure])
    return edges(ids, parent)


def similar_sets(table: pa.Table, percent: int) -> pa.RecordBatch:
    """Trees over the sets of a part whose Jaccard similarity is ``percent`` or more."""
    part, ids = (table.column(c).to_numpy() for c in ("part", "id"))
    lists = table.column("shingles").combine_chunks()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    values, offsets = lists.values.to_numpy().view(np.uint64)[offsets[0]:offsets[-1]], offsets - offsets[0]
    sizes, parent = np.diff(offsets), np.arange(len(part))
    left, right = [], []
    for i, others, shared in overlaps(part, values, offsets):
        alike = others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]
        left.append(np.full(len(alike), i))
        right.append(alike)
    if left:
        unite(parent, np.concatenate(left), np.concatenate(right))
    return edges(ids, parent)


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more, directly or through others.

    Takes ``doc_id, text``; other columns are ignored. Letters A to Z count as lower case.
    A text with fewer than ``size`` words is one shingle. Returns ``doc_id, n_shingles,
    component_id`` for every row; a component is named by its smallest ``doc_id``. Texts
    that are null or blank have no shingles and stand alone. Rows with one ``doc_id`` are
    one member of a group; rows without an id are returned without a component. No link is
    lost, however large a group.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    rows = stored(sketches(texts, size, percent), "sketches")
    known = rows.where("n > 0 AND id IS NOT NULL")
    same = stored(known.groupBy("f1", "f2", "n").agg(F.min("id").alias("first")), "sets")  # equal sets count once
    firsts = known.join(same, ["f1", "f2", "n"]).where("id = first").dropDuplicates(["id"])
    keyed = firsts.select(F.explode("keys").alias("key"), "id")
    shared = stored(repeated_keys(keyed, "key"), "shared-keys")
    groups = shared_groups(shared, "key", "id").join(known.select("id", "n", "short", "wide"), "id").select("part", "id", "n", "short", "wide")
    near = compare_parts(groups, lambda t: close_sketches(t, percent), "a long, b long", order="n")
    clusters = components(near)
    members = stored(clusters.select("id", "component").unionAll(clusters.select("component", "component")).distinct(), "clusters")
    parts = stored(shared_groups(members, "component", "id").select("part", "id"), "parts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column("part"), batch.column("id"), _lists(*set_hashes(batch, size))], ["part", "id", "shingles"])

    sets = texts.join(parts, "id").select("part", "id", "text").mapInArrow(run, "part long, id long, shingles array<long>")
    linked = components(compare_parts(sets, lambda t: similar_sets(t, percent), "a long, b long"))
    named = same.join(linked.withColumnRenamed("id", "first"), "first", "left").select(
        "n", "f1", "f2", F.coalesce("component", "first").alias("component"))
    found = rows.select("id", "n", "f1", "f2").join(named, ["f1", "f2", "n"], "left")
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def keep_one(documents: DataFrame, **options: int) -> DataFrame:
    """Documents without their near duplicates: of each group the one with the smallest ``doc_id`` stays."""
    groups = near_duplicates(documents, **options)
    dropped = groups.where("component_id < doc_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
