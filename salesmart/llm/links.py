"""Join similar rows without listing every pair: shared keys, blocks, components.

Rows that share a key are compared inside tasks. Groups larger than a block are cut,
and every two blocks meet in a task of their own, so no task holds a whole large group.
What leaves a task is a tree over the rows it found alike, not their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir, fresh_dir

BLOCK = 2048  # rows of one group compared in one task, twice
WEIGHT = 1 << 22  # elements of the sets of a block, about
SPREAD = 1 << 10  # tasks that the rows of a common key are dealt out to, at most
PAIRS = 1 << 14  # pairs compared at a time, about
BITS = 24  # filters have 2 ** BITS bits


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: later steps know its size and survive lost executors."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bit_filter(places: DataFrame) -> np.ndarray:
    """A filter of fixed size, in words of 32 bits, with the bits set that the column ``bit`` names."""
    words = places.groupBy(F.shiftright("bit", 5).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(31).cast("int"))).alias("bits")).toArrow()
    out = np.zeros(1 << BITS - 5, np.uint32)
    out[words.column("at").to_numpy()] = words.column("bits").to_numpy()  # at most one row for each word
    return out


def shared_groups(rows: DataFrame, key: str, ident: str) -> DataFrame:
    """Rows whose ``key`` occurs more than once, with ``part``: rows to compare have one in common."""
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / BLOCK)
    own, other = F.pmod(F.xxhash64(ident), F.col("_blocks")), F.col("_other")
    return (rows.join(sizes, key).withColumn("_blocks", blocks)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
            .withColumn("part", F.xxhash64(key, F.least(own, other), F.greatest(own, other)))
            .drop("_size", "_blocks", "_other"))


def spread(keys: np.ndarray) -> np.ndarray:
    """0 for a key met once, 1 for the first row of a repeated key, and larger numbers in turn for its other rows."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order], prepend=keys[order[:1]] + 1) == 0
    again = np.append(same[1:], False) if len(keys) else same
    out = np.empty(len(keys), np.int64)
    out[order] = np.where(same, 2 + np.arange(len(keys)) % SPREAD, again)
    return out


def repeated_keys(rows: DataFrame, key: str, turn: str | None = None) -> DataFrame:
    """Rows whose ``key`` another row has too, found in one sorted pass that holds no group.

    A column ``turn`` filled by ``spread`` tells what batches of rows know already: their other
    rows of a repeated key are dealt out over all tasks, so that no key fills one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_repeats = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            same = keys[1:] == keys[:-1]
            repeats = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            if turn:
                repeats |= batch.column(turn).to_numpy() > 0
            if last is not None:
                if last.column(key)[0].as_py() == keys[0]:
                    repeats[0] = last_repeats = True
                if last_repeats:
                    yield last
            yield batch.slice(0, batch.num_rows - 1).filter(pa.array(repeats[:-1]))
            last, last_repeats = batch.slice(batch.num_rows - 1), bool(repeats[-1])
        if last_repeats:
            yield last

    dealt = rows.repartition(key, F.greatest(turn, F.lit(1))) if turn else rows.repartition(key)
    return dealt.sortWithinPartitions(key).mapInArrow(run, rows.schema)


def compare_parts(rows: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch], schema: str, order: str = "id") -> DataFrame:
    """Call ``compare`` with tables of whole parts, ordered by ``part`` and ``order``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            part = batch.column("part").to_numpy()
            cut = int(np.searchsorted(part, part[-1])) if len(part) else 0
            if cut or held and len(part) and part[0] != held[-1].column("part")[-1].as_py():
                yield compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            if len(part):
                held.append(batch.slice(cut))
        if held:
            yield compare(pa.Table.from_batches(held))

    return rows.repartition("part").sortWithinPartitions("part", order).mapInArrow(run, schema)


def link_groups(rows: DataFrame, attach: Callable[[DataFrame], DataFrame], compare: Callable[[pa.Table], pa.RecordBatch],
                order: str = "id") -> DataFrame:
    """Links ``a, b`` that connect all similar rows of each group, whatever its size.

    Takes ``first, id, weight``: a group is named by its smallest id. ``attach`` adds to
    ``part, id`` what ``compare`` needs. Large groups are cut into blocks by number and weight
    of rows. At first each block is compared within itself and with the group's first row. In a
    group of near copies this links nearly all rows; then only the rows outside the group's
    largest cluster have to meet all blocks.
    """
    count = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("weight") / WEIGHT))
    groups = rows.groupBy("first").agg(F.count(F.lit(1)).alias("size"), count.alias("blocks")).where("size > 1")
    grouped = stored(rows.join(groups, "first"), "groups")
    place, every = lambda n: F.pmod(F.xxhash64("id", "first"), F.col(n)), lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    blocks = F.explode(F.when(F.col("id") == F.col("first"), every("blocks")).otherwise(F.array(place("blocks"))))
    parts = grouped.select("first", "id", blocks.alias("block")).select(F.xxhash64("first", "block").alias("part"), "id")
    within = compare_parts(attach(parts), compare, "a long, b long", order)
    large = grouped.where("blocks > 1")
    if large.isEmpty():
        return within
    within = stored(within, "links-in-blocks")
    lowest = within.groupBy("b").agg(F.least(F.min("a"), F.col("b")).alias("cluster"))  # b is the top of a tree
    clusters = within.unionAll(within.select("b", "b")).join(lowest, "b").groupBy(F.col("a").alias("id")).agg(F.min("cluster").alias("cluster"))
    named = stored(large.join(clusters, "id", "left").withColumn("cluster", F.coalesce("cluster", "id")), "clusters-of-groups")
    sizes = named.groupBy("first", "cluster").agg(F.count(F.lit(1)).alias("rows"), F.sum("weight").alias("weight"))
    largest = F.struct("rows", "weight", "cluster")
    outside = lambda total, most: F.sum(total) - F.max(largest)[most]
    main = sizes.groupBy("first").agg(F.max(largest)["cluster"].alias("main"), F.greatest(
        F.ceil(outside("rows", "rows") / BLOCK), F.ceil(outside("weight", "weight") / WEIGHT)).alias("others"))
    apart = named.join(main.where("others > 0"), "first")
    met = apart.withColumn("other", F.explode(every("others"))).select(F.xxhash64("first", place("blocks"), "other").alias("part"), "id")
    strangers = apart.where("cluster != main").withColumn("block", F.explode(every("blocks"))).select(
        F.xxhash64("first", "block", place("others")).alias("part"), "id")
    return within.unionAll(compare_parts(attach(met.unionAll(strangers).distinct()), compare, "a long, b long", order))


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of ``a[i]`` and ``b[i]``; each row of ``parent`` then names its smallest member."""
    while True:
        while True:
            up = parent[parent]
            if (up == parent).all():
                break
            parent[:] = up
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])


def neighbours(part: np.ndarray, size: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one part whose set sizes allow a similarity of ``percent``, by their distance.

    Rows are sorted by part and size, so those that a row can match directly follow it.
    """
    group, largest = np.cumsum(np.diff(part, prepend=part[:1]) != 0) << 40, (1 << 40) - 1
    left = np.searchsorted(group | size, group | np.minimum(size * 100 // percent, largest), "right") - np.arange(len(part)) - 1
    first, step = np.flatnonzero(left), 1
    while len(first):
        steps = 1 + PAIRS // len(first)  # several distances at once where few rows are left
        counts = np.minimum(left[first] - step + 1, steps)
        a = np.repeat(first, counts)
        yield a, a + step + np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts, counts)
        step += steps
        first = first[left[first] >= step]


def overlaps(part: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row, the earlier rows of its part that share values with it, and how many.

    Row ``i`` has the distinct values ``values[offsets[i]:offsets[i + 1]]``.
    """
    row = np.repeat(np.arange(len(part)), np.diff(offsets))
    group = np.concatenate([[0], np.cumsum(part[1:] != part[:-1])])[row]
    order = np.lexsort((row, values, group))
    new = np.ones(len(order), bool)
    new[1:] = (values[order][1:] != values[order][:-1]) | (group[order][1:] != group[order][:-1])
    start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    holders, place = row[order], np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    for i in np.unique(holders[~new]):
        ends = place[offsets[i]:offsets[i + 1]]
        counts = ends - start[ends]
        total = int(counts.sum())
        if total:
            at = np.arange(total) + np.repeat(start[ends] - np.cumsum(counts) + counts, counts)
            low = holders[at].min()
            found = np.bincount(holders[at] - low)
            others = np.flatnonzero(found)
            yield int(i), others + low, found[others]


def edges(ids: np.ndarray, parent: np.ndarray) -> pa.RecordBatch:
    """Each row that is not the first of its tree, linked to the first."""
    linked = np.flatnonzero(parent != np.arange(len(parent)))
    return pa.record_batch([pa.array(ids[linked]), pa.array(ids[parent[linked]])], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in the links ``a, b``; a component is named by its smallest id.

    Alternates two steps until every id points at a smallest one: link all larger
    neighbours of an id to its smallest neighbour, then all smaller ones. Links only ever
    move closer to the smallest id, and the number of steps grows with the logarithm of
    the longest path.
    """
    ensure_checkpoint_dir(links.sparkSession)
    larger = lambda x, y: (F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    links = links.where("a != b").select(*larger("a", "b")).distinct().checkpoint()
    while True:
        lowest = links.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("n"))
        tops = links.select(F.col("b").alias("a")).distinct()
        if lowest.where("n > 1").isEmpty() and links.join(tops, "a", "left_semi").isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        around = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        far = both.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = far.join(far.groupBy("a").agg(F.min("b").alias("low")), "a")
        pairs = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        links = near.select(F.explode(pairs).alias("e")).select("e.*").where("a != b").distinct().checkpoint()
