"""The prefix trie of conversations: which openings they share, and what caching them saves.

Conversations are sorted by their turns, so that those with a common opening are neighbours,
and cut into ranges. Each task peels its range: from the deepest turn on it merges the
conversations that end there with the nodes that survive from below, emits the nodes, strips
the last turn and regroups. Only nodes on the border of two ranges are found by several tasks;
they are few, and are put together at the end. A range may start anywhere, so an opening that
most conversations share is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.links import stored
from salesmart.llm.words import text_bytes

DIGEST = 32  # characters that stand for a turn in a path
PEELED = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "end string, words long, key string, parent_key string")


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, words, end`` for each conversation: its turns as digests, their lengths in words, a digest of all."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.md5(F.concat(F.length(role), F.lit(" "), role, text)).alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.array_join("turns.digest", "")
    return ordered.select("conv_id", path.alias("path"), F.col("turns.words").alias("words"), F.md5(path).alias("end"))


def shared_turns(digests: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many turns each conversation has in common with the one before it; -1 for the first."""
    length = np.diff(first)
    both = np.minimum(length[1:], length[:-1])
    start = np.cumsum(both) - both
    at = np.arange(both.sum()) - np.repeat(start, both)
    differ = np.flatnonzero(digests[np.repeat(first[:-2], both) + at] != digests[np.repeat(first[1:-1], both) + at])
    after = np.append(differ, len(at))[np.searchsorted(differ, start)]
    return np.concatenate([[-1], np.minimum(after - start, both)])


def prefix_keys(digests: np.ndarray) -> list[str]:
    """A digest of every prefix of a path, the empty one first."""
    running = hashlib.md5()
    keys = [running.hexdigest()]
    for digest in digests:
        running.update(digest)
        keys.append(running.hexdigest())
    return keys


def peel(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Nodes of the trie of sorted conversations, deepest first.

    A node that holds the first or the last conversation may go on in another range; it has a ``key``,
    and its children have a ``parent_key``.
    """
    ids, ends = table.column("conv_id").to_numpy(), table.column("end").combine_chunks()
    data, offsets = text_bytes(table.column("path"))
    digests, first = data.view(f"S{DIGEST}"), offsets // DIGEST
    words = table.column("words").combine_chunks().flatten().to_numpy().astype(np.int64)
    length, shared, total = np.diff(first), shared_turns(digests, first), len(ids)
    border = [prefix_keys(digests[first[i]:first[i + 1]]) for i in (0, total - 1)]
    by_length = np.argsort(length, kind="stable")
    ending = np.searchsorted(length[by_length], np.arange(length.max() + 2))

    def batch(depth: int, nodes: dict[str, np.ndarray], parent: np.ndarray | None, parent_keys: list[str | None]) -> pa.RecordBatch:
        n = len(nodes["row"])
        return pa.record_batch([
            pa.array(nodes["id"]), pa.array(np.full(n, depth)), pa.nulls(n, pa.int64()) if parent is None else pa.array(parent),
            *(pa.array(nodes[c]) for c in ("n", "children", "leaves", "saved")), ends.take(pa.array(nodes["end"], mask=nodes["end"] < 0)),
            pa.array(nodes["words"]), pa.array(nodes["key"], pa.string()), pa.array(parent_keys, pa.string())], PEELED.replace(",", "").split()[::2])

    columns = ("row", "id", "n", "leaves", "saved", "end", "below")
    alive = {c: np.empty(0, np.int64) for c in columns}
    for depth in range(int(length.max()), -1, -1):
        ended = by_length[ending[depth]:ending[depth + 1]]
        zero, one = np.zeros(len(ended), np.int64), np.ones(len(ended), np.int64)
        new = dict(zip(columns, (ended, ids[ended], one, zero, zero, ended, zero)))
        below = alive | {"end": np.full(len(alive["row"]), -1), "below": np.ones(len(alive["row"]), np.int64)}
        merged = {c: np.concatenate([below[c], new[c]]) for c in columns}
        order = np.argsort(merged["row"], kind="stable")
        merged = {c: v[order] for c, v in merged.items()}
        start = np.flatnonzero(shared[merged["row"]] < depth)
        row, children = merged["row"][start], np.add.reduceat(merged["below"], start)
        last_words = words[first[row] + depth - 1] if depth else np.zeros(len(row), np.int64)
        n = np.add.reduceat(merged["n"], start)
        keys = [border[0][depth] if r == 0 else border[1][depth] if r + c == total else None for r, c in zip(row.tolist(), n.tolist())]
        nodes = {"row": row, "id": np.minimum.reduceat(merged["id"], start), "n": n, "children": children,
                 "leaves": np.where(children == 0, 1, np.add.reduceat(merged["leaves"], start)),
                 "saved": np.add.reduceat(merged["saved"], start) + (n - 1) * last_words,
                 "end": np.maximum.reduceat(merged["end"], start), "words": last_words, "key": keys}
        if len(alive["row"]):
            parent = np.searchsorted(row, alive["row"], "right") - 1
            yield batch(depth + 1, alive, nodes["id"][parent], [keys[p] for p in parent.tolist()])
        alive = nodes
    yield batch(0, alive, None, [None])


def join_borders(table: pa.Table) -> pa.RecordBatch:
    """Put nodes together that several ranges share; rows are sorted by depth, deepest first.

    A shared node, and with it its words and its leaf, was counted once a range: take the
    surplus from the node and from all above it.
    """
    rows, above = table.to_pylist(), {}
    for r in rows:
        surplus = above.pop(r["key"], [0, 0, 0])
        r["n_children"] -= surplus[0]
        r["n_leaves"] += surplus[1] - r.pop("childless") + (r["n_children"] == 0)
        r["saved_tokens"] += surplus[2] + (r["ranges"] - 1) * r["words"]
        up = above.setdefault(r["parent_key"], [0, 0, 0])
        up[0] += r["ranges"] - 1
        up[1] += r["n_leaves"] - r["leaves_before"]
        up[2] += r["saved_tokens"] - r["saved_before"]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.string() if c in ("end", "key", "parent_key") else pa.int64())
                                                       for c in PEELED.replace(",", "").split()[::2]]))


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root without turns on.

    Takes the result of ``conversation_paths``. Returns ``conv_id`` (the smallest member, which with
    ``depth`` names the node), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree), ``saved_tokens`` (words that needn't
    be read again if every node of the subtree is read once for all its members) and ``end``, the digest of
    the conversations that end there, or null. Null roles and texts count as empty; turns are ordered by
    number, null first, then by role and text digest; repeated rows are repeated turns. Rows without
    ``conv_id`` are left out. No conversation, no node.

    A task holds 40 bytes for each turn of its range, and no texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held) if (held := [b for b in batches if b.num_rows]) else None
        if table is not None:
            yield from peel(table)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [b for b in batches if b.num_rows]:
            yield join_borders(pa.Table.from_batches(held))

    order = ["path", "conv_id"]
    peeled = stored(paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, PEELED), "trie")
    total = lambda c: F.sum(c).alias(c)
    border = peeled.where("key IS NOT NULL").groupBy("key", "depth", "parent_key", "words").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), F.max("end").alias("end"),
        *map(total, ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.count(F.lit(1)).alias("ranges"),
        F.count_if(F.col("n_children") == 0).alias("childless"))
    # At most one node for each depth and border between two tasks: one task can hold them.
    several = border.where("ranges > 1").withColumns({"leaves_before": F.col("n_leaves"), "saved_before": F.col("saved_tokens")})
    joined = stored(several.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(join, PEELED), "trie-borders")
    nodes = peeled.where("key IS NULL").unionByName(border.where("ranges = 1").select(*peeled.columns)).unionByName(joined)
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    moved = nodes.where("parent_key IS NOT NULL").join(parents, "parent_key", "left").withColumn(
        "parent_conv_id", F.coalesce("_parent", "parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end"]
    return nodes.where("parent_key IS NULL").select(*columns).unionAll(moved.select(*columns))
