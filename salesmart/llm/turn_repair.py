"""Repair the turn structure of conversations at least cost.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn.
Every turn is kept, given another role or deleted, and empty turns may be inserted. The audit
lists the initials of these edits in order; of the cheapest audits the first in ASCII order wins.

A node is a place between turns and the role before it. A pass from the last turn to the first
finds the cost from each node to the end; edits that lie on a cheapest way are its optimal arcs.
An initial and a node decide the next node, so a node's first optimal initial also starts its
least audit. Pointers along these arcs are doubled, and lay out an audit of any length in as
many steps as its length has binary digits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.links import compare_parts, stored

OTHER, SYSTEM, USER, ASSISTANT = range(4)  # initials of roles; before the first turn the role counts as OTHER
NEXT = np.array([USER, USER, ASSISTANT, USER])  # role of a turn inserted or renamed after each
NAMES = ["", "system", "user", "assistant"]
FAR = 1 << 60
PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "taken array<long>, roles array<int>")


class Costs(NamedTuple):
    rename: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5  # more, for a truncated turn that stays


def described_turns(turns: DataFrame) -> DataFrame:
    """Turns with a digest and the faults that a turn shows by itself; null roles and texts become empty."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    visible = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    return (turns.where("conv_id IS NOT NULL")
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
            .withColumns({"digest": F.xxhash64("role", "text"), "blank": visible == "", "truncated": ~F.right(visible, F.lit(1)).isin(".", "!", "?"),
                          "initial": F.instr(F.lit("sua"), F.substring("role", 1, 1)) * (F.length("role") > 0).cast("int")}))


def costs_to_end(first: np.ndarray, initial: np.ndarray, lost: np.ndarray, stay: np.ndarray, costs: Costs) -> np.ndarray:
    """Least cost from each node to the end of its conversation; there is one more place than turns in each."""
    length = np.diff(first)
    out = np.full((first[-1] + len(length), 4), FAR)
    longest = np.argsort(-length, kind="stable")
    last, active = (first[1:] + np.arange(len(length)))[longest], np.searchsorted(-length[longest], -np.arange(1, length.max(initial=0) + 1), "right")
    out[last[:, None], [OTHER, ASSISTANT]] = 0
    for step in range(length.max(initial=0) + 1):
        place = last[:active[step - 1]] - step if step else last
        here = out[place]
        if step:
            turn, after = place - longest[:len(place)], out[place + 1]
            role, kept = initial[turn], np.where(lost[turn], FAR, stay[turn])
            here = np.minimum(after + costs.delete, (kept + costs.rename)[:, None] + after[:, NEXT])
            fits = (role[:, None] == NEXT) | (role[:, None] == SYSTEM) & (np.arange(4) == OTHER)
            here = np.minimum(here, np.where(fits, (kept + after[np.arange(len(role)), role])[:, None], FAR))
        for _ in range(3):
            here = np.minimum(here, costs.insert + here[:, NEXT])
        out[place] = np.minimum(here, FAR)
    return out


def least_arcs(first: np.ndarray, initial: np.ndarray, lost: np.ndarray, stay: np.ndarray, costs: Costs, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Initial of each node's first optimal edit and the node that it leads to; the end leads to itself, with a blank."""
    length = np.diff(first)
    ends = first[1:] + np.arange(len(length))
    place, role_before = np.arange(len(left))[:, None], np.arange(4)[None, :]
    turn = np.clip(np.arange(len(left)) - np.repeat(np.arange(len(length)), length + 1), 0, max(len(initial) - 1, 0))
    at_end = np.zeros(len(left), bool)
    at_end[ends] = True
    after = np.where(at_end[:, None], FAR, left[np.minimum(np.arange(len(left)) + 1, len(left) - 1)])
    role, kept = initial[turn], np.where(lost[turn], FAR, stay[turn])[:, None]
    fits = (role[:, None] == NEXT) | (role[:, None] == SYSTEM) & (role_before == OTHER)
    to = lambda step, role: (place + step) * 4 + role
    ways = [(b"R", kept + costs.rename + after[:, NEXT], to(1, NEXT[None, :])),
            (b"K", np.where(fits, kept + after[np.arange(len(left)), role][:, None], FAR), to(1, role[:, None])),
            (b"I", costs.insert + left[:, NEXT], to(0, NEXT[None, :])),
            (b"D", costs.delete + after, to(1, role_before))]
    letter, following = np.full(left.shape, b" "), np.broadcast_to(to(0, role_before), left.shape).copy()
    for name, cost, target in ways:  # the first letter comes last and wins
        best = (cost == left) & (left < FAR)
        letter[best], following[best] = name, np.broadcast_to(target, left.shape)[best]
    return letter.ravel(), following.ravel()


def follow(start: np.ndarray, letter: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes on the way from each start to its end, in order, and the number of the start that each belongs to."""
    moves = letter[start] != b" "
    node, owner, step, reach = start[moves], np.flatnonzero(moves), np.zeros(int(moves.sum()), np.int64), 1
    while True:
        ahead = following[node]
        goes_on = letter[ahead] != b" "
        if not goes_on.any():
            order = np.lexsort((step, owner))
            return node[order], owner[order]
        node, owner = np.concatenate([node, ahead[goes_on]]), np.concatenate([owner, owner[goes_on]])
        step = np.concatenate([step, step[goes_on] + reach])
        following, reach = following[following], 2 * reach


def plan_part(table: pa.Table, costs: Costs) -> pa.RecordBatch:
    """Faults, cost, audit and remaining turns of whole conversations, sorted by turn."""
    ids, digest, initial = (table.column(c).to_numpy() for c in ("part", "digest", "initial"))
    blank, truncated = (table.column(c).to_numpy() for c in ("blank", "truncated"))
    first = np.append(np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)), len(ids))
    conversation = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((np.arange(len(ids)), digest, conversation))
    repeated = np.zeros(len(ids), bool)
    repeated[order[1:]] = (np.diff(digest[order]) == 0) & (np.diff(conversation[order]) == 0)
    repeated &= ~blank
    truncated = truncated & ~blank & ~repeated
    pair = initial[:-1] * 4 + initial[1:]
    illegal = np.append(~np.isin(pair, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER]) & (np.diff(conversation) == 0), False)

    turn = table.column("turn")
    numbered = ~turn.is_null().to_numpy()
    number, of = turn.drop_null().to_numpy(), conversation[numbered]
    new = np.ones(len(number), bool)
    new[1:] = (np.diff(number) != 0) | (np.diff(of) != 0)
    count = lambda which: np.bincount(conversation[which], minlength=len(first) - 1)
    starts = np.searchsorted(of, np.arange(len(first)))
    filled = np.flatnonzero(np.diff(starts))
    gaps = np.zeros(len(first) - 1, np.int64)
    gaps[filled] = number[starts[filled + 1] - 1] - number[starts[filled]] + 1 - np.bincount(of[new], minlength=len(gaps))[filled]

    lost, stay = blank | repeated, truncated * np.int64(costs.truncated)
    left = costs_to_end(first, initial, lost, stay, costs)
    letter, following = least_arcs(first, initial, lost, stay, costs, left)
    start = (first[:-1] + np.arange(len(first) - 1)) * 4
    node, owner = follow(start, letter, following)
    edits = letter[node]
    stays = edits != b"D"
    kept, kept_owner = node[stays], owner[stays]
    source = pa.array(digest[np.minimum(kept // 4 - kept_owner, len(ids) - 1)], mask=edits[stays] == b"I")
    role = np.where(edits[stays] == b"K", 0, NEXT[kept % 4]).astype(np.int32)
    text = edits.tobytes().decode()
    cuts, offsets = np.searchsorted(owner, np.arange(len(first))), np.searchsorted(kept_owner, np.arange(len(first))).astype(np.int32)
    return pa.record_batch([
        pa.array(ids[first[:-1]]), pa.array(gaps), *(pa.array(count(x)) for x in (blank, repeated, truncated, illegal)), pa.array(left.ravel()[start]),
        pa.array([text[a:b] for a, b in zip(cuts, cuts[1:])], pa.string()), pa.ListArray.from_arrays(pa.array(offsets), source),
        pa.ListArray.from_arrays(pa.array(offsets), pa.array(role))],
        ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "taken", "roles"])


def plan_repairs(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that make it sound.

    Takes ``conv_id, turn, role, text``; a role counts by its initial. Turns are in the order of ``turn``,
    null first, then of role and digest. Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate`` (a role and text seen earlier), ``truncated`` (no end of a sentence), each turn counted
    by the first of these that holds, ``illegal`` (neighbours whose roles don't follow each other),
    ``cost``, ``audit`` (Delete, Insert, Keep, Rename), and ``taken`` and ``roles`` for ``repaired_turns``.
    Blank and duplicate turns are always deleted. Rows without ``conv_id`` are left out.

    A task holds about 300 bytes for each turn of a conversation, but no texts.
    """
    rows = described_turns(turns).select(F.col("conv_id").alias("part"), F.struct("turn", "role", "digest").alias("order"),
                                         "turn", "digest", "initial", "blank", "truncated")
    return compare_parts(rows, lambda t: plan_part(t, costs), PLAN, order="order")


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations, numbered from 0; inserted turns are empty."""
    edits = plan.select("conv_id", F.posexplode(F.arrays_zip("taken", "roles")).alias("turn", "edit")).select("conv_id", "turn", "edit.*")
    new_role = F.element_at(F.array(*map(F.lit, NAMES)), F.col("roles") + 1)
    texts = described_turns(turns).select("conv_id", F.col("digest").alias("taken"), "role", "text").dropDuplicates(["conv_id", "taken"])
    found = edits.where("taken IS NOT NULL").join(texts, ["conv_id", "taken"]).select(
        "conv_id", "turn", F.when(F.col("roles") == 0, F.col("role")).otherwise(new_role).alias("role"), "text")
    return found.unionAll(edits.where("taken IS NULL").select("conv_id", "turn", new_role, F.lit("")))
