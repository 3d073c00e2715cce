"""Repairs of conversations against a search over all edits. All conversations are made up, with faults on purpose."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from salesmart.llm import jobs, turn_repair
from tests.llm.corpus import WORD

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(turns: list[tuple[str, str]]) -> list[str]:
    out = []
    for i, (role, text) in enumerate(turns):
        end = WORD.findall(text)
        out.append("blank" if not end else "duplicate" if (role, text) in turns[:i] else "" if end[-1][-1] in ".!?" else "truncated")
    return out


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    found = faults(turns)

    @lru_cache(None)
    def best(i: int, last: str, inserted: int):
        ways = []
        if i == len(turns):
            if last in ("", "a"):
                ways.append((0, "", ()))
        else:
            role, text = turns[i]
            def add(cost, letter, way, line=()):
                ways.append((cost + way[0], letter + way[1], (*line, *way[2])))
            add(2, "D", best(i + 1, last, 0))
            if found[i] not in ("blank", "duplicate"):
                extra = 5 * (found[i] == "truncated")
                if role[:1] and role[:1] in AFTER[last]:
                    add(extra, "K", best(i + 1, role[:1], 0), (f"{role}:{text}",))
                for r in set(AFTER[last]) & set("ua"):
                    add(extra + 1, "R", best(i + 1, r, 0), (f"{NAMES[r]}:{text}",))
        if inserted < 3:
            for r in set(AFTER[last]) & set("ua"):
                way = best(i, r, inserted + 1)
                ways.append((5 + way[0], "I" + way[1], (f"{NAMES[r]}:", *way[2])))
        return min(ways, default=(10 ** 9, "", ()))

    return best(0, "", 0)


def test_repairs_match_a_full_search(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No?", "cut off", "", " \n", "Fine! \t", "é.", "1", "So it is."]
    conversations = {c: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts) if rng.random() < 0.5 else f"Turn {i}.")
                         for i in range(rng.choice([0, 1, 2, 3, 5, 8, 40]))] for c in range(300)}
    numbers = {c: sorted(rng.sample(range(-5, 60), len(t))) for c, t in conversations.items()}
    rows = [(c, n, *turn) for c, t in conversations.items() for n, turn in zip(numbers[c], t)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = jobs.conversation_repair_report(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    want = []
    for c, t in conversations.items():
        found, initials = faults(t), [role[:1] for role, _ in t]
        cost, audit, lines = cheapest(t)
        assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines))
        gaps = numbers[c][-1] - numbers[c][0] + 1 - len(t) if t else 0
        want.append((c, gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
                     sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                     hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_inserting_pays_when_deleting_is_dear(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Hello."), (2, 1, "assistant", "Hello."), (2, 2, "system", "Be short.")],
                                  "conv_id long, turn long, role string, text string")
    plan = turn_repair.plan_repairs(turns, turn_repair.Costs(rename=9, delete=30, insert=1))
    assert sorted((r.conv_id, r.cost, r.audit) for r in plan.collect()) == [(1, 1, "KI"), (2, 11, "IKIR")]
    repaired = turn_repair.repaired_turns(turns, plan)
    assert sorted(tuple(r) for r in repaired.where("conv_id = 2").collect()) == [
        (2, 0, "user", ""), (2, 1, "assistant", "Hello."), (2, 2, "user", ""), (2, 3, "assistant", "Be short.")]


def test_nulls_repeated_rows_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string, digest string, part int"
    turns = spark.createDataFrame([(1, None, None, None, "x", 1), (1, 4, "assistant", "Yes.", "x", 1), (1, 1, "user", "Yes?", "x", 1),
                                   (1, 1, "user", "Yes?", "x", 1), (None, 1, "user", "No id.", "x", 1)], schema)
    got = turn_repair.plan_repairs(turns).collect()
    assert [(r.conv_id, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in got] == [(1, 2, 1, 1, 0, 2, 4, "DKDK")]
    assert turn_repair.plan_repairs(turns.limit(0)).count() == 0
