"""Near duplicates, repeated lines and benchmark passages against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import decontamination, lines, links, near_duplicates
from tests.llm.corpus import WORD, edited, fold, group, linked_sets, make_documents, odd_texts, sentence, shingles


def variants(seed: int) -> list[str | None]:
    """Copies and edited copies of a few texts of very different length, among others and odd rows."""
    rng = random.Random(seed)
    texts: list[str | None] = odd_texts()
    for length in (4, 9, 14, 30, 80, 400, 3000):
        base = sentence(rng, length, 5000)
        texts += [edited(rng, base, rng.choice([0, 0.01, 0.03, 0.08])) for _ in range(25)]
        texts += [sentence(rng, length, 5000) for _ in range(5)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size,percent,block", [(3, 90, 2048), (5, 80, 2048), (2, 60, 8)])
def test_near_duplicates_lose_no_link(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(links, "BLOCK", block)
    texts = variants(size)
    got = near_duplicates.near_duplicates(make_documents(spark, texts), size, percent).collect()
    sets = {i + 1: shingles(t, size) for i, t in enumerate(texts)}
    named = group(sets, linked_sets(sets, percent))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), named[i]) for i, s in sets.items()}
    assert len(got) == len(texts)


def test_keep_one_of_each_group(spark):
    documents = make_documents(spark, ["a b c d e f g h"] * 3 + ["other words", None, ""])
    kept = near_duplicates.keep_one(documents.unionByName(documents.where("doc_id = 2")))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6]


def test_components_of_paths_and_hubs(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    hub = [(100, i) for i in range(101, 160)] + [(300, 299), (299, 301), (5, 5)]
    got = {r.id: r.component for r in links.components(spark.createDataFrame(path + hub, "a long, b long")).collect()}
    want = group({x for e in path + hub[:-1] for x in e}, path + hub[:-1])
    assert got == {i: c for i, c in want.items() if i != c}
    assert links.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("percent,block", [(80, 2048), (60, 8)])
def test_repeated_lines_match_brute_force(spark, monkeypatch, percent, block):
    monkeypatch.setattr(links, "BLOCK", block)
    rng = random.Random(percent)
    bases = [sentence(rng, n, 3000) for n in (1, 3, 6, 12, 25, 60, 150) for _ in range(3)]
    texts = odd_texts() + ["\n".join(edited(rng, rng.choice(bases), rng.choice([0, 0.05, 0.2])) if rng.random() < 0.5
                                     else sentence(rng, rng.randrange(1, 40), 3000) for _ in range(rng.randrange(1, 9))) for _ in range(80)]
    documents = make_documents(spark, texts)
    sets = {(i + 1, j): frozenset(WORD.findall(line)) for i, t in enumerate(texts) if t is not None for j, line in enumerate(t.split("\n"))}
    want: dict[int, set[int]] = {}
    for _, (doc, line) in linked_sets(sets, percent):
        want.setdefault(doc, set()).add(line)
    got = lines.repeated_lines(documents, percent).collect()
    assert {r.doc_id: r.lines for r in got} == {d: sorted(x) for d, x in want.items()}
    cleaned = {r.doc_id: r.text for r in lines.drop_repeated_lines(documents, percent=percent).collect()}
    kept = {i + 1: t if t is None else "\n".join(x for j, x in enumerate(t.split("\n")) if j not in want.get(i + 1, ()))
            for i, t in enumerate(texts)}
    assert cleaned == {i: t for i, t in kept.items() if i not in want or WORD.search(t)}


def test_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(5)
    items = [sentence(rng, n, 90_000) for n in (12, 20, 45, 300)] + ["too short to search for", None, ""]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    texts, held = odd_texts(), []
    for i in range(4):
        for share in (0.0, 0.05, 0.1):
            inner = items[i] if not share else " ".join(
                "changed" if k % round(1 / share) == 4 else w for k, w in enumerate(items[i].upper().split(" ")))
            held.append((len(texts) + 1, i))
            texts.append(f"{sentence(rng, 150, 90_000)} {inner} {sentence(rng, 30, 90_000)}")
    texts += [sentence(rng, 200, 90_000) for _ in range(20)] + [" ".join(items[2].split(" ")[:8])]
    documents = make_documents(spark, texts)
    got = decontamination.overlapping_items(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == held
    for r in got:
        words, item = WORD.findall(fold(texts[r.doc_id - 1])), WORD.findall(fold(items[r.item_id]))
        assert len(set(words[r.start:r.end]) & set(item)) and r.matched <= r.end - r.start <= len(item)
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(1, len(texts) + 1)) - {d for d, _ in held}
    assert decontamination.overlapping_items(documents, benchmark.limit(0)).count() == 0


def test_masks_meet_every_pattern_of_replaced_words():
    for length in range(10, 21):
        fits = [{at + k for k, mark in enumerate(mask) if mark == "1"}
                for mask in decontamination.MASKS for at in range(length - len(mask) + 1)]
        missed = [p for p in combinations(range(length), length // 5) if not any(f.isdisjoint(p) for f in fits)]
        assert not missed, (length, len(missed))


def test_short_items_with_replaced_words_in_the_middle(spark):
    rng = random.Random(11)
    text = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    items, texts = [text(n) for n in (10, 15, 16, 20)], []
    for item, places in zip(items, ((2, 6), (5, 7, 9), (6, 8, 9), (3, 7, 11, 15))):
        texts.append(" ".join([*text(40), *("changed" if k in places else w for k, w in enumerate(item)), *text(40)]))
    benchmark = spark.createDataFrame([(i + 1, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = decontamination.overlapping_items(make_documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_empty_tables(spark):
    empty = make_documents(spark, ["x"]).limit(0)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert lines.repeated_lines(empty).count() == 0


def test_overlaps_count_shared_values():
    sets = [[1, 2, 3], [2, 3, 4], [9], [2, 9], [2]]
    values, offsets = np.array(sum(sets, []), np.uint64), np.array([0, 3, 6, 7, 9, 10])
    got = {(i, int(o)): int(n) for i, others, shared in links.overlaps(np.array([1, 1, 1, 2, 2]), values, offsets) for o, n in zip(others, shared)}
    assert got == {(1, 0): 2, (4, 3): 1}


def test_the_shortest_items_are_found_whole(spark):
    items = [" ".join(f"i{n}w{k}" for k in range(n)) for n in range(4, 10)]
    benchmark = spark.createDataFrame(list(enumerate(items, 4)), "item_id long, text string")
    documents = make_documents(spark, [f"before it {item} after it" for item in items], first_id=4)
    assert sorted((r.doc_id, r.item_id) for r in decontamination.overlapping_items(documents, benchmark).collect()) == [(n, n) for n in range(6, 10)]
    nameless = documents.withColumn("doc_id", F.lit(None).cast("long"))
    assert decontamination.drop_contaminated(nameless, benchmark).count() == len(items)
