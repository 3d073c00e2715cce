"""Near duplicates by SetSketch registers against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from salesmart.llm import links, set_sketches
from salesmart.llm.words import mix
from tests.llm.corpus import edited, group, linked_sets, make_documents, odd_texts, sentence, shingles


def variants(seed: int) -> list[str | None]:
    """Copies and edited copies of texts of very different length, among others and odd rows."""
    rng = random.Random(seed)
    texts: list[str | None] = odd_texts()
    for length in (2, 5, 11, 40, 90, 700):
        base = sentence(rng, length, 5000)
        texts += [edited(rng, base, rng.choice([0, 0.01, 0.04, 0.09])) for _ in range(30)]
        texts += [sentence(rng, length, 5000) for _ in range(5)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size,percent,block", [(2, 80, 2048), (5, 85, 16)])
def test_groups_match_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(links, "BLOCK", block)
    texts = variants(size)
    got = set_sketches.near_duplicates(make_documents(spark, texts), size, percent).collect()
    sets = {i + 1: shingles(t, size) for i, t in enumerate(texts)}
    named = group(sets, linked_sets(sets, percent))
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (i, len(s), named[i], named[i] == i) for i, s in sets.items()]


def test_repeated_and_missing_ids_and_no_rows(spark):
    documents = make_documents(spark, ["a b c d e f g"] * 3 + ["other words", None])
    odd = documents.where("doc_id = 2").unionByName(documents.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long")))
    got = set_sketches.near_duplicates(documents.unionByName(odd)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (1, 1, True), (2, 1, False), (2, 1, False), (3, 1, False), (4, 4, True), (5, 5, True)]
    assert set_sketches.near_duplicates(documents.limit(0)).count() == 0


def test_low_similarities_are_refused(spark):
    with pytest.raises(ValueError):
        set_sketches.near_duplicates(make_documents(spark, ["x"]), percent=60)


def test_registers_merge_and_estimate_similarity():
    values = np.sort(mix(np.arange(3000, dtype=np.uint64)))
    sets = [np.sort(mix(np.arange(a, b, dtype=np.uint64))) for a, b in ((0, 2000), (200, 2200), (1500, 3000), (0, 3000))]
    sketches = set_sketches.registers(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    assert (np.maximum(sketches[0], sketches[2]) == sketches[3]).all() and len(values) == 3000
    assert abs((sketches[0] == sketches[1]).mean() - 1800 / 2200) < 0.12
    n = np.array([len(s) for s in sets])
    alike = set_sketches.may_be_similar(sketches[[0, 0]], sketches[[1, 2]], n[[0, 0]], n[[1, 2]], 80)
    assert alike.tolist() == [True, False]


def test_similar_sets_share_a_band():
    rng, missed = np.random.default_rng(3), 0
    for size in (5, 50, 900):
        pairs = []
        for _ in range(150):
            both = mix(rng.integers(0, 1 << 62, size + size // 5).astype(np.uint64))
            pairs += [np.sort(both[:size]), np.sort(np.concatenate([both[size // 10:size], both[size:size + size // 10]]))]
        keys = set_sketches.band_keys(set_sketches.registers(np.concatenate(pairs), np.concatenate([[0], np.cumsum([len(p) for p in pairs])])))
        missed += int((~(keys[::2] == keys[1::2]).any(1)).sum())
    assert not missed
