"""Corpus jobs and the pipeline over whole tables, against plain-Python versions."""

from __future__ import annotations

import hashlib
import zlib

import pytest

import corpus_pipeline
from salesmart.llm import jobs, secrets
from tests.conftest import scale_dir
from tests.llm.corpus import WORD, fold, group, linked_sets, shingles
from tests.llm.test_corpus_jobs import plain_secrets


@pytest.fixture(scope="module")
def root():
    return scale_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text for r in jobs.read(spark, root, "documents").select("doc_id", "text").collect()}


def test_secret_scan_counts_and_digests(spark, root, texts):
    def digest(spans):
        return ",".join(f"{secrets.RULES[rank].kind}:{start}:{end}" for start, rank, end in spans)

    got = {r.doc_id: r for r in jobs.secret_scan(spark, root).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        spans = plain_secrets(text)
        base = [s for s in spans if s[1] < 3]
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(s[1] == k for s in base) for k in range(3))
        assert got[i].base_sha256 == hashlib.sha256(digest(base).encode()).hexdigest() and got[i].spans == digest(spans)


@pytest.mark.parametrize("job,size,percent", [(jobs.near_duplicates, 3, 90), (jobs.near_duplicate_sketches, 2, 80)])
def test_near_duplicate_groups(spark, root, texts, job, size, percent):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    named = group(sets, linked_sets(sets, percent))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in job(spark, root).collect()} == {i: (len(s), named[i]) for i, s in sets.items()}


def test_toxicity_of_held_out_documents(spark, root, texts):
    got = {r.doc_id: r for r in jobs.toxicity_scores(spark, root).collect()}
    assert got.keys() == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for i, r in got.items())
    labels = [r for r in jobs.read(spark, root, "labels").collect() if got[r.doc_id].held_out]
    assert labels and sum(got[r.doc_id].predicted == r.toxic for r in labels) >= 0.9 * len(labels)


def test_source_mix_takes_words_of_every_document(spark, root, texts):
    got = {r.doc_id: r for r in jobs.source_mix(spark, root).collect()}
    assert {i: r.size for i, r in got.items()} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert all(0 <= r.taken <= 3 * r.size for r in got.values())


def test_pipeline_keeps_clean_unique_documents(spark, root, texts):
    documents = jobs.read(spark, root, "documents")
    got = corpus_pipeline.run(spark, root)
    assert set(documents.columns) <= set(got.columns)
    kept = {r.doc_id: r.text for r in got.collect()}
    assert kept and kept.keys() <= texts.keys()
    toxic = {r.doc_id for r in jobs.read(spark, root, "labels").where("toxic = 1").collect()}
    assert len(toxic & kept.keys()) <= 0.1 * len(toxic)
    items = [" ".join(WORD.findall(fold(r.text))) for r in jobs.read(spark, root, "benchmark").collect()]
    assert not [i for i, text in kept.items() for item in items if item and f" {item} " in f" {' '.join(WORD.findall(fold(text)))} "]
    lines = [line for text in kept.values() for line in set(text.split("\n")) if len(line.split()) >= 8]
    assert len(lines) == len(set(lines))
