"""Passages, models, rules, scans and mixes on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import cross_entropy, licenses, mixing, outliers, passages, secrets, toxicity
from tests.llm.corpus import WORD, fold, make_documents, odd_texts, sentence


def test_compact_windows_are_widest():
    rng = np.random.default_rng(3)
    values, rows = rng.permutation(300).astype(np.uint64), np.array([0, 4, 4, 120, 300])
    got = {tuple(map(int, w)) for w in zip(*passages.compact_windows(values, rows, 9))}
    want = set()
    for a, b in zip(rows, rows[1:]):
        for i in range(a, b):
            low = max([j + 1 for j in range(a, i) if values[j] < values[i]], default=a)
            high = min([j for j in range(i + 1, b) if values[j] < values[i]], default=b)
            if high - low >= 9:
                want.add((i, int(low), int(high)))
    assert got == want


def test_repeated_passages(spark):
    rng = random.Random(1)
    shared = sentence(rng, 70, 10 ** 6).split(" ")
    edited = [*shared[:30], "changed", *shared[31:]]
    around = lambda part: " ".join([sentence(rng, 120, 10 ** 6), *part, sentence(rng, 60, 10 ** 6)])
    texts = [*odd_texts(), around(shared), around(edited), around(shared), around(shared[:30]), around([])]
    got = {r.doc_id: r for r in passages.repeated_passages(make_documents(spark, texts)).collect()}
    assert sorted(got) == [14, 15] and {r.first_doc_id for r in got.values()} == {13}
    for r in got.values():
        assert abs(r.start - 120) <= 5 and abs(r.end - 190) <= 5


def test_every_repeated_passage_is_returned(spark):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    one, two, three = text(60), text(90), text(70)
    texts = [" ".join([text(30), one, text(100), two, text(80), three]), " ".join([three, text(150), one, text(200), two, text(20)])]
    got = passages.repeated_passages(make_documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.start, r.end, r.first_doc_id) for r in got) == [(2, 0, 70, 1), (2, 220, 280, 1), (2, 480, 570, 1)]


def test_partial_and_edited_early_copies_hide_few_later_ones(spark):
    rng, texts, copies = random.Random(17), [], {}
    text = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    for i in range(120):
        passage = text(60)
        early = [passage[:45], [*passage[:30], *text(100), *passage[30:]], ["x" if k % 16 == 9 else w for k, w in enumerate(passage)]][i % 3]
        texts += [" ".join([*text(20), *part, *text(20)]) for part in (early, passage, passage)]
        copies[len(texts)] = len(texts) - 1
    got = {r.doc_id: r.first_doc_id for r in passages.repeated_passages(make_documents(spark, texts)).collect()}
    assert sum(d in got for d in copies) >= 0.95 * len(copies)
    assert all(first == (copies[d] if d in copies else first) or d % 9 == 0 for d, first in got.items())
    # A document that holds a passage in scattered pieces doesn't hold the passage.
    assert not [d for d, first in got.items() if d % 9 in (5, 6) and first % 9 == 4]


def test_a_long_text_of_distinct_words_repeats_none(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(4_000_000)), lambda i: i.cast("string"))
    text = spark.range(1).select(F.lit(1).alias("doc_id"), F.array_join(words, " ").alias("text"), F.lit("en").alias("lang"), F.lit("a").alias("source"))
    found = outliers.text_statistics(text).select("n_words", "n_repeat_words").first()
    assert tuple(found) == (4_000_000, 0)


def test_dense_runs():
    runs = lambda marks, least: passages.dense_runs(np.array([m == "1" for m in marks]), 80, least)
    assert runs("0111110111110000000111110", 5) == [(1, 12, 10), (19, 24, 5)]
    assert runs("0111110111110000000111110", 6) == [(1, 12, 10)] and runs("", 1) == runs("000", 1) == []


def test_no_dense_stretch_is_left_out():
    rng, least = np.random.default_rng(5), 12
    for _ in range(150):
        held = np.repeat(rng.random(30) < 0.75, rng.integers(1, 6, 30))
        found, total = passages.dense_runs(held, 80, least), np.concatenate([[0], np.cumsum(held)])
        assert all(end - start >= least and matched >= 0.8 * (end - start) for start, end, matched in found)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))
        places = np.flatnonzero(held)
        for i in places:
            for j in places[places >= i + least - 1] + 1:
                if total[j] - total[i] >= 0.8 * (j - i):
                    assert any(start < j and i < end for start, end, _ in found)


def test_a_changed_word_near_the_end_hides_no_passage(spark):
    rng, texts = random.Random(23), []
    text = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    for _ in range(20):
        passage = text(60)
        texts += [" ".join([*text(20), *part, *text(20)]) for part in (passage, [*passage[:40], "changed", *passage[41:]])]
    got = passages.repeated_passages(make_documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.start, r.end, r.first_doc_id, r.shared) for r in got) == [(d, 20, 80, d - 1, 51) for d in range(2, 41, 2)]


def plain_secrets(text: str | None) -> list[tuple[int, int, int]]:
    out = []
    for rank, rule in enumerate(secrets.RULES):
        flags, pattern = (re.I | re.A, rule.pattern[4:]) if rule.pattern.startswith("(?i)") else (re.A, rule.pattern)
        out += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text or "", flags) if len(m[rule.group]) >= rule.least]
    return sorted(out)


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    texts = odd_texts() + [
        "password: hunter22 and TOKEN='abc' Secret = \"abcdef\"", "é AKIA" + "A1" * 9 + " 😀 api_key=" + "0123456789abcdef" * 2,
        "apikey:short apikey : longer1", "AKIAAKIA " + "f" * 24 + "g" + "e" * 23, "token=token=token=abcdef secret=",
        "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 20, "xoxb-123456789012 AIza" + "b" * 35, "eyJ" + "a" * 12 + ".eyJ" + "b" * 12 + ".c"]
    got = secrets.scan_secrets(make_documents(spark, texts)).collect()
    assert {r.doc_id: [tuple(s) for s in r.found] for r in got} == {i + 1: plain_secrets(t) for i, t in enumerate(texts)}


def test_trigram_queries():
    assert secrets.trigram_query("abcd+e?fg") == [frozenset({"abc", "bcd"})]
    assert secrets.trigram_query("(foo|barn)x") == [frozenset({"arn", "bar", "rnx"}), frozenset({"foo", "oox"})]
    assert secrets.trigram_query("[ab]{3}c") == [] and secrets.trigram_query("abc|d") == []


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {w for w in windows if windows.count(w) > 1}
    inside = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_text_quality(spark):
    rng = random.Random(2)
    texts = odd_texts() + ["a b a b a b", "a b c a b c d a b c", "x\n x\nx\nx\n\n"]
    texts += [sentence(rng, rng.randrange(60, 200), 5000) for _ in range(60)] + [" ".join(f"{w}###" for w in sentence(rng, 90, 5000).split())]
    got = {r.doc_id: r for r in outliers.quality_rules(make_documents(spark, texts)).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for i, text in enumerate(texts):
        counts = plain_statistics(text)
        assert tuple(got[i + 1][n] for n in names) == counts
        assert got[i + 1].base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
    assert [i for i, r in got.items() if not r.kept and not r.base_failed] == [len(texts)]


def test_moderate_junk_is_rejected(spark):
    rng = random.Random(12)
    text = lambda n: [f"word{rng.randrange(10 ** 4)}" for _ in range(n)]
    clean = [" ".join(text(rng.randrange(60, 300))) for _ in range(90)]
    phrase = text(3)
    clean += [" ".join([*text(150), *phrase, *text(50), *phrase, *text(150)]) for _ in range(3)]
    # Junk made up for the test: a bar after every other word, signs after a third of the words, and a line said over again.
    junk = [" | ".join(" ".join(text(2)) for _ in range(60)) for _ in range(3)]
    junk += [" ".join(w + "$$$" * (i % 3 == 0) for i, w in enumerate(text(120))) for _ in range(3)]
    junk += ["\n".join([*(" ".join(text(12)) for _ in range(12)), *["again and again"] * 5]) for _ in range(3)]
    got = {r.doc_id: r for r in outliers.quality_rules(make_documents(spark, clean + junk)).collect()}
    assert not any(r.base_failed for r in got.values())
    assert [i for i, r in sorted(got.items()) if not r.kept] == list(range(len(clean) + 1, len(clean + junk) + 1))


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    texts = odd_texts()[:10] + [sentence(rng, rng.randrange(1, 60)) for _ in range(400)]
    documents = make_documents(spark, texts)
    rows = mixing.plan_mix(documents).collect()
    assert len(rows) == len(texts) and set(rows) == set(mixing.plan_mix(documents.repartition(3)).collect())
    sizes = {s: sum(len(WORD.findall(t or "")) for i, t in enumerate(texts) if [None, "b", "a"][i % 3] == s) for s in ("a", "b", None)}
    total, weights = sum(sizes.values()), {"a": 5, "b": 2, None: 1}
    for source, weight in weights.items():
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sizes[source] and abs(own[0].target - total * weight / 8) < 1
        assert abs(sum(r.taken for r in own) - own[0].target) < 60 and all(r.taken <= 3 * r.size for r in own)
    copies = {r.doc_id: r.copies for r in rows}
    taken = mixing.mix_documents(documents).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in taken} == {i: n for i, n in copies.items() if n}


def test_targets_stop_at_the_cap(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 190)], "source string, source_size long")
    got = {r.source: round(r.target, 6) for r in mixing.source_targets(sources, (5, 2, 1), 3).collect()}
    assert got["a"] == 30 and round(sum(got.values())) == 400
    assert got["b"] == round(370 * 2 / 8, 6) and got["c"] == round(370 / 8, 6) and got[None] == round(370 * 5 / 8, 6)


def test_toxicity_tolerates_gaps(spark):
    rng = random.Random(6)
    bad = ["blorgon", "frumpit", "skezzle"]  # made-up insults
    plain = lambda n: [rng.choice("the of and that".split()) if rng.random() < 0.5 else "".join(rng.choice("aeinorst") for _ in range(7)) for _ in range(n)]
    texts, toxic = [], []
    for i in range(300):
        words = plain(30)
        if i % 3 == 0:
            words[rng.randrange(30)] = rng.choice(bad)
        texts.append(" ".join(words))
        toxic.append(int(i % 3 == 0))
    model = toxicity.fit(texts, toxic)
    tests = odd_texts() + [" ".join([*plain(20), w, *plain(5)]) for w in (*bad, "blor*gon", "frumxpit", "s k e z z l e")] + [" ".join(plain(25)) for _ in range(20)]
    got = {r.doc_id: r.score for r in toxicity.score_documents(make_documents(spark, tests), model).collect()}
    assert [i for i, s in sorted(got.items()) if s >= 0.5] == list(range(13, 19))
    kept = toxicity.drop_toxic(make_documents(spark, tests), model)
    assert kept.count() == len(tests) - 6
    assert toxicity.fit([], []).threshold > 0


def test_licenses(spark):
    texts = odd_texts() + ["some text\nReleased under the MIT License\nmore", "LICENSED under the Apache License; version 2.0", licenses.TEMPLATES[1][1]]
    got = licenses.find_licenses(make_documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(13, "MIT"), (14, "Apache-2.0"), (15, "MIT")]


def test_licenses_inside_longer_lines(spark):
    texts = ["This project is released under the MIT License, see LICENSE for details", "the license of the work is the work of the license"]
    texts += [f"Some words before it. {notice} And some words after it, on the same line." for _, notice in licenses.TEMPLATES]
    got = licenses.find_licenses(make_documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "MIT")] + [(i + 3, name) for i, (name, _) in enumerate(licenses.TEMPLATES)]
    assert all(r.similarity == 1 for r in got)


def test_a_license_is_never_taken_for_its_sibling(spark):
    texts = ["This work is licensed under the GNU General Public License, version 1.", "Licensed under the Apache License, Version 1.1.",
             "This work is licensed under a Creative Commons Attribution 2.5 Generic License.", "Licensed under CC BY-NC-ND 3.0, as stated."]
    got = licenses.find_licenses(make_documents(spark, texts)).collect()
    assert [(r.doc_id, r.license) for r in got] == [(4, "CC-BY-NC-ND-3.0")]


def test_cross_entropy_prefers_the_target(spark):
    rng = random.Random(8)
    kind = lambda letter: " ".join(f"the {letter}{rng.randrange(30)}" for _ in range(50))
    texts = odd_texts() + [kind("a") for _ in range(60)] + [kind("b") for _ in range(60)]
    documents = make_documents(spark, texts)
    models = cross_entropy.train(documents, documents.where("doc_id BETWEEN 13 AND 42").select("doc_id"))
    got = {r.doc_id: r.score for r in cross_entropy.cross_entropy_difference(documents, models).collect()}
    assert len(got) == len(texts) and got[1] == got[2] == got[3] == 0
    assert min(got[i] for i in range(43, 73)) > 0 > max(got[i] for i in range(73, 133))


@pytest.mark.parametrize("common", [1e-6, 0.01])
def test_cross_entropy_counts_every_word(spark, monkeypatch, common):
    monkeypatch.setattr(cross_entropy, "COMMON", common)
    rng = random.Random(10)
    texts = odd_texts() + [" ".join(f"w{rng.randrange(40_000)}" for _ in range(2000)) for _ in range(40)]
    documents, target = make_documents(spark, texts), set(range(13, 23))
    new = [*texts[10:16], "never seen words", f"{texts[20]} unseen"]
    pairs, words, before = ([Counter(), Counter()] for _ in range(3))
    split = lambda t: (lambda w: list(zip([None, *w], w)))(WORD.findall(fold(t)))
    for i, text in enumerate(texts):
        for model in (0, 1) if i + 1 in target else (0,):
            for a, b in split(text):
                pairs[model][a, b] += 1
                words[model][b] += 1
                before[model][a] += 1

    def chance(m, a, b):
        share = (words[m][b] + 1) / (words[m].total() + len(words[0]) + 1)
        return (pairs[m][a, b] + cross_entropy.PRIOR * share) / (before[m][a] + cross_entropy.PRIOR)

    models = cross_entropy.train(documents, documents.where("doc_id BETWEEN 13 AND 22").select("doc_id"))
    got = {r.doc_id: r for r in cross_entropy.cross_entropy_difference(make_documents(spark, new), models).collect()}
    for i, text in enumerate(new):
        gains = [np.log(chance(1, a, b) / chance(0, a, b)) for a, b in split(text)]
        assert got[i + 1].n_words == len(gains) and abs(got[i + 1].score - sum(gains) / max(1, len(gains))) < 1e-9


def test_operators_accept_empty_tables(spark):
    empty = make_documents(spark, ["x"]).where(F.lit(False))
    for run in (mixing.plan_mix, outliers.quality_rules, secrets.scan_secrets, licenses.find_licenses, passages.repeated_passages):
        assert run(empty).count() == 0
    models = cross_entropy.train(empty, empty.select("doc_id"))
    assert cross_entropy.cross_entropy_difference(empty, models).count() == 0
