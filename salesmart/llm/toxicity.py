"""Score texts for toxicity with a string-kernel support vector machine.

Two words are alike if they share three letters in the same order, near each other;
every letter between costs half the weight, and other characters between letters cost
nothing. So ``stupid``, ``st*pid`` and ``stuupid`` are close. The machine is trained on
kernel values against landmark words (the Nystrom method). As such a score is a weighted
sum over landmarks, it folds into one weight for each letter triple, and a word is scored
without comparing it with any landmark. A text is as toxic as its worst word; letters
set apart by blanks are read as one word too.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import slices

LETTERS = 48  # letter codes; letters beyond a to z share the upper ones
SPAN = 7  # letters that a triple may stretch over
DECAY = 0.5
LONGEST = 24  # longer words are read in overlapping pieces
SPACED = re.compile(r" \S(?: \S){3,} ")


class Model(NamedTuple):
    """``weights`` by letter triple; a text scores one half where its worst word reaches ``threshold``."""

    weights: np.ndarray
    threshold: float
    slope: float


def units(text: str) -> set[str]:
    """Distinct words in lower case, and runs of single characters joined."""
    text = text.lower()
    return {*text.split(), *("".join(run.split()) for run in SPACED.findall(f" {text} "))}


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    return np.array([0 if not chr(c).isalpha() else c - 96 if 97 <= c <= 122 else 27 + c % 21 for c in range(0x3000)], np.int32)


@lru_cache(maxsize=None)
def _triples(length: int) -> tuple[list[tuple[int, int, int, float]], float]:
    """Places and weight of every triple in a word of this length, and the weights' norm."""
    places = [(i, j, k, DECAY ** (k - i - 2)) for i in range(length) for j in range(i + 1, length)
              for k in range(j + 1, min(length, i + SPAN))]
    return places, math.sqrt(sum(p[3] ** 2 for p in places)) or 1.0


def pieces(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Letter codes of all words, by length: indexes of the words and a row of codes for each."""
    points = np.frombuffer(("\n".join(words) + "\n").encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(points < 0x3000, _codes()[np.minimum(points, 0x2FFF)], 27 + (points % 21).astype(np.int32))
    word = np.cumsum(points == 10) - (points == 10)
    codes, word = codes[codes > 0], word[codes > 0]
    counts = np.bincount(word, minlength=len(words))
    first = np.cumsum(counts) - counts
    for length in np.unique(counts[counts >= 3]):
        at, size = np.flatnonzero(counts == length), min(int(length), LONGEST)
        for start in {*range(0, int(length) - size, LONGEST // 2), int(length) - size}:
            yield at, codes[(first[at] + start)[:, None] + np.arange(size)]


def margins(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Score of each word: the weights of its letter triples; words under three letters have 0.

    ``weights`` may have a second axis; then so has the result.
    """
    out = np.full((len(words), *weights.shape[1:]), -np.inf, np.float32)
    for at, codes in pieces(words):
        places, norm = _triples(codes.shape[1])
        total = np.zeros((len(at), *weights.shape[1:]), np.float32)
        for i, j, k, weight in places:
            total += np.float32(weight / norm) * weights[(codes[:, i] * LETTERS + codes[:, j]) * LETTERS + codes[:, k]]
        out[at] = np.maximum(out[at], total)
    return np.where(np.isinf(out), np.float32(0), out)


def _landmark_features(landmarks: list[str]) -> np.ndarray:
    """Weight of every letter triple (rows) in every landmark (columns)."""
    out = np.zeros((LETTERS ** 3, len(landmarks)), np.float32)
    for at, codes in pieces([w[:LONGEST] for w in landmarks]):
        places, norm = _triples(codes.shape[1])
        for i, j, k, weight in places:
            np.add.at(out, ((codes[:, i] * LETTERS + codes[:, j]) * LETTERS + codes[:, k], at), weight / norm)
    return out


def _train(features: np.ndarray, wanted: np.ndarray, weight: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last value is the bias."""
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)]).astype(np.float64)
    solution, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) / cost
    ridge[-1, -1] = 1e-6
    active = np.ones(len(x), bool)
    for _ in range(30):
        inside = x[active] * weight[active, None]
        solution = np.linalg.solve(ridge + inside.T @ x[active], inside.T @ wanted[active])
        now = wanted * (x @ solution) < 1
        if (now == active).all():
            break
        active = now
    return solution


def fit(texts: list[str], toxic: list[int], landmarks: int = 120, rounds: int = 5) -> Model:
    """Train on labelled texts.

    Which words make a text toxic is not labelled. Each round takes the worst word of
    every toxic text as an example, and adds the clean words that score highest as
    counterexamples. The first round ranks words by how much more often toxic texts hold
    them.
    """
    n_bad = sum(toxic)
    n_good, share = len(toxic) - n_bad, n_bad / max(1, len(toxic))
    if share in (0.0, 1.0):
        return Model(np.zeros(LETTERS ** 3, np.float32), 0.5 - share, 50.0)
    bags = [sorted(units(t)) for t in texts]
    bad = Counter(w for bag, label in zip(bags, toxic) if label for w in bag)
    good = Counter(w for bag, label in zip(bags, toxic) if not label for w in bag)
    names = sorted(bad.keys() | good.keys())
    index = {w: i for i, w in enumerate(names)}
    score = np.array([math.log((bad[w] + 0.1) / n_bad) - math.log((good[w] + 0.1) / n_good) for w in names])
    clean = np.array([index[w] for w in sorted(good)])
    members = [np.array([index[w] for w in bag], int) for bag in bags]
    worst = lambda values: Counter(int(m[np.argmax(values[m])]) for m, label in zip(members, toxic) if label and len(m))
    examples = worst(score)
    spread = clean[:: max(1, len(clean) // 8000)]
    chosen = [names[i] for i, _ in examples.most_common(landmarks * 3 // 4)]
    chosen += [names[i] for i in spread[:: max(1, len(spread) // (landmarks // 4))]]
    table = _landmark_features(chosen)
    values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64))
    kept = values > values[-1] * 1e-6
    table = (table @ (vectors[:, kept] / np.sqrt(values[kept]))).astype(np.float32)
    against: set[int] = set(spread.tolist())
    for _ in range(rounds):
        positive = list(examples)
        negative = sorted(against - examples.keys())
        at = positive + negative
        wanted = np.array([1.0] * len(positive) + [-1.0] * len(negative))
        weight = np.array([min(50.0, float(examples[i])) for i in positive] + [1.0] * len(negative))
        solution = _train(margins([names[i] for i in at], table), wanted, weight)
        weights = (table @ solution[:-1]).astype(np.float32)
        score = margins(names, weights)
        against.update(clean[np.argsort(-score[clean], kind="stable")[:4000]].tolist())
        examples = worst(score)
    highest = np.array([score[m].max() if len(m) else score.min() for m in members])
    label = np.array(toxic, bool)
    order = np.argsort(highest, kind="stable")
    errors = np.cumsum(np.concatenate([[(~label).sum()], np.where(label[order], 1, -1)]))
    cuts = np.concatenate([[highest[order[0]] - 1], (highest[order][1:] + highest[order][:-1]) / 2, [highest[order[-1]] + 1]])
    best = np.flatnonzero(errors == errors.min())
    gap = float(np.median(highest[label]) - np.median(highest[~label]))
    return Model(weights, float(cuts[best[len(best) // 2]]), 8 / max(gap, 1e-3))


def learn(documents: DataFrame, labels: DataFrame, sample: int = 1500, longest: int = 20_000) -> Model:
    """Fit on at most ``sample`` toxic and twice as many clean documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id, toxic``. Texts over ``longest`` characters are left out of
    the sample only, which bounds what the driver holds.
    """
    order = F.xxhash64("doc_id")
    one = lambda value, n: labels.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(order, "doc_id").limit(n)
    chosen = one(1, sample).unionAll(one(0, 2 * sample))
    texts = documents.select("doc_id", "text").where(F.length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toPandas()  # at most 3 * sample rows
    rows = rows.sort_values(["doc_id", "text"])
    return fit(rows["text"].tolist(), rows["toxic"].astype(int).tolist())


def score_texts(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with the toxicity of its ``text`` column, from 0 to 1."""
    known: defaultdict[str, int] = defaultdict()
    known.default_factory = known.__len__  # a new word gets the next number
    worst = np.empty(0, np.float32)
    for batch in slices(batches, size=1 << 22):
        if len(known) > 500_000:  # words are scored once, until the memory of them is full
            known.clear()
            worst = np.empty(0, np.float32)
        rows = []
        for text in batch.column("text"):
            found = units(text.as_py() or "")
            rows.append(np.fromiter(map(known.__getitem__, found), np.int64, len(found)))
        new = list(islice(known, len(worst), None))
        worst = np.concatenate([worst, margins(new, model.weights)]) if new else worst
        highest = np.array([worst[r].max() if len(r) else 0.0 for r in rows])
        yield batch, 1 / (1 + np.exp(np.clip(-model.slope * (highest - model.threshold), -60, 60)))


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row, in a pass without a shuffle.

    Only ``text`` is scored. Null and blank texts score as texts without a toxic word;
    rows are independent, so repeated ids and ties need no rule.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in score_texts(batches, model):
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """Documents that score below ``limit``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in score_texts(batches, model):
            yield batch.filter(pa.array(scores < limit))

    return documents.mapInArrow(run, documents.schema)
