"""Small made-up corpora, and plain-Python versions of what the operators compute."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, part string, size int"


def sentence(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(words))


def edited(rng: random.Random, text: str, share: float) -> str:
    return " ".join(f"x{rng.randrange(999)}" if rng.random() < share else w for w in text.split(" "))


def make_documents(spark, texts: list[str | None], first_id: int = 1):
    """A documents table with further columns whose names the operators use themselves."""
    rows = [(first_id + i, t, ["en", "de", None][i % 3], [None, "b", "a"][i % 3], len(t or ""), 7, "p", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    return [None, "", " \n\t ", "one", "one", "one two", "One TWO", "a\n\nb\na", "é ß ñ", "x" * 5000, "long " * 3000, "nul\x00byte"]


def fold(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall(fold(text))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def linked_sets(sets: dict, percent: int) -> list[tuple]:
    """Pairs of keys, smaller first, whose sets have this Jaccard similarity or more."""
    holders, pairs = defaultdict(list), []
    for key in sorted(sets):
        for other, n in Counter(o for s in sets[key] for o in holders[s]).items():
            if 100 * n >= percent * (len(sets[key]) + len(sets[other]) - n):
                pairs.append((other, key))
        for s in sets[key]:
            holders[s].append(key)
    return pairs


def group(ids, pairs) -> dict:
    """Smallest member of each id's group."""
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in pairs:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}
