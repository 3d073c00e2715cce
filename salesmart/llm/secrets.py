"""Find credentials in texts: a trigram index picks the documents worth a search.

Each rule's regular expression gives a Boolean query over trigrams that every
match must hold. Postings of these trigrams are intersected, and only documents
that remain are searched. Rules without such trigrams are searched everywhere.
"""

from __future__ import annotations

from re import _parser as regex_parser  # parsed form of a pattern
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir


class Rule(NamedTuple):
    """A kind of secret; a match counts if ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match of ``pattern`` holds whole.

    An empty list means that some match needs no trigram.
    """
    def follow(parts, states):
        for op, arg in parts:
            name = str(op)
            if name == "LITERAL":
                states = {(grams | {(tail + chr(arg).lower())[-3:]} if len(tail) > 1 else grams, (tail + chr(arg).lower())[-2:])
                          for grams, tail in states}
            elif name == "SUBPATTERN":
                states = follow(arg[3], states)
            elif name == "BRANCH":
                states = set().union(*(follow(branch, states) for branch in arg[1]))
            elif name == "MAX_REPEAT" and arg[:2] == (0, 1):
                states = states | follow(arg[2], states)
            elif name == "MAX_REPEAT" and arg[0] > 0:
                states = {(grams, "") for grams, _ in follow(arg[2], states)}
            elif name != "AT":
                states = {(grams, "") for grams, _ in states}
        return states

    found = {grams for grams, _ in follow(regex_parser.parse(pattern), {(frozenset(), "")})}
    return [] if frozenset() in found else sorted((g for g in found if not any(o < g for o in found)), key=sorted)


def postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index ``trigram, doc_id`` of the given trigrams, letters in either case."""
    text = F.lower(F.coalesce("text", F.lit("")))
    held = F.array_compact(F.array(*[F.when(F.contains(F.col("_text"), F.lit(t)), F.lit(t)) for t in trigrams]))
    return documents.select("doc_id", text.alias("_text")).select(F.explode(held).alias("trigram"), "doc_id")


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id, kinds``: for which rules a document holds the trigrams of a possible match."""
    spark = documents.sparkSession
    wanted = [(rule.kind, i, gram, len(grams)) for rule in rules
              for i, grams in enumerate(trigram_query(rule.pattern)) for gram in sorted(grams)]
    queries = spark.createDataFrame(wanted, "kind string, option int, trigram string, needed int")
    index = postings(documents, sorted({w[2] for w in wanted})).distinct()
    return (index.join(F.broadcast(queries), "trigram")  # a few rows for each rule
            .groupBy("doc_id", "kind", "option", "needed").agg(F.count(F.lit(1)).alias("held")).where("held = needed")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of a rule from left to right as ``start, rank, end`` in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.least, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def scan_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every document: ``doc_id, found``, spans ``start, rank, end`` in order.

    ``rank`` is the rule's place in ``rules``. Takes ``doc_id, text``; other columns
    are ignored. A null text counts as empty and has no spans; each row of a repeated
    ``doc_id`` is searched by itself. An empty table gives no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    chosen = candidates(documents, tuple(indexed)).select(F.col("doc_id").alias("_id"), "kinds").checkpoint()
    rows = documents.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    found = [F.when(F.array_contains("kinds", rule.kind), find_spans(F.col("text"), rule, i)).otherwise(none)
             if rule in indexed else find_spans(F.col("text"), rule, i) for i, rule in enumerate(rules)]
    return rows.select("doc_id", F.array_sort(F.concat(*found)).alias("found"))


def describe_spans(found: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")
