"""Corpus jobs over a folder of tables: each reads whole tables and applies one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    cross_entropy as models, decontamination, licenses, lines, mixing, near_duplicates as duplicates, outliers, passages,
    prefix_trie, secrets, set_sketches, toxicity, turn_repair)
from salesmart.llm.digests import joined_sha256
from salesmart.llm.links import stored


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document goes into a mix of the sources at weights 5, 2 and 1."""
    return mixing.plan_mix(read(spark, root, "documents"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether quality rules keep it."""
    return outliers.quality_rules(read(spark, root, "documents"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens.

    ``base_sha256`` is a digest of the spans of the first three rules, for comparing runs
    without showing places; ``spans`` lists the spans of all rules.
    """
    base = 3
    found = secrets.scan_secrets(read(spark, root, "documents"))
    count = lambda rank: F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")
    first = F.filter("found", lambda s: s["rank"] < base)
    return found.select("doc_id", *[count(i).alias(f"n_{secrets.RULES[i].kind}") for i in range(base)],
                        F.sha2(secrets.describe_spans(first), 256).alias("base_sha256"),
                        secrets.describe_spans(F.col("found")).alias("spans"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels.toxic``.

    A fifth of the documents, by a checksum of the id, is held out from learning, so that
    accuracy can be measured on it.
    """
    documents, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.score_documents(documents, toxicity.learn(documents, labels.where(~held_out)))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return duplicates.near_duplicates(read(spark, root, "documents"), size=3, percent=90)


def near_duplicate_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles, and which one of each to keep."""
    return set_sketches.near_duplicates(read(spark, root, "documents"), size=2, percent=80)


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Which lines of each document repeat an earlier line of the corpus."""
    documents = read(spark, root, "documents")
    repeated = lines.repeated_lines(documents).withColumnRenamed("doc_id", "_id")
    none = F.array().cast("array<bigint>")
    return documents.join(repeated, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", F.coalesce(F.size("lines"), F.lit(0)).alias("n_repeated"), F.coalesce("lines", none).alias("repeated_lines"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the benchmark that documents hold."""
    return decontamination.overlapping_items(read(spark, root, "documents"), read(spark, root, "benchmark"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents state."""
    return licenses.find_licenses(read(spark, root, "documents"))


def cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """How much more each document resembles those labelled as of good quality than the whole corpus."""
    documents, labels = read(spark, root, "documents"), read(spark, root, "labels")
    return models.cross_entropy_difference(documents, models.train(documents, labels.where("quality = 1")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(read(spark, root, "documents"))


def prefix_trie_report(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Nodes of the prefix trie of conversations, with a digest of the conversations that end at each.

    ``ids`` may name conversations without turns.
    """
    paths = stored(prefix_trie.conversation_paths(turns, ids), "conversation-paths")
    nodes = prefix_trie.prefix_nodes(paths)
    # Up to 4,096 ids a row: many conversations that end at one node make few rows.
    ended = paths.groupBy("end", F.floor(F.col("conv_id") / 4096).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    found = joined_sha256(ended, "end", "block", "ids", ",")
    return nodes.join(found, "end", "left").select(*nodes.columns[:-1], F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_repair_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every conversation in ``ids``.

    A conversation without turns has no faults and needs no edits.
    """
    plan = stored(turn_repair.plan_repairs(turns), "repairs")
    lines = turn_repair.repaired_turns(turns, plan).select("conv_id", "turn", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = joined_sha256(lines, "conv_id", "turn", "line", "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.select("conv_id").distinct().join(plan, "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
