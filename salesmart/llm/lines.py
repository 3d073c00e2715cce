"""Remove repeated lines by an exact set-similarity join.

A line is the set of its words, ordered from rare to common. Similar sets share a word
among their first few, so only lines that meet there are compared; sizes, places of the
shared word and a short sketch rule out most of them before whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.links import BLOCK, compare_parts, components, edges, neighbours, overlaps, shared_groups, stored, unite
from salesmart.llm.near_duplicates import most_different
from salesmart.llm.words import hash_spans, mix, slices, text_bytes, word_hashes, word_spans
from salesmart.session import ensure_checkpoint_dir

KEPT = 28  # bits of a word's hash kept beside the 16 of its rank
COUNTERS = 1 << 16  # words are counted in this many groups, by their hash
WIDE = 2  # 64-bit words of the second sketch, which only long lines have
LONG = 45  # lines with more distinct words are long
HEAVY = 4 * BLOCK  # words that occur more often than this may form groups too large for one task


def word_ranks(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Rank of each counter by the number of words counted in it, over all texts, and the first heavy rank."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            counts += np.bincount((word_hashes(batch.column("text"))[0] >> np.uint64(48)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    totals = np.zeros(COUNTERS, np.int64)
    for counter, n in texts.select("text").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n")).collect():
        totals[counter] = n  # at most COUNTERS rows
    ranks = np.empty(COUNTERS, np.uint64)
    ranks[np.argsort(totals, kind="stable")] = np.arange(COUNTERS, dtype=np.uint64)
    return ranks, int((totals <= HEAVY).sum())


def line_sets(column: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of every line from rare to common, the index of each line's first, its row and its number."""
    data, offsets = text_bytes(column)
    breaks = np.flatnonzero(data == 10) + 1
    row = np.sort(np.concatenate([np.arange(len(column)), np.searchsorted(offsets, breaks - 1, "right") - 1]), kind="stable")
    bounds = np.sort(np.concatenate([offsets, breaks]))
    number = np.arange(len(row)) - np.searchsorted(row, row)
    starts, ends, lines = word_spans(data, bounds)
    words = hash_spans(data, starts, ends)
    words = ranks[(words >> np.uint64(48)).astype(np.int64)] << np.uint64(KEPT) | words & np.uint64((1 << KEPT) - 1)
    line = np.repeat(np.arange(len(row), dtype=np.uint64), np.diff(lines))
    if len(row) < 1 << 48 - KEPT:
        both = np.sort(line << np.uint64(16 + KEPT) | words)  # one sort of whole numbers is the fastest
        words, line = both & np.uint64((1 << 16 + KEPT) - 1), both >> np.uint64(16 + KEPT)
    else:
        order = np.lexsort((words, line))
        words = words[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
    counts = np.bincount(line[new].astype(np.int64), minlength=len(row))
    return words[new], np.concatenate([[0], np.cumsum(counts)]), row, number


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def describe_lines(texts: DataFrame, ranks: np.ndarray, percent: int) -> DataFrame:
    """One row for each line with a word: place, set size, fingerprints, sketch and first words."""
    sent = texts.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, lines, row, number = line_sets(batch.column("text"), sent.value)
            sizes = np.diff(lines)
            line = np.repeat(np.arange(len(sizes)), sizes)
            hashed = mix(words)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed)])
            other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashed + np.uint64(1)))])
            short, long = np.zeros(len(sizes), np.uint64), sizes > LONG
            np.bitwise_xor.at(short, line, np.uint64(1) << (hashed >> np.uint64(58)))
            wide, inside = np.zeros((len(sizes), WIDE), np.uint64), long[line]
            np.bitwise_xor.at(wide, (line[inside], (hashed[inside] % np.uint64(WIDE)).astype(np.int64)),
                              np.uint64(1) << (hashed[inside] >> np.uint64(52) & np.uint64(63)))
            first = sizes - -(-sizes * percent // 100) + 1  # similar sets share one of so many rarest words
            lead = np.arange(len(words)) - lines[:-1][line] < first[line]
            used = np.flatnonzero(sizes)
            column = lambda x: pa.array(x[used].view(np.int64))
            yield pa.record_batch([
                batch.column("doc_id").take(pa.array(row[used])), column(number), column(sizes),
                column(total[lines[1:]] - total[lines[:-1]]), column(other[lines[1:]] - other[lines[:-1]]),
                column(short), pa.array([wide[i].tobytes() if long[i] else None for i in used], pa.binary()),
                _lists((words[lead] >> np.uint64(KEPT - 16)).astype(np.uint32).view(np.int32), np.concatenate([[0], np.cumsum(first[used])]))],
                ["doc_id", "line", "n", "f1", "f2", "short", "wide", "lead"])

    return texts.mapInArrow(run, "doc_id long, line long, n long, f1 long, f2 long, short long, wide binary, lead array<int>")


def close_lines(table: pa.Table, percent: int) -> pa.RecordBatch:
    """Trees over lines of a part that length, position and sketch filters don't tell apart."""
    part, ids, n, place, short = (table.column(c).to_numpy() for c in ("part", "id", "n", "place", "short"))
    short, held = short.view(np.uint64), [w or bytes(8 * WIDE) for w in table.column("wide").to_pylist()]
    wide, parent = np.frombuffer(b"".join(held), np.uint64).reshape(-1, WIDE), np.arange(len(part))
    loose = np.minimum(most_different(n + n * 100 // percent, percent), 255).astype(np.uint8)
    for a, b in neighbours(part, n, percent):
        near = np.bitwise_count(short[a] ^ short[b]) <= loose[a]
        a, b = a[near], b[near]
        if not len(a):
            continue
        different = most_different(n[a] + n[b], percent)
        # Words before the shared one and words after it can match each other only.
        most = np.minimum(place[a], place[b]) + np.minimum(n[a] - place[a], n[b] - place[b])
        apart = np.bitwise_count(wide[a] ^ wide[b]).sum(1, dtype=np.int64) * (np.minimum(n[a], n[b]) > LONG)
        near = (n[a] + n[b] - 2 * most <= different) & (apart <= different)
        if near.any():
            unite(parent, a[near], b[near])
    return edges(ids, parent)


def later_lines(table: pa.Table, percent: int) -> pa.RecordBatch:
    """Lines of a part that are similar to one before them."""
    part, doc, line = (table.column(c).to_numpy() for c in ("part", "doc_id", "line"))
    lists = table.column("words").combine_chunks()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    values, offsets = lists.values.to_numpy().view(np.uint64)[offsets[0]:offsets[-1]], offsets - offsets[0]
    sizes, turn, later = np.diff(offsets), np.empty(len(part), np.int64), np.zeros(len(part), bool)
    turn[np.lexsort((line, doc))] = np.arange(len(part))
    for i, others, shared in overlaps(part, values, offsets):
        alike = others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]
        later[np.where(turn[alike] > turn[i], alike, i)] = True
    return pa.record_batch([pa.array(doc[later]), pa.array(line[later])], ["doc_id", "line"])


def repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Lines that repeat an earlier one: ``doc_id, lines``, line numbers from 0 in order.

    Takes ``doc_id, text``; other columns are ignored. Lines end at line feeds. Two lines are
    similar if their sets of words have a Jaccard similarity of ``percent`` or more; the one
    with the larger ``doc_id``, or further down in the same document, repeats the other. Lines
    without words never repeat one. Documents without repeated lines have no row. Null texts
    have no lines, and rows without an id take no part. Rows with one ``doc_id`` count as one
    document: lines at the same place in them don't repeat each other.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ranks, heavy = word_ranks(texts)
    lines = stored(describe_lines(texts, ranks, percent), "lines")
    same = ["f1", "f2", "n"]  # sorts decide on the first: it differs most
    firsts = stored(lines.groupBy(*same).agg(F.min(F.struct("doc_id", "line")).alias("first"), *[
        F.first(c).alias(c) for c in ("short", "wide", "lead")]), "first-lines")
    keyed = firsts.select(F.col("f1").alias("id"), "n", "short", "wide", F.posexplode("lead").alias("place", "key"))
    common = F.call_function("shiftrightunsigned", "key", F.lit(16)) >= heavy
    parts = keyed.where(~common).withColumn("part", F.xxhash64("key")).unionByName(shared_groups(keyed.where(common), "key", "id"))
    near = compare_parts(parts.drop("key"), lambda t: close_lines(t, percent), "a long, b long", order="n")
    clusters = components(near)
    members = clusters.select("id", "component").unionAll(clusters.select("component", "component")).distinct()
    parts = shared_groups(members, "component", "id").select("part", "id")
    places = stored(parts.join(firsts.select(F.col("f1").alias("id"), "first.*"), "id").groupBy("doc_id").agg(
        F.collect_list(F.struct("line", "part", "id")).alias("wanted")), "close-lines")  # no more than a document's lines
    sent = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds, row, _ = line_sets(batch.column("text"), sent.value)
            first = np.searchsorted(row, np.arange(batch.num_rows))
            found = [(doc, w["line"], w["part"], w["id"], words[bounds[at]:bounds[at + 1]].view(np.int64))
                     for doc, start, wanted in zip(batch.column("doc_id").to_pylist(), first, batch.column("wanted").to_pylist())
                     for w in wanted for at in [start + w["line"]]
                     if at < len(row) and row[at] == row[start]]
            columns = list(zip(*found)) or [[]] * 5
            yield pa.record_batch([*[pa.array(c, pa.int64()) for c in columns[:4]], pa.array(list(columns[4]), pa.list_(pa.int64()))],
                                  ["doc_id", "line", "part", "id", "words"])

    sets = texts.join(places, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        run, "doc_id long, line long, part long, id long, words array<long>")
    later = compare_parts(sets, lambda t: later_lines(t, percent), "doc_id long, line long").distinct()
    judged = firsts.select(*same, "first").join(later.select(F.struct("doc_id", "line").alias("first"), F.lit(True).alias("later")), "first", "left")
    place = F.struct("doc_id", "line")
    repeated = lines.select("doc_id", "line", *same).join(judged, same).where(F.col("later") | (place != F.col("first")))
    return repeated.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def drop_repeated_lines(documents: DataFrame, **options: int) -> DataFrame:
    """Documents without their repeated lines; those of which no word is left are dropped.

    Texts that were null or blank before stay as they are.
    """
    repeated = repeated_lines(documents, **options).select(F.col("doc_id").alias("_repeated_id"), F.col("lines").alias("_repeated_lines"))
    joined = documents.join(repeated, documents["doc_id"] == repeated["_repeated_id"], "left")
    split = F.split(documents["text"], "\n")
    kept = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(split).cast("long") - 1), F.col("_repeated_lines"))
    text = F.when(F.col("_repeated_lines").isNull(), documents["text"]).otherwise(
        F.get(F.transform(F.array(split), lambda lines: F.array_join(F.transform(kept, lambda i: F.get(lines, i.cast("int"))), "\n")), F.lit(0)))
    left = F.col("_repeated_lines").isNull() | text.rlike("[^\\x20\\x09-\\x0D]")
    return joined.where(left).select(*[text.alias("text") if c == "text" else documents[c] for c in documents.columns])
