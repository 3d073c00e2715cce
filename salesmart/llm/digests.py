"""SHA-256 of long texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_sha256(rows: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """``key, sha256``: digest of each key's texts, joined by ``separator`` in their order.

    Texts are read as a stream, so that a key of any size needs no memory.
    """
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, found = [], []
            for k, t in zip(batch.column(key).to_pylist(), batch.column(text).to_pylist()):
                if digest is None or k != current:
                    if digest is not None:
                        keys.append(current)
                        found.append(digest.hexdigest())
                    current, digest = k, hashlib.sha256()
                else:
                    digest.update(between)
                digest.update(t.encode())
            yield pa.record_batch([pa.array(keys, batch.schema.field(key).type), pa.array(found, pa.string())], [key, "sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([current], batch.schema.field(key).type), pa.array([digest.hexdigest()])], [key, "sha256"])

    return (rows.select(key, order, text).repartition(key).sortWithinPartitions(key, order)
            .mapInArrow(run, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string"))
