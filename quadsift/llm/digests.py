"""SHA-256 of long lists of texts, one running digest at a time."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from quadsift.llm.common import schema_with


def run_digests(rows: DataFrame, key: str, text: str, separator: str) -> DataFrame:
    """``key`` and ``sha256``: digest of the texts of each key, joined by ``separator``, as lowercase hex.

    The rows of a key must lie in one partition, side by side and in order.  They
    are read as a stream, so a key may have any number of them.  Null texts count as empty.
    """
    between = separator.encode()

    def told(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())], [key, "sha256"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, kind = None, None, None
        for batch in batches:
            kind, done = batch[key].type, []
            for k, own in groupby(zip(batch[key].to_pylist(), batch[text].to_pylist()), itemgetter(0)):
                joined = between.join((t or "").encode() for _, t in own)
                if digest is not None and k == now:
                    digest.update(between + joined)
                    continue
                if digest is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = k, hashlib.sha256(joined)
            yield told(done, kind)
        if digest is not None:
            yield told([(now, digest.hexdigest())], kind)

    return rows.select(key, text).mapInArrow(run, schema_with(rows.select(key), "sha256 string"))
