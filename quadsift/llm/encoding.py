"""Token ids of documents, and texts of token ids, as columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quadsift.llm.byte_bpe import ByteBpe, token_bytes
from quadsift.llm.common import schema_with
from quadsift.llm.texts import slices

# Rows decoded at once.
ROWS = 500


def _texts(tokens: pa.Array, ids: pa.Array, sizes: np.ndarray) -> pa.Array:
    """The text of each run of ``sizes`` ids; bytes that are not UTF-8 become U+FFFD."""
    found = pc.take(tokens, ids)
    ends = np.frombuffer(found.buffers()[1], np.int64)[np.append(0, np.cumsum(sizes))].tolist()
    data = found.buffers()[2]
    data = data.to_pybytes() if data else b""
    return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string())


def with_token_ids(docs: DataFrame, vocabulary: str, column: str = "text", output: str = "token_ids",
                   decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``column``, exactly as the vocabulary's merge rules give them.

    ``decoded`` names a further column for what the ids decode to, to compare
    it with the text.  A null or empty text has no ids (an empty array).
    Columns already named so are replaced; all others are kept.
    """
    rest = docs.drop(output, decoded) if decoded else docs.drop(output)
    added = f"`{output}` array<int>" + (f", `{decoded}` string" if decoded else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.of(vocabulary)
        for batch in slices(batches, column):
            ids, begin = bpe.encode(batch[column])
            ids = pa.array(ids.astype(np.int32))
            new = [pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), ids)]
            if decoded:
                new.append(_texts(bpe.tokens, ids, np.diff(begin)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, output, decoded][:batch.num_columns + len(new)])

    return rest.mapInArrow(run, schema_with(rest, added))


def with_decoded_text(rows: DataFrame, vocabulary: str, column: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``rows`` with the text that the ids in ``column`` stand for, special tokens included.

    Bytes that are not UTF-8, as cut sequences may have at their ends, become
    U+FFFD.  No ids, or null, give an empty text.
    """
    rest = rows.drop(output)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_bytes(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                sizes = part[column].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = _texts(known, part[column].flatten(), sizes)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, output])

    return rest.mapInArrow(run, schema_with(rest, f"`{output}` string"))
