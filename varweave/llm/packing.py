"""Packing: all documents' ids form one stream, which is cut into sequences of a fixed length.

The stream's order is that in which the tasks read the rows.  One pass encodes
the texts and counts ids per task; running sums over the tasks' totals then
give every document its place in the stream, and a second pass cuts it where
a sequence ends.  Only the very last sequence is shorter than the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from varweave.llm.tokens import encode_documents, with_stream_start
from varweave.session import materialize


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """One row per piece, a run of one document's ids within one sequence.

    doc_id, start (its document's ids before it), length, doc_tokens (with the
    end id), sequence_id, offset (its place in the sequence) and ids
    (little-endian unsigned 32-bit).  A null or empty text is the end id alone.
    """
    stream = with_stream_start(materialize(encode_documents(docs, tokenizer, end_id), "token-stream"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            pieces = []
            for doc_id, start, n, ids in zip(*(batch[c].to_pylist() for c in ("doc_id", "start", "n_tokens", "ids")), strict=True):
                at = 0
                while at < n:
                    sequence, offset = divmod(start + at, length)
                    size = min(length - offset, n - at)
                    pieces.append((doc_id, at, size, n, sequence, offset, ids[4 * at : 4 * (at + size)]))
                    at += size
            types = [pa.int64()] * 6 + [pa.binary()]
            columns = zip(*pieces, strict=True) if pieces else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return stream.select("doc_id", "start", "n_tokens", "ids").mapInArrow(cut, schema)
