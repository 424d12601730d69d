"""Token files with directly addressable codes: any token can be read without decoding its neighbours.

An id is split into 8-bit chunks, lowest first.  Level k holds the k-th chunk
of all ids that have one, with a bitmap that tells whether the id goes on in
the next level, and a directory of the ones before every 512th bit.  The
number of ones before an id's bit is its place in the next level.

A file set is a Parquet table with one row per block of whole documents:
part and at (place of the block), doc_ids, n_tokens (per document) and codes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varweave.llm.tokens import encode_documents, with_stream_start

BLOCK_TOKENS = 1 << 18
_RANK_BITS = 512


def encode_codes(ids: np.ndarray) -> bytes:
    """Bytes: number of levels, each level's length, then per level its chunks, bitmap and rank directory."""
    levels, values = [], ids.astype(np.uint32)
    while True:
        more = values > 255
        packed = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), _RANK_BITS), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
        ranks = (np.cumsum(blocks) - blocks).astype("<u4")
        levels.append((len(values), (values & 255).astype(np.uint8).tobytes() + packed.tobytes() + ranks.tobytes()))
        if not more.any():
            break
        values = values[more] >> np.uint32(8)
    return struct.pack(f"<{1 + len(levels)}I", len(levels), *(n for n, _ in levels)) + b"".join(x for _, x in levels)


class Codes:
    """Random access to the ids of one block."""

    def __init__(self, data: bytes):
        (count,) = struct.unpack_from("<I", data)
        lengths = struct.unpack_from(f"<{count}I", data, 4)
        self.levels, at = [], 4 + 4 * count
        for n in lengths:
            bits, ranks = -(-n // 8), -(-n // _RANK_BITS)
            chunks = np.frombuffer(data, np.uint8, n, at)
            bitmap = np.frombuffer(data, np.uint8, bits, at + n)
            self.levels.append((chunks, bitmap, np.frombuffer(data, "<u4", ranks, at + n + bits)))
            at += n + bits + 4 * ranks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        value = 0
        for k, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * k)
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            first = i // _RANK_BITS * _RANK_BITS
            before = np.unpackbits(bitmap[first >> 3 : (i >> 3) + 1], bitorder="little")[: i - first]
            i = int(ranks[i // _RANK_BITS]) + int(before.sum())
        return value

    def span(self, start: int, end: int) -> np.ndarray:
        """Ids start to end (without it): one look-up of the rank per level, then straight reads."""
        value, on, first = np.zeros(end - start, np.uint32), np.arange(end - start), start
        for k, (chunks, bitmap, ranks) in enumerate(self.levels):
            if not len(on):
                break
            value[on] |= chunks[first : first + len(on)].astype(np.uint32) << np.uint32(8 * k)
            block = first // _RANK_BITS * _RANK_BITS
            bits = np.unpackbits(bitmap[block >> 3 : (first + len(on) + 7) >> 3], bitorder="little")
            more = bits[first - block : first - block + len(on)].astype(bool)
            first = int(ranks[first // _RANK_BITS]) + int(bits[: first - block].sum())
            on = on[more]
        return value


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Write the ids of all texts (null: empty), each followed by `end_id`, in ascending doc_id order.

    Rows without an id come first; rows that share one follow each other in the order of their text hashes.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            codes = encode_codes(np.concatenate([np.frombuffer(r[3], "<u4") for r in held]))
            columns = [[held[0][0]], [held[0][1]], [[r[2] for r in held]], [[len(r[3]) // 4 for r in held]], [codes]]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["part", "at", "doc_ids", "n_tokens", "codes"])

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("part", "at", "doc_id", "ids")), strict=True):
                held.append(row)
                size += len(row[3]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    coded = encode_documents(ordered, tokenizer, end_id).mapInArrow(blocks, "part int, at long, doc_ids array<long>, n_tokens array<long>, codes binary")
    coded.write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit) of each document."""
    blocks = spark.read.parquet(path).withColumn("total", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, counts, codes in zip(*(batch[c].to_pylist() for c in ("start", "doc_ids", "n_tokens", "codes")), strict=True):
                block = Codes(codes)
                ends = np.cumsum(counts)
                ids = [block.span(e - n, e).astype("<u4").tobytes() for e, n in zip(ends, counts, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(start + ends - counts), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return with_stream_start(blocks, "total").select("start", "doc_ids", "n_tokens", "codes").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
