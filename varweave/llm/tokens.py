"""Token ids of whole texts, from a tokenizer file, and their places in one long stream of ids."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from varweave.llm.wordhash import chunks

#: The split pattern of byte-level BPE vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters that both libraries surely class alike; texts with others go through the tokenizer file's own library.
UNUSUAL = re.compile("[^\t\n\r\x20-\x7e\xa1-ɏ‐-‧]")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class IdEncoder:
    """Ids of a text as the `tokenizers` library gives them, without added special tokens.

    For a plain byte-level BPE file, common texts take tiktoken's faster
    merge loop over the same vocabulary, which gives the same ids.
    """

    def __init__(self, path: str):
        self.path, self.library = path, None
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.fast = self._fast(spec)

    def _fast(self, spec: dict) -> tiktoken.Encoding | None:
        split, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or model["type"] != "BPE":
            return None
        # printable bytes stand for themselves in the file, the others for the characters from 256 on
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        ids = {t: i for t, i in model["vocab"].items() if t not in self.added}
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            return None  # ids don't rank the merges
        return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks={bytes(byte[c] for c in t): i for t, i in ids.items()}, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if self.fast is None or UNUSUAL.search(text) or any(t in text for t in self.added):
            self.library = self.library or Tokenizer.from_file(self.path)  # slow to load, and rarely needed
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


@functools.cache
def kept_encoder(path: str) -> IdEncoder:
    """The encoder of a file, loaded once and kept for the later tasks of the same Python worker."""
    return IdEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of each text (null: empty) with `end_id` after them, in the order in which the tasks read the rows.

    Columns: part (number of the task), at (ids of the same task before this
    document), doc_id, n_tokens, and ids as little-endian unsigned 32-bit
    integers.  `at` holds only for this very run: write the result before use.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = kept_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in chunks(whole):
                ids = [np.r_[encoder.encode(t or ""), end_id].astype("<u4").tobytes() for t in batch["text"].to_pylist()]
                n = np.array([len(x) // 4 for x in ids], np.int64)
                before = at + np.cumsum(n) - n
                at += int(n.sum())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), part, np.int32)), pa.array(before), batch["doc_id"], pa.array(n), pa.array(ids, pa.binary())], ["part", "at", "doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "part int, at long, doc_id long, n_tokens long, ids binary")


def with_stream_start(rows: DataFrame, tokens: str = "n_tokens") -> DataFrame:
    """Turn `at`, counted within each part, into `start`, counted over all parts in order.

    The parts' totals are one row per task, so their running sum and their broadcast are small at any input size.
    """
    totals = rows.groupBy("part").agg(F.sum(tokens).alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    return rows.join(F.broadcast(totals.select("part", before.alias("before"))), "part").withColumn("start", F.col("before") + F.col("at")).drop("before", "at")
