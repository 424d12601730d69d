"""Token counts of whole texts: batches of even byte size go to the tokenizer's library, and only lengths come back."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from varweave.llm.wordhash import chunks

BATCH_BYTES = 1 << 20
PART_CHARS = 1 << 15
#: No token of a vocabulary that splits at spaces reaches over a single space between two other characters.
SAFE = re.compile(r"(?<=\S) (?=\S)")


def safe_parts(text: str, size: int = PART_CHARS) -> list[str]:
    """Cut a text before single spaces into parts of about `size` characters whose token counts add up to the text's."""
    parts, start = [], 0
    while len(text) - start > size and (cut := SAFE.search(text, start + size)):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of each text (null: empty).

    `tokenizer` is a .json file of the tokenizers library or a .model file of
    sentencepiece.  No special tokens are added; their strings within a text
    are treated as the library does by default.
    """

    def lengths() -> Callable[[list[str]], list[int]]:
        if tokenizer.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer)
            return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        library = Tokenizer.from_file(tokenizer)
        library.no_truncation()
        library.no_padding()

        def count(texts: list[str]) -> np.ndarray:
            parts = [safe_parts(t) for t in texts]
            found = [len(x) for x in library.encode_batch([p for own in parts for p in own], add_special_tokens=False)]
            return np.add.reduceat(found, np.cumsum([0, *map(len, parts[:-1])]))

        return count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = lengths()
        for whole in batches:
            for batch in chunks(whole, max_bytes=BATCH_BYTES):
                texts = [t or "" for t in batch["text"].to_pylist()]
                n = np.asarray(count(texts), np.int64)
                size = np.array([len(t.encode()) for t in texts], np.int64)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size), pa.array(n), pa.array(n > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
