"""Quality classifier: a linear hinge-loss model over n-gram indicators scaled by class log-count ratios.

Each text becomes the set of its byte n-grams of lengths 1 to 4, and of its
runs of four marks that tell whether a word repeats the word before it, all
hashed to a fixed number of features.  Over all labelled texts, Spark counts in how many
texts of either class a feature occurs; the logarithm of the smoothed ratio
is the feature's scale.  Dual coordinate descent then fits a support vector
machine on the scaled indicators of a bounded sample of labelled texts, and
every text is scored from the one weight vector.  Texts meet their labels once,
for the counts; the sample is drawn from the labels and found by a scan.

Null and empty texts hold no n-gram and get the score of the bias alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varweave.llm.wordhash import Words, chunks, raw_bytes

FEATURE_BITS = 16
ORDERS = (1, 2, 3, 4)


def features(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Sorted distinct feature numbers of one text's bytes and word hashes."""
    seen = np.zeros(1 << FEATURE_BITS, bool)
    repeats = (words[1:] == words[:-1]).astype(np.int64)
    if len(repeats) > 3:
        seen[repeats[3:] + 2 * repeats[2:-1] + 4 * repeats[1:-2] + 8 * repeats[:-3]] = True
    code = np.zeros(len(data), np.uint32)
    wide = data.astype(np.uint32)
    for n in ORDERS:
        if len(data) < n:
            break
        code = (code[: len(data) - n + 1] << np.uint32(8)) | wide[n - 1 :]
        seen[((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)] = True
    return np.flatnonzero(seen)


def _features(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    data, at = raw_bytes(batch["text"])
    words = Words(batch["text"])
    for i in range(batch.num_rows):
        yield features(data[at[i] : at[i + 1]], words.hashes[words.first[i] : words.first[i + 1]])


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, from 0 to 1: how likely a text is of the good class."""
        weights, bias, slope = self.weights, self.bias, self.slope
        rest = [c for c in docs.columns if c not in ("text", "score")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in chunks(whole):
                    margins = []
                    for on in _features(batch):
                        margins.append(weights[on].sum() / np.sqrt(max(1, len(on))) + bias)
                    score = 1 / (1 + np.exp(-slope * np.array(margins, dtype=float)))
                    columns = [batch[c] for c in ["text", *rest]]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(score)], ["text", *rest, "score"])

        plain = docs.select("text", *rest)
        return plain.mapInArrow(run, plain.withColumn("score", F.lit(0.0)).schema)


def log_count_ratios(labelled: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Per feature, the log ratio of its share of good and of bad texts, counted over all of `labelled`.

    Each task adds up its own texts, so at most one row per feature and task is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << FEATURE_BITS), np.int64)
        texts = np.zeros(2, np.int64)
        for whole in batches:
            for batch in chunks(whole):
                for on, label in zip(_features(batch), batch["label"].to_pylist(), strict=True):
                    total[label, on] += 1
                    texts[label] += 1
        on = np.flatnonzero(total.any(axis=0))
        rows = [np.r_[-1, on], np.r_[texts[0], total[0, on]], np.r_[texts[1], total[1, on]]]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in rows], ["feature", "bad", "good"])

    counted = labelled.select("text", "label").mapInArrow(count, "feature long, bad long, good long")
    rows = counted.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    texts = rows[rows.feature < 0]
    rows = rows[rows.feature >= 0]
    bad, good = np.full(1 << FEATURE_BITS, smoothing), np.full(1 << FEATURE_BITS, smoothing)
    bad[rows.feature], good[rows.feature] = rows.bad + smoothing, rows.good + smoothing
    return np.log(good / (texts.good.sum() + 2 * smoothing)) - np.log(bad / (texts.bad.sum() + 2 * smoothing))


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: np.ndarray, size: int, passes: int = 30, seed: int = 7) -> np.ndarray:
    """Weights minimising |w|^2 / 2 + sum of cost * max(0, 1 - sign * w.x), one dual variable at a time."""
    weights, alpha = np.zeros(size), np.zeros(len(rows))
    norms = np.array([float(v @ v) for v in values])
    order = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            if not norms[i]:
                continue
            slack = signs[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slack / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * signs[i] * values[i]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-4:
            break
    return weights


def _sample(docs: DataFrame, labels: DataFrame, rows: int) -> list[tuple[int, np.ndarray]]:
    """(label, features) of the different texts among `rows` labelled ones of each class, drawn by a hash of their ids."""
    drawn = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]

    def indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole):
                # a bit for each feature, at most 8 KB a text
                on = [zlib.compress(np.packbits(np.bincount(x, minlength=1 << FEATURE_BITS).astype(bool))) for x in _features(batch)]
                yield pa.RecordBatch.from_arrays([batch["label"], pa.array(on, pa.binary())], ["label", "features"])

    found = docs.join(F.broadcast(drawn[0].unionAll(drawn[1])), "doc_id").select("text", "label").mapInArrow(indicators, "label int, features binary")
    texts = sorted({(r.label, r.features) for r in found.toLocalIterator()})
    return [(label, np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(on), np.uint8))).astype(np.int32)) for label, on in texts]


def fit_quality(docs: DataFrame, labels: DataFrame, max_fit_rows: int = 3000, cost: float = 1.0) -> QualityModel:
    """Fit on the texts of `docs` (doc_id, text) that `labels` (doc_id, label) calls good (1) or bad (0).

    Log-count ratios cover every labelled text.  The support vector machine is
    fitted on the different texts among at most `max_fit_rows` of each class.
    Labels other than 0 and 1, or without a document, are left out.  Without
    texts of both classes every score is 0.5.
    """
    docs = docs.select("doc_id", "text")
    labels = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    # labels grow with the documents: both are dealt by id, at every size alike
    ratios = log_count_ratios(docs.join(labels.hint("merge"), "doc_id"))
    found = _sample(docs, labels, max_fit_rows)
    signs = np.array([2.0 * label - 1 for label, _ in found])
    if len(set(signs)) < 2:
        return QualityModel(np.zeros(1 << FEATURE_BITS), 0.0, 1.0)
    bias_at = len(ratios)
    # all texts' features, and a constant one for each, in one array
    size = np.array([len(on) + 1 for _, on in found])
    rows = np.concatenate([np.append(on, np.int32(bias_at)) for _, on in found])
    values = np.append(ratios, 0)[rows].astype(np.float32) / np.repeat(np.sqrt(np.maximum(1, size - 1)), size).astype(np.float32)
    ends = np.cumsum(size)
    values[ends - 1] = 1
    rows, values = np.split(rows, ends[:-1]), np.split(values, ends[:-1])
    balance = len(found) / 2 / np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum())
    w = dual_coordinate_descent(rows, values, signs, cost * balance, bias_at + 1)
    return QualityModel(w[:-1] * ratios, float(w[-1]), 2.0)
