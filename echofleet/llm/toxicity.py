"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is the average embedding of its words' character n-grams, so a
misspelt word that was never seen still shares most of its vectors with the
word it stands for. Embeddings and softmax are trained together with numpy on
a bounded sample of labelled documents; scoring needs one table look-up per
n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echofleet.llm.words import ALPHANUMERIC, LOWER, row_groups, text_bytes
from echofleet.session import ship_package

#: Bytes in a subword, word ends included.
SUBWORDS = (3, 4, 5)
#: Hash buckets that share a vector.
BUCKETS = 1 << 18
#: Labelled documents trained on at most.
TRAINING_ROWS = 5000


def _subwords(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of rows: first row, bucket of every subword, number of subwords per row."""
    data, offsets = text_bytes(column)
    for i, j in row_groups(offsets, 1 << 20):
        low = LOWER[data[offsets[i] : offsets[j]]]
        at = offsets[i : j + 1] - offsets[i]
        word = ALPHANUMERIC[low]
        keep = word.copy()
        keep[1:] |= word[:-1]  # one gap after each word
        keep[at[:-1][at[:-1] < at[-1]]] = True
        text = np.where(word, low, 32)[keep].astype(np.uint64)
        row = np.searchsorted(np.flatnonzero(keep), at)
        gaps = np.concatenate([[0], np.cumsum(text == 32)])
        owner = np.repeat(np.arange(j - i), np.diff(row))
        buckets, owners = [], []
        packed = text.copy()
        for size in range(2, max(SUBWORDS) + 1):
            packed = packed[:-1] | (text[size - 1 :] << np.uint64(8 * (size - 1))) if len(packed) else packed
            if size in SUBWORDS and len(packed):
                n = len(packed)
                whole = (gaps[size - 1 : size - 1 + n] == gaps[1 : 1 + n]) & (owner[:n] == owner[size - 1 :])
                mixed = (packed[whole] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
                buckets.append((mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64))
                owners.append(owner[:n][whole])
        bucket = np.concatenate([np.empty(0, np.int64), *buckets])
        owner = np.concatenate([np.empty(0, np.int64), *owners])
        order = np.argsort(owner, kind="stable")
        yield i, bucket[order], np.bincount(owner, minlength=j - i)


@dataclass
class ToxicityModel:
    """``table`` holds each bucket's embedding times the softmax weights: all that scoring needs."""

    table: np.ndarray
    bias: float

    def score(self, bucket: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(self.table[bucket], dtype=np.float64)])
        ends = np.cumsum(sizes)
        margin = (sums[ends] - sums[ends - sizes]) / np.maximum(1, sizes) + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's distinct buckets and their share of its subwords."""
    for batch in batches:
        rows = []
        for _, bucket, sizes in _subwords(batch.column("text")):
            for part in np.split(bucket, np.cumsum(sizes)[:-1]):
                kinds, n = np.unique(part, return_counts=True)
                rows.append((kinds.astype(np.int32), (n / max(1, len(part))).astype(np.float32)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array([k for k, _ in rows], pa.list_(pa.int32())), pa.array([n for _, n in rows], pa.list_(pa.float32()))],
            ["label", "buckets", "shares"])


def train(label: np.ndarray, buckets: np.ndarray, shares: np.ndarray, sizes: np.ndarray, width: int = 8,
          steps: int = 100, rate: float = 0.1, scale: float = 50.0, decay: float = 1e-5, seed: int = 5) -> ToxicityModel:
    """Fit embeddings and softmax together by Adam on the whole sample.

    ``scale`` multiplies the average, which would otherwise be tiny for a few
    toxic words in a long text. With two classes, only the difference of their
    softmax weights reaches the loss, so one slope serves both.
    """
    draw = np.random.default_rng(seed)
    values = {"vectors": draw.normal(0, 0.1, (BUCKETS, width)).astype(np.float32),
              "weights": draw.normal(0, 0.5, (width, 2)).astype(np.float32), "bias": np.zeros(2, np.float32)}
    values["vectors"][np.bincount(buckets, minlength=BUCKETS) == 0] = 0
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in values.items()}
    ends = np.concatenate([[0], np.cumsum(sizes)])
    parts = [(slice(ends[i], ends[min(i + 250, len(label))]), np.repeat(np.arange(len(part := sizes[i : i + 250])), part), label[i : i + 250])
             for i in range(0, len(label), 250)]
    sides = np.array([-1, 1], np.float32)
    for step in range(1, steps + 1):
        towards = values["weights"] @ sides
        table = scale * (values["vectors"] @ towards)
        pull, lean = np.zeros(BUCKETS), 0.0
        for span, owner, truth in parts:
            own, share = buckets[span], shares[span]
            margin = np.bincount(owner, share * table[own], len(truth)) + values["bias"] @ sides
            error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - truth) / len(label)
            pull += np.bincount(own, share * error[owner], BUCKETS)
            lean += error.sum()
        pull *= scale
        slopes = {"vectors": pull[:, None] * towards + decay * values["vectors"],
                  "weights": np.outer(pull @ values["vectors"], sides), "bias": lean * sides}
        for k, slope in slopes.items():
            mean, square = moments[k]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            values[k] -= (rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return ToxicityModel((scale * (values["vectors"] @ values["weights"] @ sides)).astype(np.float32), float(values["bias"] @ sides))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from documents (doc_id, text) and labels (doc_id, toxic).

    At most about ``rows`` labelled documents are used, picked by a hash of
    their id. Null labels are left out; an id labelled twice counts as toxic
    if either label says so. Without labels every score is 0.5 or less.
    """
    ship_package(docs.sparkSession)
    labels = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    share = labels.count() / rows
    picked = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 / max(1.0, share))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.col("label").cast("double"), "text")
    parts = sample.mapInArrow(_sparse, "label double, buckets array<int>, shares array<float>").toArrow()
    if not parts.num_rows:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -1.0)
    flat = lambda name: parts.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    sizes = pa.compute.list_value_length(parts.column("buckets")).to_numpy()
    return train(parts.column("label").to_numpy(), flat("buckets"), flat("shares"), sizes)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score. Null, empty and wordless texts get the model's base score."""
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [known.value.score(bucket, sizes) for _, bucket, sizes in _subwords(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate([np.empty(0), *parts]))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"doc_id {kind}, score double")
