"""Quality classifier: hashed subword vectors, averaged per document, under a softmax.

Every word and every run of four bytes of a text picks a learned vector by its hash. A document
is the mean of its vectors; a softmax over two classes turns it into a score. Vectors and output
weights are learned together by stochastic gradient descent. A trained model is one number per
hash, of fixed size, which tasks gather and average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.words import FIRST, PIECE_BYTES, as_bytes, word_hashes
from vitrine.sources.tables import read_source

HASH_BITS = 15
REPEATED = 2 << HASH_BITS
SLOTS = REPEATED + 1


@dataclass(frozen=True)
class QualityModel:
    """``margins``: how much each hashed feature speaks for the better class; ``bias``: the rest."""

    margins: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total, count = 0.0, 0
        for slots in feature_slots(text):
            total += float(self.margins[slots].sum(dtype=np.float64))
            count += len(slots)
        return float(1 / (1 + np.exp(-np.clip(total / max(count, 1) + self.bias, -30, 30))))


def feature_slots(text: str | None) -> Iterator[np.ndarray]:
    """Slots of the words, then of the four-byte runs, piece by piece so that long texts fit.

    A word that repeats the one before it has a slot of its own, whatever the word.
    """
    data = as_bytes(text)
    for start in range(0, len(data), PIECE_BYTES):
        piece = data[start:start + PIECE_BYTES]
        words = word_hashes(piece)
        slots = (words >> np.uint64(64 - HASH_BITS)).astype(np.int32)
        slots[1:][words[1:] == words[:-1]] = REPEATED
        yield slots
        padded = np.frombuffer(b" " + piece + b"   ", np.uint8)
        for phase in range(4):
            runs = padded[phase:phase + (len(padded) - phase) // 4 * 4].view("<u4")
            hashed = runs * np.uint32(FIRST & 0xFFFFFFFF) >> np.uint32(32 - HASH_BITS)
            yield hashed.astype(np.int32) + (1 << HASH_BITS)


def feature_shares(text: str | None, most: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of a text, or the ``most`` frequent ones, and the share each has among its features."""
    counts = np.zeros(SLOTS, np.int64)
    for slots in feature_slots(text):
        counts += np.bincount(slots, minlength=SLOTS)
    used = np.flatnonzero(counts)
    if len(used) > most:
        used = np.sort(used[np.argsort(-counts[used], kind="stable")[:most]])
    return used.astype(np.int32), (counts[used] / max(counts.sum(), 1)).astype(np.float32)


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, rows: int, slots: int = 4096) -> pd.DataFrame:
    """Slot shares of at most ``rows`` labelled documents, picked by a hash of their id.

    Only shares leave the tasks: whole texts are counted, and the ``slots`` most frequent slots of
    each are kept, 8 bytes a slot. A labelled id counts once, however many rows have it; repeated
    labels of an id give the greatest.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def shares(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [feature_shares(text, slots) for text in frame.text]
            yield pd.DataFrame({"doc_id": frame.doc_id, "label": frame.label, "slots": [x[0].tobytes() for x in found],
                                "shares": [x[1].tobytes() for x in found]})

    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = picked.mapInPandas(shares, "doc_id long, label int, slots binary, shares binary")
    once = found.groupBy("doc_id", "label").agg(F.min(F.struct("slots", "shares")).alias("one")).select("doc_id", "label", "one.*")
    return once.toPandas().sort_values("doc_id").reset_index(drop=True)


def gradients(vectors: np.ndarray, shares: np.ndarray, weights: np.ndarray, bias: np.ndarray, label: int) -> tuple[np.ndarray, ...]:
    """How the cross-entropy of one document changes with its slots' ``vectors``, with ``weights`` and with ``bias``."""
    mean = shares @ vectors
    logits = mean @ weights + bias
    error = np.exp(logits - logits.max())
    error /= error.sum()
    error[label] -= 1
    return shares[:, None] * (weights @ error), np.outer(mean, error), error


def train(samples: pd.DataFrame, size: int = 8, epochs: int = 6, rate: float = 4.0, seed: int = 7) -> QualityModel:
    """Learn vectors and softmax weights by plain stochastic gradient descent.

    Without samples every text scores one half.
    """
    if samples.empty:
        return QualityModel(np.zeros(SLOTS, np.float32), 0.0)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (SLOTS, size)).astype(np.float32)
    weights, bias = rng.normal(0, 0.3, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    rows = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.float32), int(y))
            for a, b, y in zip(samples.slots, samples.shares, samples.label)]
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for row in rng.permutation(len(rows)):
            slots, shares, label = rows[row]
            pace = rate * (1 - done / steps)
            for_vectors, for_weights, for_bias = gradients(vectors[slots], shares, weights, bias, label)
            vectors[slots] -= pace * for_vectors
            weights -= 0.1 * pace * for_weights
            bias -= 0.02 * pace * for_bias
            done += 1
    direction = weights[:, 1] - weights[:, 0]
    return QualityModel(vectors @ direction, float(bias[1] - bias[0]))


def score_documents(docs: DataFrame, model: QualityModel, output: str = "score") -> DataFrame:
    """Add each text's score in [0, 1]; a null or empty text gets what the bias alone gives."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.score(text) for text in batch], dtype="float64")

    return docs.withColumn(output, score(F.col("text")))


def held_out() -> F.Column:
    """A quarter of the documents, by id, from which no label is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fitted_model(docs: DataFrame, labels: DataFrame, rows: int = 6000) -> QualityModel:
    """A model of ``labels.quality``, learned from at most ``rows`` documents outside the held-out quarter."""
    return train(labelled_features(docs, labels.where(~held_out()), "quality", rows))


def document_quality(spark: SparkSession, source_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score and class of every document; one row per row of the table."""
    docs = read_source(spark, source_dir, "documents", ["doc_id", "text"])
    model = fitted_model(docs, read_source(spark, source_dir, "labels"))
    return (score_documents(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
