"""Quality rules: simple counts of every document, and a classifier trained on labelled ones.

The classifier is a logistic regression on hashed words, word pairs and runs of four
bytes.  Its margins are turned into probabilities on labelled rows held out from the
training, so that a fixed threshold means the same after every training.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import flat

BITS = 16
TRAINING_ROWS = 2400
LEAST_PROBABILITY = 0.1  # losing a clean document costs more than keeping a poor one
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, quality double, kept boolean"
)


@dataclass(frozen=True)
class Model:
    """``weights`` of word features, then of byte features; ``scale`` and ``shift`` make margins log-odds."""

    weights: np.ndarray
    scale: float
    shift: float

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * margins + self.shift, -50, 50)))


def _sums(values: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, which lie in a row and end at ``upto``."""
    counts = np.diff(upto, prepend=0)
    sums = np.zeros(len(upto), values.dtype)
    if len(values):
        # Each text is added up by itself, so its sum is the same in any company.
        sums[counts > 0] = np.add.reduceat(values, (upto - counts)[counts > 0])
    return sums


def repeated_words(hashes: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window of eight words found twice or more in it."""
    windows, ends = flat.shingles(hashes, upto, WINDOW)
    counts = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(ends)), counts)
    keys = windows ^ flat.mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    first = (np.arange(len(keys)) + text * (WINDOW - 1))[twice]  # texts with a window have seven words more
    # Texts without a window shift the words of later ones.
    lost = np.where(counts == 0, np.diff(upto, prepend=0) - (WINDOW - 1), 0)
    first += np.cumsum(lost)[text[twice]]
    change = np.bincount(first, minlength=len(hashes) + 1) - np.bincount(first + WINDOW, minlength=len(hashes) + 1)[: len(hashes) + 1]
    return _sums((np.cumsum(change)[: len(hashes)] > 0).astype(np.int64), upto)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def features(data: np.ndarray, ends: np.ndarray, hashes: np.ndarray, upto: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of all texts in a row, and where each text's end: words, word pairs, runs of bytes."""
    shift = np.uint64(64 - BITS)
    yield (hashes >> shift).astype(np.int64), upto
    pairs, pair_ends = flat.shingles(hashes, upto, 2)
    yield (pairs >> shift).astype(np.int64), pair_ends
    runs = np.zeros(len(data), np.uint32)
    for k in range(4):
        runs[: len(data) - k] |= data[k:].astype(np.uint32) << np.uint32(8 * k)
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    sizes = np.diff(ends, prepend=0)
    inside = np.arange(len(data)) + 4 <= np.repeat(ends, sizes)  # no run reaches into the next text
    yield runs[inside].astype(np.int64) + (1 << BITS), np.cumsum(np.maximum(sizes - 3, 0))


def margins(weights: np.ndarray, parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sum over the kinds of features of their mean weight in each text."""
    return sum(_sums(weights[f].astype(np.float64), e) / np.maximum(np.diff(e, prepend=0), 1) for f, e in parts)


def measures(column: pa.Array, model: Model) -> dict[str, np.ndarray]:
    data, ends = flat.texts(column)
    hashes, upto = flat.words(data, ends)
    n_words = np.diff(upto, prepend=0)
    repeats = repeated_words(hashes, upto)
    failed = (n_words < LEAST_WORDS) | (100 * repeats > MOST_REPEATED_PERCENT * n_words)
    quality = model.probability(margins(model.weights, features(data, ends, hashes, upto)))
    return {
        "n_words": n_words,
        "word_chars": _sums((~flat.SPACE[data] & ((data & 0xC0) != 0x80)).astype(np.int64), ends),
        "n_symbols": _sums(SYMBOLS[data].astype(np.int64), ends),
        "n_dup_lines": np.array([repeated_lines(t.as_py() or "") for t in column], np.int64),
        "n_repeat_words": repeats,
        "base_failed": failed,
        "quality": quality,
        "kept": ~failed & (quality >= LEAST_PROBABILITY),
    }


@dataclass(frozen=True)
class Shares:
    """Sparse table of how large a share of a text's features of its kind each feature is."""

    texts: np.ndarray
    features: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Shares:
        data, ends = flat.texts(column)
        found = []
        for numbers, upto in features(data, ends, *flat.words(data, ends)):
            counts = np.diff(upto, prepend=0)
            keys, times = np.unique(np.repeat(np.arange(len(ends)), counts) * (2 << BITS) + numbers, return_counts=True)
            texts = (keys >> (BITS + 1)).astype(np.int32)
            found.append((texts, (keys & ((2 << BITS) - 1)).astype(np.int32), (times / counts[texts]).astype(np.float32)))
        return cls(*map(np.concatenate, zip(*found, strict=True)))

    def margins(self, weights: np.ndarray, texts: int) -> np.ndarray:
        return np.bincount(self.texts, weights[self.features] * self.shares, texts)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, errors[self.texts] * self.shares, 2 << BITS)


def _fit(known: Shares, good: np.ndarray, used: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights that tell good texts from others, by full-gradient Adam steps on class-balanced log loss."""
    weights = np.zeros(2 << BITS)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    each = used * np.where(good, 0.5 / max((good & used).sum(), 1), 0.5 / max((~good & used).sum(), 1))
    for step in range(1, steps + 1):
        found = known.margins(weights, len(good))
        gradient = known.gradient(each * (1 / (1 + np.exp(-np.clip(found, -50, 50))) - good)) + 1e-7 * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        weights -= 0.5 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def _calibrate(found: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Scale and shift of the margins that fit the labels best, with labels softened as by Platt."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    center, spread = found.mean(), found.std() or 1.0
    x = np.stack([(found - center) / spread, np.ones(len(found))], axis=1)
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        line -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * line)
    return float(line[0] / spread), float(line[1] - line[0] * center / spread)


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit the classifier on at most ``rows`` labelled documents, chosen by a hash of doc_id.

    Half of them at most are of one class where the other has enough.  A fifth is held out
    for the probabilities.  Without both classes the model keeps every document.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("_good"))
    order = F.xxhash64("doc_id", F.lit(7))
    chosen = [known.where(F.col("_good") == c).orderBy(order, "doc_id").limit(rows // 2) for c in (0, 1)]
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    # Copies of a labelled doc_id would raise the bound; the smallest text stands for them.
    found = texts.groupBy("doc_id", "_good").agg(F.min("text").alias("text")).orderBy("doc_id").toArrow()
    good = np.array(found["_good"].to_pylist() or [0]) == 1
    if good.all() or not good.any():
        return Model(np.zeros(2 << BITS, np.float32), 0.0, 50.0)
    known = Shares.of(found["text"].combine_chunks())
    held = np.arange(len(good)) % 5 == 4
    weights = _fit(known, good, ~held)
    if good[held].all() or not good[held].any():
        held[:] = True
    scale, shift = _calibrate(known.margins(weights, len(good))[held], good[held])
    return Model(weights.astype(np.float32), scale, shift)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add the counts, the probability of good quality and the verdict to every document.

    A null text counts as one without words.  Columns of the same names are replaced.
    """
    documents = documents.drop(*(c.split()[0] for c in SCHEMA.split(", ")))
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.slices(batch, "text"):
                found = measures(part.column(part.schema.get_field_index("text")), sent.value)
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, found.values())], [*part.schema.names, *found])

    return documents.mapInArrow(scored, f"{own}, {SCHEMA}")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, probability of good quality and verdict of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(documents.select("doc_id", "text"), model).drop("text")
