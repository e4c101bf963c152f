"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Scores are inner products of vectors rounded down to 256ths, so they are exact integers.
Blocks of anchors meet blocks of rows twice.  The first time gives each anchor's
positives, its best rows of the same label.  The second time each block passes on only its
best rows of other labels within the window below each positive.  Both kinds are then
shuffled by anchor and sorted by falling score: a positive opens its window before the
stream reaches the first negative in it, so a task holds a few open windows and never an
anchor's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.vectors import met, usable
from encore.sources.store import materialize

SCALE = 256
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 1024
STEP_ANCHORS = 128
EXACT = float(1 << 53)  # doubles hold all integers up to here

SCORED = "anchor_id long, score long, vec_id long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Rule:
    """How many positives an anchor has, how many negatives each of them gets, and in which
    range of percents of the positive's score they lie."""

    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95

    def window(self, score: int) -> tuple[int, int]:
        """Lowest and highest score of a negative; the window below a negative score is empty."""
        return -(-self.least * score // 100), self.most * score // 100


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of integers, given as doubles."""
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
    if largest < EXACT:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores among some rows; ties go to the smaller id."""
    if len(among) > k:
        among = among[scores[among] >= -np.partition(-scores[among], k - 1)[k - 1]]
    return among[np.lexsort((ids[among], -scores[among]))[:k]]


def _chosen(batches: Iterable[pa.RecordBatch], choose: Callable[..., np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Anchor, score and id of the rows that ``choose`` picks for every anchor of a block."""
    for batch in batches:
        for i in range(len(batch)):
            block = {name: np.asarray(batch.column(name)[i].values) for name in batch.schema.names}
            ids, anchor_ids = block["vec_id"], block["anchor_id"]
            rows = np.floor(block["embedding"].astype(np.float64) * SCALE).reshape(len(ids), -1)
            anchors = np.floor(block["anchor"].astype(np.float64) * SCALE).reshape(len(anchor_ids), -1)
            windows = block["scores"].reshape(len(anchor_ids), -1) if "scores" in block else [()] * len(anchor_ids)
            for start in range(0, len(anchors), STEP_ANCHORS):
                step = _scores(anchors[start : start + STEP_ANCHORS], rows)
                found = []
                for k, scores in enumerate(step, start):
                    same = block["label"] == block["anchor_label"][k]
                    at = choose(scores, ids, np.flatnonzero(same & (ids != anchor_ids[k])), ~same, windows[k])
                    found.append((np.full(len(at), anchor_ids[k]), scores[at], ids[at]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["anchor_id", "score", "vec_id"])


def _in_windows(rule: Rule, scores: np.ndarray, ids: np.ndarray, others: np.ndarray, positives: np.ndarray) -> np.ndarray:
    found = [np.zeros(0, np.int64)]
    for low, high in {rule.window(p) for p in positives.tolist()}:
        if low <= high:
            found.append(_best(scores, ids, np.flatnonzero(others & (scores >= low) & (scores <= high)), rule.negatives))
    return np.unique(np.concatenate(found))


def _streamed(batches: Iterable[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """Negatives of each positive, from entries sorted by anchor, falling score, positives first, and id."""
    anchor, windows = None, []
    for batch in batches:
        found = []
        for anchor_id, score, negative, vec_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if not negative:
                windows.append([vec_id, score, *rule.window(score), 0])
                continue
            for window in windows:
                positive_id, positive_score, low, high, given = window
                if low <= score <= high and given < rule.negatives:
                    window[4] += 1
                    found.append((anchor_id, positive_id, given + 1, vec_id, positive_score, score))
        columns = zip(*found, strict=True) if found else [()] * len(_MINED)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _MINED, strict=True)], schema=_MINED)


_MINED = pa.schema([(c.split()[0], pa.int32() if c.endswith("int") else pa.int64()) for c in MINED.split(", ")])


def mine(rows: DataFrame, anchors: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Negatives of every anchor and positive, best first: the columns of ``MINED``.

    Both tables have vec_id, label and embedding; an anchor is not its own positive.  Rows
    with a null vec_id or label, or a vector that ``vectors.usable`` refuses, take no part.
    Repeated rows each count; of anchors with one vec_id the least takes part.  Ties go to
    the smaller vec_id.
    """
    columns = ("vec_id", "label", "embedding")
    rows = usable(rows.where("vec_id is not null and label is not null").select(*columns))
    anchors = anchors.where("vec_id is not null and label is not null").groupBy(F.col("vec_id").alias("anchor_id"))
    anchors = usable(anchors.agg(F.min(F.struct("label", "embedding")).alias("a")).select("anchor_id", F.col("a.label").alias("anchor_label"), "a.embedding"))
    anchors = anchors.withColumnRenamed("embedding", "anchor")

    def positives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _chosen(batches, lambda scores, ids, same, others, _: _best(scores, ids, same, rule.positives))

    def negatives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _chosen(batches, lambda scores, ids, same, others, known: _in_windows(rule, scores, ids, others, known))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = met(rows, anchors, BLOCK_ROWS, BLOCK_ANCHORS).mapInArrow(positives, SCORED)
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= rule.positives).drop("place")
    found = materialize(found, "positives")  # written once: three later steps read them
    scores = found.groupBy("anchor_id").agg(F.collect_list("score").alias("scores"))
    # One length for all, so that blocks of them are matrices: the last score repeats.
    scores = scores.withColumn("scores", F.slice(F.concat("scores", F.array_repeat(F.element_at("scores", -1), rule.positives)), 1, rule.positives))
    near = met(rows, anchors.join(scores, "anchor_id"), BLOCK_ROWS, BLOCK_ANCHORS).mapInArrow(negatives, SCORED)

    entries = found.withColumn("negative", F.lit(False)).union(near.withColumn("negative", F.lit(True)))
    entries = entries.select("anchor_id", "score", "negative", "vec_id").repartition("anchor_id")
    entries = entries.sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    return entries.mapInArrow(lambda b: _streamed(b, rule), MINED)
