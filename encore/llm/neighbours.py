"""Nearest neighbours by inner product, through an index of binary codes.

Codes are the signs of the vectors after rotations that are learned so as to lose little.
The index cuts a code into substrings and keeps, for every value of every substring, the
rows near it.  A code within a radius of the query's has some substring within the
radius' share of that substring (pigeonhole), so probing all substrings finds every such
code.  The rows found are then ranked by their vectors.

Rows are indexed in blocks, and blocks of queries meet blocks of rows, so no task holds
more than two blocks at any size of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 8192
BITS = 256
SUBSTRING = 8
SUBSTRINGS = BITS // SUBSTRING
BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048
WITHIN_RADIUS = 0.97
NEAREST = 20

BLOCK = "ids binary, vectors binary"
FOUND = "query_id long, found array<struct<score:double,vec_id:long>>"


@dataclass(frozen=True)
class Model:
    """``longest`` is the largest norm; vectors are lifted to one length before the rotation.

    The lift adds a coordinate, which makes the order by inner product one by angle.
    """

    size: int
    longest: float
    center: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Binary codes as rows of bytes."""
        vectors = vectors.astype(np.float64)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors = vectors / (norms if query else self.longest)
        lift = np.zeros_like(norms) if query else np.sqrt(np.maximum(1 - (norms / self.longest) ** 2, 0))
        return np.packbits((np.hstack([vectors, lift]) - self.center) @ self.rotation > 0, axis=1)


def _distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes.view(np.uint64) ^ code.view(np.uint64)).sum(axis=1, dtype=np.int64)


def usable(vectors: Column) -> Column:
    """Whether a vector can be searched: no null, no null or non-finite component, and not zero."""
    finite = F.forall(vectors, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vectors, lambda x: x != 0), F.lit(False))


def train(rows: DataFrame, sample: int = SAMPLE_ROWS, k: int = NEAREST) -> Model | None:
    """Learn the rotations and the radius from at most ``sample`` vectors, chosen by a hash.

    The radius is the one that holds most true neighbours among the sampled vectors, whose
    neighbours are further away than among all.  None if no vector can be searched.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    if common is None:
        return None
    chosen = rows.where(F.size("embedding") == common["size"]).orderBy(F.xxhash64("embedding"), "vec_id").limit(sample)
    vectors = np.array([r.embedding for r in chosen.select("embedding").collect()])
    rng, longest = np.random.default_rng(5), common["longest"] * (1 + 1e-9)
    lifted = np.hstack([vectors / longest, np.sqrt(np.maximum(1 - (np.linalg.norm(vectors, axis=1, keepdims=True) / longest) ** 2, 0))])
    center, width = lifted.mean(axis=0), lifted.shape[1]
    turns = []
    for _ in range(-(-BITS // width)):
        turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(15):  # turn towards the signs that the vectors have after the last turn
            u, _, w = np.linalg.svd((lifted - center).T @ np.sign((lifted - center) @ turn))
            turn = u @ w
        turns.append(turn)
    model = Model(common["size"], longest, center, np.hstack(turns)[:, :BITS], BITS)
    codes, tried = model.codes(vectors, query=False), vectors[:: max(1, len(vectors) // 256)]
    apart = [
        _distances(codes[np.argsort(-(vectors @ v), kind="stable")[1 : k + 1]], c)
        for v, c in zip(tried, model.codes(tried, query=True), strict=True)
    ]
    apart = np.concatenate(apart)
    radius = int(np.quantile(apart, WITHIN_RADIUS)) if len(apart) else BITS
    return Model(model.size, longest, center, model.rotation, radius)


class Index:
    """Rows of one block by the values of their codes' substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        values = np.arange(256, dtype=np.uint8)
        self.apart = [np.bitwise_count(values[:, None] ^ codes[None, :, j]) for j in range(SUBSTRINGS)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        share = radius // SUBSTRINGS
        near = np.zeros(len(self.codes), bool)
        for j, value in enumerate(code):
            near |= self.apart[j][value] <= share
        rows = np.flatnonzero(near)
        return rows[_distances(self.codes[rows], code) <= radius]


def _search(batches: Iterable[pa.RecordBatch], model: Model, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, vectors, query_ids, queries in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
            vectors = np.frombuffer(vectors, np.float64).reshape(len(ids), -1)
            queries = np.frombuffer(queries, np.float64).reshape(len(query_ids), -1)
            index, rows = Index(model.codes(vectors, query=False)), []
            for query_id, query, code in zip(query_ids, queries, model.codes(queries, query=True), strict=True):
                radius = model.radius
                near = index.within(code, radius)
                # A block that holds too few within the radius is searched further out, at last as a whole.
                while len(near) < min(k + 1, len(ids)) and radius < BITS:
                    radius = min(BITS, radius + SUBSTRINGS)
                    near = index.within(code, radius)
                near = near[ids[near] != query_id]
                scores = vectors[near] @ query
                best = np.lexsort((ids[near], -scores))[:k]
                rows.append((int(query_id), [{"score": s, "vec_id": i} for s, i in zip(scores[best].tolist(), ids[near][best].tolist(), strict=True)]))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], _LIST)], ["query_id", "found"])


_LIST = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))


def _blocks(rows: DataFrame, most: int) -> tuple[DataFrame, int]:
    """The rows packed into blocks of about ``most``, one per partition, and the number of partitions."""

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            ids.append(np.asarray(batch.column(0)))
            vectors.append(np.asarray(batch.column(1).flatten(), np.float64))
        if ids:
            yield pa.RecordBatch.from_pydict({"ids": [np.concatenate(ids).tobytes()], "vectors": [np.concatenate(vectors).tobytes()]})

    n = max(1, -(-rows.count() // most))
    return rows.repartition(n).mapInArrow(packed, BLOCK), n


def search(rows: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` rows nearest to every query: query_id, rank, vec_id and score.

    Both tables have vec_id and embedding.  A row is not its own neighbour; equal scores
    rank by vec_id.  Vectors that are null, zero, of another length than most, or hold a
    null or non-finite component take no part, as rows with a null vec_id.
    """
    spark = rows.sparkSession
    rows, queries = (t.select(F.col("vec_id").cast("long"), "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()) for t in (rows, queries))
    model = train(rows, k=k)
    if model is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fits = F.size("embedding") == model.size
    row_blocks, n_rows = _blocks(rows.where(fits), BLOCK_ROWS)
    query_blocks, n_queries = _blocks(queries.where(fits), BLOCK_QUERIES)
    # Every block of queries is dealt to every block of rows, by number.  These copies are
    # more than size estimates tell, so the join must merge: a broadcast would gather them all.
    query_blocks = query_blocks.select(F.explode(F.sequence(F.lit(0), F.lit(n_rows - 1))).alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    row_blocks = row_blocks.withColumn("block", F.spark_partition_id())
    cells = row_blocks.join(query_blocks.hint("merge"), "block").drop("block").repartition(n_rows * n_queries)
    found = cells.mapInArrow(lambda b: _search(b, model, k), FOUND).select("query_id", F.inline("found"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search(rows, rows.where("vec_id % 20 = 0"))
