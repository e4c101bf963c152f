"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; the pieces are then placed by best-fit
decreasing.  Pieces are dealt into large groups at random, so any number of machines can
pack side by side, and each group leaves at most a few sequences partly filled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import subwords

SEQUENCE = 1024
GROUP_DOCUMENTS = 200_000


class OpenBins:
    """Partly filled bins, and a segment tree over the room that is left in them."""

    def __init__(self, capacity: int):
        self.capacity, self.bins = capacity, 0
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)  # how many bins have that room
        self.with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.tree[node] += change
            node >>= 1

    def tightest(self, need: int) -> int:
        """The least room that some bin has and that holds ``need``; 0 if none does."""
        node = self.leaves + need
        while not self.tree[node]:
            while node & 1:  # a right child: what lies further right begins higher up
                node >>= 1
            if not node:
                return 0
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        return node - self.leaves

    def place(self, length: int) -> tuple[int, int]:
        """Bin and offset for a piece of ``length`` tokens."""
        room = self.tightest(length) if length < self.capacity else 0
        if room:
            chosen = self.with_room[room].pop()
            self._count(room, -1)
        else:
            chosen, room = self.bins, self.capacity
            self.bins += 1
        if room > length:
            self.with_room[room - length].append(chosen)
            self._count(room - length, 1)
        return chosen, self.capacity - room


def _pieces(batches: Iterable[pa.RecordBatch], tokenizer: str, end: int, longest: int, ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = subwords.encoder(tokenizer)
    for batch in batches:
        rows: list[tuple] = []
        size = 0
        documents, texts = batch.columns
        for doc_id, found in zip(documents, encoder.encode(t.as_py() for t in texts), strict=True):
            tokens = np.append(found, np.int32(end)).astype("<u4")
            cut = len(tokens) % longest or longest
            for piece, (a, b) in enumerate(zip([0, *range(cut, len(tokens), longest)], range(cut, len(tokens) + 1, longest), strict=True)):
                part = tokens[a:b]
                rows.append((doc_id.as_py(), piece, a, b - a, zlib.crc32(part), part.astype(np.int32) if ids else None))
            size += len(tokens)
            if size > 1 << 20:
                yield _batch(rows, batch.schema.field(0).type, ids)
                rows, size = [], 0
        yield _batch(rows, batch.schema.field(0).type, ids)
        pa.default_memory_pool().release_unused()


def _batch(rows: list[tuple], key: pa.DataType, ids: bool) -> pa.RecordBatch:
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + ids]
    types = [key, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    columns = list(zip(*rows, strict=True)) or [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t, _ in zip(columns, types, names, strict=False)], names)


def cut(documents: DataFrame, tokenizer: str, end: int = 2, longest: int = SEQUENCE, ids: bool = False) -> DataFrame:
    """Pieces of at most ``longest`` tokens of every document, its end token included.

    All pieces but a document's first are full.  A null or empty text is the end token
    alone.  Takes the columns doc_id (of any type, null and repeated values allowed) and
    text; ``ids`` adds the token ids themselves.
    """
    documents = documents.select("doc_id", "text")
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return documents.mapInArrow(
        lambda batches: _pieces(batches, tokenizer, end, longest, ids), schema + ", ids array<int>" * ids
    )


def _placed(batches: Iterable[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    bins, group = OpenBins(capacity), TaskContext.get().partitionId()
    for batch in batches:
        lengths = batch.column(batch.schema.get_field_index("length")).to_pylist()
        placed = np.array([bins.place(n) for n in lengths], np.int64).reshape(-1, 2)
        columns = [*batch.columns, pa.array(placed[:, 0] + (group << 40)), pa.array(placed[:, 1])]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "sequence_id", "offset"])


def pack(pieces: DataFrame, groups: int, capacity: int = SEQUENCE) -> DataFrame:
    """Add the sequence and the offset in it at which each piece stands.

    ``pieces`` needs a column ``length`` of 1 to ``capacity``; the others pass through.
    Longest first, every piece goes to the open sequence with the least room that holds
    it.  A task keeps only the sequences with room left, and sees pieces in sorted order.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    dealt = pieces.withColumn("_dealt", F.xxhash64(F.monotonically_increasing_id()))
    dealt = dealt.repartition(groups, "_dealt").sortWithinPartitions(F.desc("length"), "_dealt").drop("_dealt")
    return dealt.mapInArrow(lambda b: _placed(b, capacity), f"{columns}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Cut and pack a whole table of documents."""
    groups = -(-documents.count() // GROUP_DOCUMENTS) or 1
    return pack(cut(documents, tokenizer), groups)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document stands in training sequences of 1024 tokens."""
    tokenizer = subwords.read_tokenizer(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
