"""Token-id files compressed by a grammar.

A file holds blocks of consecutive documents.  In each block, frequent pairs of adjacent
ids are replaced by new symbols, again and again (Re-Pair); the block stores the rules,
the number of ids that each new symbol stands for, and the symbols left.  No pair spans
two documents, so a document is a run of symbols and can be expanded alone.

Blocks are rows of Parquet files:

``part``, ``first``      place of the block: the writing task, and the ids before it there
``doc_ids``              documents, ascending
``symbol_ends``          where each document ends among the symbols
``id_ends``              where each document ends among the ids
``terminals``            ids are below this number; rules are numbered from it on
``rounds``               number of rules after each round; a rule uses earlier rounds only
``rules``                pairs of symbols
``rule_lengths``         ids that each rule stands for, little-endian 32-bit
``symbols``              the compressed documents

Symbols, also those of rules, take as many bits each as the block's largest number needs.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm import subwords
from encore.llm.words import gather
from encore.sources import store

BLOCK_IDS = 1 << 20
SLOTS = 16
LEAST_COUNT = 8
ROUNDS = 12
LEAST_GAIN = 0.05
KNOWN_WORDS = 800_000  # each task meets the words of a whole range of documents

FORMAT = (
    "part int, first long, doc_ids array<long>, symbol_ends array<long>, id_ends array<long>, "
    "terminals int, rounds array<int>, rules binary, rule_lengths binary, symbols binary"
)


def _packed(symbols: np.ndarray, size: int) -> bytes:
    """Numbers below ``size``, the lowest bit of each first, without gaps."""
    bits = np.arange(max(size - 1, 1).bit_length())
    return np.packbits((symbols.reshape(-1, 1) >> bits & 1).astype(np.uint8), bitorder="little").tobytes()


def _unpacked(packed: bytes, size: int, count: int) -> np.ndarray:
    width = max(size - 1, 1).bit_length()
    bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * width, bitorder="little").reshape(count, width)
    padded = np.zeros((count, 32), np.uint8)
    padded[:, :width] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<i4").ravel()


def compress(ids: np.ndarray, ends: np.ndarray) -> dict:
    """Grammar and symbols of documents that lie in a row and end at ``ends``.

    Pairs are counted in a hash table that keeps one pair per slot; one that finds its
    slot taken waits for a later round.  Where frequent pairs overlap, the more frequent
    is replaced.
    """
    symbols = ids.astype(np.int64)
    last = np.zeros(len(ids), bool)
    last[ends[ends > 0] - 1] = True
    terminals = int(ids.max(initial=0)) + 1
    rules, lengths, rounds, size = [], [np.ones(terminals, np.int64)], [], terminals
    for _ in range(ROUNDS):
        slot = ((symbols[:-1] * 0x9E3779B1 + symbols[1:] * 0x85EBCA6B) & 0xFFFFFFFF) >> (32 - SLOTS)
        held = np.zeros((1 << SLOTS, 2), np.int64)
        held[slot, 0], held[slot, 1] = symbols[:-1], symbols[1:]
        mine = (held[slot, 0] == symbols[:-1]) & (held[slot, 1] == symbols[1:]) & ~last[:-1]
        counts = np.bincount(slot[mine], minlength=1 << SLOTS)
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        weight = np.zeros(1 << SLOTS, np.int64)
        weight[frequent] = counts[frequent] << SLOTS | frequent  # no two pairs weigh the same
        weights = np.zeros(len(symbols) + 1, np.int64)
        weights[1:-1] = weight[slot] * mine
        at = np.flatnonzero((weights[1:-1] > weights[:-2]) & (weights[1:-1] >= weights[2:]))
        if not len(at) or len(at) < LEAST_GAIN * len(symbols):
            break
        used = np.unique(slot[at])
        number = np.zeros(1 << SLOTS, np.int64)
        number[used] = size + np.arange(len(used))
        rule = held[used]
        known = np.concatenate(lengths)
        rules.append(rule)
        lengths.append(known[rule].sum(axis=1))
        size += len(used)
        rounds.append(size - terminals)
        symbols[at] = number[slot[at]]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
    lengths = np.concatenate(lengths)
    id_at = np.concatenate([[0], np.cumsum(lengths[symbols])])
    return {
        "symbol_ends": np.searchsorted(id_at, ends),
        "id_ends": ends,
        "terminals": terminals,
        "rounds": rounds,
        "rules": _packed(np.concatenate([np.zeros((0, 2), np.int64), *rules]), size),
        "rule_lengths": lengths[terminals:].astype("<i4").tobytes(),
        "symbols": _packed(symbols, size),
    }


class Block:
    """Expands documents of one stored block."""

    def __init__(self, terminals: int, rounds: list[int], rules: bytes, rule_lengths: bytes, symbols: bytes, symbol_ends: list[int]):
        n = rounds[-1] if len(rounds) else 0
        pairs = _unpacked(rules, terminals + n, 2 * n).reshape(-1, 2)
        self.symbols = _unpacked(symbols, terminals + n, int(symbol_ends[-1]))
        self.lengths = np.concatenate([np.ones(terminals, np.int64), np.frombuffer(rule_lengths, "<i4")])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.arange(terminals, dtype=np.int32)
        for a, b in zip([0, *rounds], rounds, strict=False):
            parts = pairs[a:b].ravel()
            self.flat = np.concatenate([self.flat, gather(self.flat, self.starts[parts], self.lengths[parts])])

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids that the symbols from ``start`` to ``end`` stand for."""
        run = self.symbols[start:end]
        return gather(self.flat, self.starts[run], self.lengths[run])


def _blocks(batches: Iterable[pa.RecordBatch], tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    encoder, part, first = subwords.encoder(tokenizer, KNOWN_WORDS), TaskContext.get().partitionId(), 0
    keys: list[int | None] = []
    held: list[np.ndarray] = []
    size = 0

    def block() -> pa.RecordBatch:
        row = {"part": part, "first": first, "doc_ids": keys}
        row |= compress(np.concatenate(held), np.cumsum([len(h) for h in held]))
        return pa.RecordBatch.from_pylist([row], schema=_SCHEMA)

    for batch in batches:
        for key, found in zip(batch.column(0), encoder.encode(t.as_py() for t in batch.column(1)), strict=True):
            keys.append(key.as_py())
            held.append(np.append(found, np.int32(end)))
            size += len(held[-1])
            if size >= BLOCK_IDS:
                yield block()
                first += size
                keys, held, size = [], [], 0
    if held:
        yield block()


_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("symbol_ends", pa.list_(pa.int64())),
        ("id_ends", pa.list_(pa.int64())),
        ("terminals", pa.int32()),
        ("rounds", pa.list_(pa.int32())),
        ("rules", pa.binary()),
        ("rule_lengths", pa.binary()),
        ("symbols", pa.binary()),
    ]
)


def write(documents: DataFrame, tokenizer: str, path: str, end: int = 0) -> None:
    """Write the ids of all documents, each closed by the id ``end``, in ascending order of doc_id.

    A null or empty text is the end id alone; null doc_ids come first; repeated doc_ids
    follow each other.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(lambda b: _blocks(b, tokenizer, end), FORMAT).write.mode("errorifexists").parquet(path)


def _documents(batches: Iterable[pa.RecordBatch], ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            r = {name: batch.column(i)[row].as_py() for i, name in enumerate(batch.schema.names)}
            block = Block(*(r[k] for k in ("terminals", "rounds", "rules", "rule_lengths", "symbols", "symbol_ends")))
            runs = [block.ids(a, b) for a, b in zip([0, *r["symbol_ends"]], r["symbol_ends"], strict=False)]
            columns = {
                "part": pa.array([r["part"]] * len(runs), pa.int32()),
                "doc_id": pa.array(r["doc_ids"], pa.int64()),
                "start": pa.array([r["first"] + e for e in [0, *r["id_ends"][:-1]]], pa.int64()),
                "n_tokens": pa.array([len(x) for x in runs], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(x.astype("<u4")) for x in runs], pa.int64()),
            }
            if ids:
                columns["ids"] = pa.array(runs, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)


def read(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """Every stored document: doc_id, start (ids before it in the whole set), n_tokens, ids_crc32 and ids.

    Without ``ids`` the ids are decoded and checked off, but not returned.
    """
    blocks = spark.read.schema(FORMAT).parquet(path)
    schema = "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids
    # One row per task that wrote: small at any size of the data.
    sizes = blocks.groupBy("part").agg(F.sum(F.element_at("id_ends", -1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    documents = blocks.mapInArrow(lambda b: _documents(b, ids), schema).join(F.broadcast(parts), "part")
    return documents.withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def stored_documents(spark: SparkSession, folder: str, tokenizers: str | None = None, path: str | None = None) -> DataFrame:
    """Write the token-id files of all documents and return each document's entry, read back from them."""
    tokenizer = subwords.read_tokenizer(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    path = path or store.fresh_folder(spark, "token-files")
    write(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, path)
    return read(spark, path, ids=False)
