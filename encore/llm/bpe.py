"""Byte-level BPE encoding and decoding with merges done on matrices of words.

Words not met before are laid out as rows of token ids, grouped by length.  In every
round each row merges its leftmost pair of lowest rank, found through a hashed table of
mergeable pairs; rows without such a pair leave the matrix, the others lose one column.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import SPLIT_PATTERN, WordIds, gather

NO_RANK = np.int32(2**31 - 1)
NO_TOKEN = 2**31 - 2
LONG_PIECE = 256
OUT_TOKENS = 1 << 20


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file, by a path that Spark or Python can open."""
    if os.path.exists(path):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
    else:
        pairs = [r.value.encode().split() for r in spark.read.text(path).where("value != ''").collect()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class PairTable:
    """Rank of the token that two adjacent tokens form, for arrays of pairs.

    An open-addressing hash table; four slots or more per pair keep the probes short.
    """

    def __init__(self, ranks: dict[bytes, int]):
        keys, values = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    keys.append(a << 32 | b)
                    values.append(rank)
        bits = max(4, (4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, NO_RANK, np.int32)
        left, value = np.array(keys, np.int64), np.array(values, np.int32)
        slot = self._slot(left)
        while len(left):
            free = np.flatnonzero(self.keys[slot] == -1)
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self.keys[slot[put]], self.values[slot[put]] = left[put], value[put]
            rest = np.ones(len(left), bool)
            rest[put] = False
            left, value, slot = left[rest], value[rest], (slot[rest] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a.astype(np.int64) << 32 | b
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], NO_RANK)
        open_ = np.nonzero((found != keys) & (found != -1))
        while len(open_[0]):
            slot[open_] = (slot[open_] + 1) & self.mask
            at, want = slot[open_], keys[open_]
            found = self.keys[at]
            out[open_] = np.where(found == want, self.values[at], NO_RANK)
            more = (found != want) & (found != -1)
            open_ = tuple(axis[more] for axis in open_)
        return out


class Merger:
    """Encodes pieces of the split pattern by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.vocabulary = ranks
        self.pairs = PairTable(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN)

    def rows(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge pieces of similar length; rows shorter than the longest are padded.

        Returns ids in the order in which rows end, and each piece's start and count there.
        """
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        tokens = np.full((len(pieces), width + 2), NO_TOKEN, np.int32)  # a margin on either side
        inside = np.arange(width) < lengths[:, None]
        tokens[:, 1:-1][inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        owner = np.arange(len(pieces))
        ended, found, counts = [], [], []
        while len(owner):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(owner)), at]
            done = best == NO_RANK
            if done.any():
                real = tokens[done] != NO_TOKEN
                ended.append(owner[done])
                found.append(tokens[done][real])
                counts.append(real.sum(axis=1))
                tokens, ranks, owner, at, best = tokens[~done], ranks[~done], owner[~done], at[~done], best[~done]
            row = np.arange(len(owner))
            tokens[row, at] = best
            keep = np.arange(tokens.shape[1]) != at[:, None] + 1
            tokens = tokens[keep].reshape(len(owner), tokens.shape[1] - 1)
            ranks = ranks[keep[:, 1:]].reshape(len(owner), ranks.shape[1] - 1)
            for left in (at - 1, at):
                ranks[row, left] = self.pairs.ranks(tokens[row, left], tokens[row, left + 1])
        order, count = np.concatenate(ended), np.concatenate(counts)
        starts, sizes = np.empty_like(order), np.empty_like(order)
        starts[order], sizes[order] = np.cumsum(count) - count, count
        return np.concatenate(found), starts, sizes

    def long(self, piece: bytes) -> np.ndarray:
        """Ids of one very long piece: the same merges in the same order, taken from a heap."""
        tokens = [self.vocabulary[bytes([b])] for b in piece]
        spans = [bytes([b]) for b in piece]
        after = list(range(1, len(piece) + 1))
        before = list(range(-1, len(piece) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if 0 <= i and after[i] < len(piece):
                rank = self.vocabulary.get(spans[i] + spans[after[i]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, len(spans[i]), len(spans[after[i]])))

        for i in range(len(piece)):
            offer(i)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if len(spans[i]) != a or j >= len(piece) or len(spans[j]) != b:
                continue  # one side has been merged since
            spans[i], tokens[i], spans[j] = spans[i] + spans[j], rank, b""
            after[i] = after[j]
            if after[i] < len(piece):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return np.array([t for t, s in zip(tokens, spans, strict=True) if s], np.int32)

    def pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the number of ids of each."""
        known = self.vocabulary.get
        flats = [np.fromiter((known(p, -1) for p in pieces), np.int32, len(pieces))]
        starts, sizes = np.arange(len(pieces)), np.ones(len(pieces), np.int64)
        size = len(pieces)
        buckets: dict[int, list[int]] = {}
        for i in np.flatnonzero(flats[0] == -1).tolist():
            length = len(pieces[i])
            buckets.setdefault(-1 if length > LONG_PIECE else (length + 3) // 4, []).append(i)
        for i in buckets.pop(-1, []):
            flats.append(self.long(pieces[i]))
            starts[i], sizes[i] = size, len(flats[-1])
            size += len(flats[-1])
        for members in buckets.values():
            for k in range(0, len(members), 8192):
                part = members[k : k + 8192]
                ids, begins, counts = self.rows([pieces[i] for i in part])
                flats.append(ids)
                starts[part], sizes[part] = size + begins, counts
                size += len(ids)
        return gather(np.concatenate(flats), starts, sizes), sizes

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each."""
        split = list(map(self.split.findall, words))
        ids, sizes = self.pieces([p.encode("utf-8") for s in split for p in s])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        upto = np.concatenate([[0], np.cumsum(list(map(len, split)))])
        return ids, ends[upto[1:]] - ends[upto[:-1]]

    def text(self, text: str) -> np.ndarray:
        return self.words([text])[0]


@functools.lru_cache(maxsize=2)
def _encoder(packed: tuple[bytes, bytes]) -> WordIds:
    merger = Merger(_unpack(packed))
    return WordIds(merger.words, merger.text)


@functools.lru_cache(maxsize=2)
def _spellings(packed: tuple[bytes, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in a row, and the start and length of each id's."""
    ranks = _unpack(packed)
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    order = sorted(ranks, key=ranks.get)
    lengths[[ranks[t] for t in order]] = [len(t) for t in order]
    return np.frombuffer(b"".join(order), np.uint8), np.cumsum(lengths) - lengths, lengths


def _pack(ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The vocabulary as two byte strings: a compact key for what a worker keeps between tasks."""
    table = np.array([(len(t), r) for t, r in ranks.items()], np.int32)
    return b"".join(ranks), table.tobytes()


def _unpack(packed: tuple[bytes, bytes]) -> dict[bytes, int]:
    spelled, table = packed
    out, at = {}, 0
    for length, rank in np.frombuffer(table, np.int32).reshape(-1, 2).tolist():
        out[spelled[at : at + length]] = rank
        at += length
    return out


def _encoded(batches: Iterable[pa.RecordBatch], packed, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    """Batches with an ``ids`` column, cut so that none holds many more than OUT_TOKENS ids."""
    encoder = _encoder(packed)
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        start, held, size = 0, [], 0
        for row, found in enumerate(encoder.encode(value.as_py() for value in column)):
            held.append(found)
            size += len(found)
            if size >= OUT_TOKENS or row == len(batch) - 1:
                offsets = np.concatenate([[0], np.cumsum([len(h) for h in held])]).astype(np.int32)
                made = pa.ListArray.from_arrays(offsets, np.concatenate(held))
                rows = batch.slice(start, len(held))
                yield pa.RecordBatch.from_arrays([*rows.columns, made], [*batch.schema.names, ids])
                start, held, size = row + 1, [], 0


def _decoded(batches: Iterable[pa.RecordBatch], packed, ids: str, out: str) -> Iterator[pa.RecordBatch]:
    flat, starts, lengths = _spellings(packed)
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(ids))
        made = []
        for i in range(len(column)):
            tokens = np.asarray(column[i].values) if column[i].is_valid else np.zeros(0, np.int32)
            made.append(gather(flat, starts[tokens], lengths[tokens]).tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.binary())], [*batch.schema.names, out])


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text.

    Null and empty texts get an empty list; repeated rows are each encoded.  A column
    that already has the name ``ids`` is replaced.
    """
    packed, df = _pack(ranks), df.drop(ids)
    schema = f"{_ddl(df)}, `{ids}` array<int>"
    return df.mapInArrow(lambda batches: _encoded(batches, packed, text, ids), schema)


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids spell; null ids spell none.

    Bytes, since a list of ids that was cut need not end between two characters.
    """
    packed, df = _pack(ranks), df.drop(out)
    return df.mapInArrow(lambda batches: _decoded(batches, packed, ids, out), f"{_ddl(df)}, `{out}` binary")


def round_trip(df: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Encode every text and decode its ids again in one pass: ``ids`` and ``decoded``."""
    packed, df = _pack(ranks), df.drop("ids", "decoded")

    def both(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decoded(_encoded(batches, packed, text, "ids"), packed, "ids", "decoded"):
            yield batch.drop_columns([text])

    return df.mapInArrow(both, f"{_ddl(df.drop(text))}, ids array<int>, decoded binary")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, and digests of the ids and of the bytes they decode to, of every document."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    tokens = round_trip(documents, read_ranks(spark, f"{tokenizers}/byte_bpe_multi_50k.tiktoken"))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
