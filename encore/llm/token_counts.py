"""Number of word pieces in texts, without building the pieces.

A word is cut greedily into the longest pieces of a vocabulary.  The vocabulary's trie has
failure links: where no piece goes on, the link leads to the state after the pieces that
are now certain, whose number is stored with it.  So each byte of a word is read once.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from encore.llm.subwords import read_tokenizer
from encore.llm.words import segments

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
END = 256
KNOWN_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, other bytes for letters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary(tokenizer: str) -> list[tuple[int, ...]]:
    """Pieces of a tokenizer file as bytes; those that end a word end with ``END``.

    A word may also end after any other piece: the end alone is a piece that counts nothing.
    """
    letters, model = byte_letters(), json.loads(tokenizer)["model"]
    suffix = model.get("end_of_word_suffix") or ""
    pieces = [(END,)] if suffix else []
    for token in model["vocab"]:
        last = bool(suffix) and token.endswith(suffix)
        body = token[: -len(suffix)] if last else token
        if all(c in letters for c in body):
            pieces.append((*(letters[c] for c in body), *[END] * last))
    return pieces


class Automaton:
    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        self.edges: dict[int, int] = {}
        whole = [False]
        order: list[tuple[int, int, int]] = []
        for piece in sorted(pieces, key=len):
            state = 0
            for symbol in piece:
                key = state * 257 + symbol
                if key not in self.edges:
                    self.edges[key] = len(whole)
                    order.append((state, symbol, len(whole)))
                    whole.append(False)
                state = self.edges[key]
            whole[state] = state > 0
        depth = [0] * len(whole)
        for parent, _, state in order:
            depth[state] = depth[parent] + 1
        self.link = [-1] * len(whole)  # -1: what was read cannot be cut into pieces
        self.popped = [0] * len(whole)
        for parent, symbol, state in sorted(order, key=lambda o: depth[o[2]]):
            if whole[state]:
                self.link[state], self.popped[state] = 0, int(parent > 0 or symbol != END)
                continue
            popped, back = self.popped[parent], self.link[parent]
            while back >= 0 and back * 257 + symbol not in self.edges:
                popped += self.popped[back]
                back = self.link[back]
            if back >= 0:
                self.link[state], self.popped[state] = self.edges[back * 257 + symbol], popped

    def count(self, word: bytes) -> int:
        """Pieces of a word; one, for the unknown piece, if it cannot be cut."""
        edges, link, popped = self.edges, self.link, self.popped
        state = total = 0
        for symbol in (*word, END):
            while (following := edges.get(state * 257 + symbol)) is None:
                if link[state] < 0:
                    return 1
                total += popped[state]
                state = link[state]
            state = following
        while state:
            if link[state] < 0:
                return 1
            total += popped[state]
            state = link[state]
        return total


class Counts(dict):
    """Number of pieces of strings without inner spaces, worked out when first asked for."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, key: str) -> int:
        words = WORDS.findall(unicodedata.normalize("NFC", key).lower())
        self[key] = count = sum(self.automaton.count(w.encode("utf-8")) for w in words)
        return count

    def text(self, text: str) -> int:
        """Pieces of a whole text.  The memory of words starts afresh when it is full."""
        total = 0
        for part in segments(text):
            if len(self) > KNOWN_WORDS:
                self.clear()
            total += sum(map(self.__getitem__, part.split(" ")))
        return total


@functools.lru_cache(maxsize=1)
def counter(tokenizer: str) -> Counts:
    return Counts(Automaton(vocabulary(tokenizer)))


def count(documents: DataFrame, tokenizer: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add the number of word pieces of every text; a null or empty text has none."""
    documents = documents.drop(out)
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(tokenizer)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            found = pa.array([counts.text(t.as_py() or "") for t in column], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, out])

    return documents.mapInArrow(counted, f"{own}, `{out}` long")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of word pieces of every document."""
    tokenizer = read_tokenizer(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return count(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), tokenizer).drop("text")
