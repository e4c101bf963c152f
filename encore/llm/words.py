"""Token ids of whole texts, looked up word by word.

The byte-level split pattern always starts a new piece at a lone space between two
visible characters, so the ids of a text are the ids of its space-led words in a row.
Most words of a corpus repeat; each is encoded once and then looked up.  A text in which
a space stands inside a longer run of white space has no such cut there and is encoded
as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
SLICE_CHARS = 1 << 19
KNOWN_WORDS = 400_000


class _Index(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


def segments(text: str) -> Iterator[str]:
    """Cut a long text at lone spaces, so that no step holds all of its words at once."""
    start = 0
    while len(text) - start > 2 * SLICE_CHARS:
        cut = LONE_SPACE.search(text, start + SLICE_CHARS)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _groups(texts: Iterable[str | None]) -> Iterator[list[tuple[str, bool]]]:
    """Segments of the texts in groups of about one slice; each says whether it ends its text."""
    group: list[tuple[str, bool]] = []
    size = 0
    for text in texts:
        pieces = list(segments(text or ""))
        for k, piece in enumerate(pieces):
            group.append((piece, k == len(pieces) - 1))
            size += len(piece)
            if size >= SLICE_CHARS:
                yield group
                group, size = [], 0
    if group:
        yield group


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + length]`` one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class WordIds:
    """Encodes texts through a bounded memory of known words.

    ``encode_words`` takes distinct strings without inner spaces and returns their ids,
    flat, and the number of ids of each.  ``encode_text`` encodes one string as it is.
    Beyond ``known`` words the memory starts afresh, which costs time and changes nothing.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        encode_text: Callable[[str], np.ndarray],
        known: int = KNOWN_WORDS,
    ):
        self.encode_words, self.encode_text, self.known = encode_words, encode_text, known
        self._forget()

    def _forget(self) -> None:
        self.index = _Index()
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.led = self.trailed = np.zeros(0, bool)
        self.flat = np.zeros(0, np.int32)

    def _learn(self) -> None:
        """Encode the words met since the last call.

        A key without a space stands for the word after a space, a key that begins with
        one for the start of a text.
        """
        keys, self.index.new = self.index.new, []
        if not keys:
            return
        texts = [k[1:] if k.startswith(" ") else f" {k}" for k in keys]
        ids, lengths = self.encode_words(texts)
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.led = np.concatenate([self.led, [not k or (k[0] != " " and k[0].isspace()) for k in keys]])
        self.trailed = np.concatenate([self.trailed, [t[-1:].isspace() for t in texts]])
        self.flat = np.concatenate([self.flat, ids.astype(np.int32)])

    def _slice(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.index) > self.known:
            self._forget()
        number, found = self.index.__getitem__, []
        for text in texts:
            first, *rest = text.split(" ")
            found.append(np.fromiter(map(number, [f" {first}", *rest]), np.int64, len(rest) + 1))
        self._learn()
        words = np.concatenate(found)
        lengths = self.lengths[words]
        ids = gather(self.flat, self.starts[words], lengths)
        ends = np.cumsum(lengths)
        bounds = ends[np.cumsum([len(f) for f in found]) - 1]
        out = np.split(ids, bounds[:-1])
        for i, (text, f) in enumerate(zip(texts, found, strict=True)):
            if (self.led[f[1:]] & self.trailed[f[:-1]]).any():
                out[i] = self.encode_text(text)
        return out

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        parts: list[np.ndarray] = []
        for group in _groups(texts):
            for (_, last), ids in zip(group, self._slice([piece for piece, _ in group]), strict=True):
                parts.append(ids)
                if last:
                    yield np.concatenate(parts)
                    parts = []
