"""Token ids by the ``tokenizers`` library, encoding each distinct word once.

Works for byte-level vocabularies whose split pattern is the one in ``words``.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from encore.llm.flat import kept_between_tasks
from encore.llm.words import KNOWN_WORDS, WordIds, gather

JOINED_CHARS = 4096


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file, by a path that Spark or Python can open."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first().value


class _Words:
    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        model = json.loads(tokenizer)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # Every word comes here once, so the library's own memory of words would only cost time.
        self.tokenizer.model = BPE(model["vocab"], merges, cache_capacity=0)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def text(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each.

        Words led by a space are encoded many at a time; a token that begins with a space
        begins a word.
        """
        together = [i for i, w in enumerate(words) if w[:1] == " " and w[1:2].strip()]
        alone = sorted(set(range(len(words))) - set(together))
        order = np.array(together + alone, np.int64)
        lines, line, size = [], [], 0
        for i in together:
            line.append(words[i])
            size += len(words[i])
            if size >= JOINED_CHARS:
                lines.append("".join(line))
                line, size = [], 0
        lines.append("".join(line))
        encode = functools.partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        flat = np.array([i for e in encode(lines) for i in e.ids], np.int32)
        begins = np.flatnonzero(self.spaced[flat])
        single = [e.ids for e in encode([words[i] for i in alone])]
        sizes = np.concatenate([np.diff(begins, append=len(flat)), np.array([len(s) for s in single], np.int64)])
        flat = np.concatenate([flat, np.array([i for s in single for i in s], np.int32)])
        if len(sizes) != len(words):
            raise ValueError("the vocabulary does not begin a token at every space")
        back = np.argsort(order)
        starts = np.cumsum(sizes) - sizes
        return gather(flat, starts[back], sizes[back]), sizes[back]


@functools.lru_cache(maxsize=1)
def encoder(tokenizer: str, known: int = KNOWN_WORDS) -> WordIds:
    """The encoder of a tokenizer's text; a worker keeps it, with up to ``known`` words, between tasks."""
    words = _Words(tokenizer)
    return WordIds(words.words, words.text, known)


kept_between_tasks(encoder.cache_clear)
