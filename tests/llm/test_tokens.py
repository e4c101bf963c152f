"""Encoding, decoding, packing, storing and counting tokens, against the libraries and plain loops."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from encore.llm import bpe, packing, subwords, token_counts, token_files, words
from encore.sources import store

FOLDER = os.environ["TOKENIZER_DIR"]


def odd_texts():
    """Made-up texts with every kind of white space, long runs and letters of several scripts."""
    rng = random.Random(1)
    fixed = [None, "", " ", "   a", "a  b", "a\n b", "foo \n", "x" * 1000, "don't  I'll", "日本語 テスト", " <|endoftext|> ", "\x1c a\x85b"]
    letters = " \n\t.a1'sétx,日\xa0"
    return fixed + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 50))) for _ in range(300)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i if i % 50 else None, t, "kept") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows + rows[:3], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def tokenizer(spark):
    return subwords.read_tokenizer(spark, f"{FOLDER}/byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer):
    made = Tokenizer.from_str(tokenizer)
    made.encode_special_tokens = True
    return lambda text: made.encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark, documents):
    ranks = bpe.read_ranks(spark, f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=words.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(documents, ranks), ranks).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert r.ids == own.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_long_texts_are_cut_at_lone_spaces(monkeypatch):
    monkeypatch.setattr(words, "SLICE_CHARS", 20)
    text = "ab cd  ef " * 30 + "x" * 100
    assert "".join(words.segments(text)) == text
    assert len(list(words.segments(text))) > 5


def test_packing_covers_every_token_once(spark, documents, tokenizer, library):
    long = spark.createDataFrame([(9000, "many words " * 3000, "")], documents.schema)
    packed = packing.pack(packing.cut(documents.union(long), tokenizer, ids=True), 2)
    rows = packed.collect()
    by_document = sorted((r for r in rows if r.doc_id == 9000), key=lambda r: r.piece)
    assert sum((r.ids for r in by_document), []) == [*library("many words " * 3000), 2]
    assert [r.length for r in by_document[1:]] == [1024] * (len(by_document) - 1)
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) and r.length == len(r.ids) for r in rows)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))
        assert parts[0][0] == 0 and sum(n for _, n in parts) <= 1024
    assert len(sequences) <= sum(r.length for r in rows) / 1024 + 3
    assert sum(len(r.ids) for r in packing.sequences(packed).collect()) == sum(r.length for r in rows)


def test_tightest_bin_equals_a_search_of_all_bins():
    rng, bins, room = random.Random(3), packing.OpenBins(50), {}
    for length in (rng.randint(1, 50) for _ in range(2000)):
        fits = [free for free in room.values() if free >= length]
        chosen, offset = bins.place(length)
        assert room.get(chosen, 50) == (min(fits) if fits else 50)
        assert offset == 50 - room.get(chosen, 50)
        room[chosen] = room.get(chosen, 50) - length
        if not room[chosen]:
            room[chosen] = -1


def test_token_files_give_back_all_ids(spark, documents, tokenizer, library):
    path = store.fresh_folder(spark, "token-files")
    token_files.write(documents.drop("ids"), tokenizer, path)
    rows = sorted(token_files.read(spark, path).collect(), key=lambda r: r.start)
    assert sorted(r.ids for r in rows) == sorted([*library(r.text), 0] for r in documents.collect())
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    keys = [r.doc_id for r in rows if r.doc_id is not None]
    assert keys == sorted(keys) and all(r.doc_id is None for r in rows[: len(rows) - len(keys)])


def test_repeated_pairs_become_rules_and_expand_again():
    rng = np.random.default_rng(0)
    phrase = rng.integers(0, 50, 30)
    ids = np.concatenate([np.concatenate([phrase, rng.integers(0, 50, 5)]) for _ in range(400)]).astype(np.int32)
    ends = np.arange(70, len(ids) + 1, 70)
    stored = token_files.compress(ids, ends)
    assert stored["symbol_ends"][-1] < len(ids) / 2 and len(stored["symbols"]) < len(ids)
    block = token_files.Block(*(stored[k] for k in ("terminals", "rounds", "rules", "rule_lengths", "symbols", "symbol_ends")))
    at = [0, *stored["symbol_ends"]]
    assert all((block.ids(at[i], at[i + 1]) == ids[70 * i : 70 * i + 70]).all() for i in range(len(ends)))


def test_word_piece_counts_equal_greedy_cutting(spark):
    tokenizer = subwords.read_tokenizer(spark, f"{FOLDER}/word_bpe_49k.json")
    pieces = set(token_counts.vocabulary(tokenizer))
    counter, rng = token_counts.counter(tokenizer), random.Random(4)

    def greedy(word):
        rest, n = (*word, token_counts.END), 0
        while rest:
            cut = next(k for k in range(len(rest), 0, -1) if rest[:k] in pieces)
            rest, n = rest[cut:], n + (rest[:cut] != (token_counts.END,))
        return n

    made = ["".join(rng.choice("theinrasoé") for _ in range(rng.randint(1, 12))) for _ in range(500)]
    assert [counter.automaton.count(w.encode()) for w in made] == [greedy(w.encode()) for w in made]
    rows = spark.createDataFrame([("Two  words",), (None,), ("",), (" \n",)], "text string")
    assert [r.n_tokens for r in token_counts.count(rows, tokenizer).collect()] == [2, 0, 0, 0]


def test_words_outside_the_vocabulary_count_as_one_piece():
    end = token_counts.END
    small = token_counts.Automaton([(97,), (97, 98, 99, 100), (98, 99), (101,), (97, end), (end,)])
    assert [small.count(w) for w in (b"abcd", b"abce", b"aa", b"ax")] == [1, 3, 2, 1]
