"""Piece tokens: the ids and decoded texts of the sentencepiece library, for ordinary and odd texts."""

from __future__ import annotations

import os
import random

import pytest
from made_text import prose
from sentencepiece import SentencePieceProcessor

from epiframe.llm.piece_tokens import PieceCoder, joined_symbols, piece_tokens


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def odd_texts() -> list[str]:
    rng = random.Random(5)
    alphabet = ["a", "b", "the", " ", "  ", "▁", "\n", "\t", "é", "é", "ß", "漢", "😀", "\x00", "<s>", "<0x0A>", "</s>", "1", ".", "�", " "]
    made = ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(400)]
    return made + ["", " ", "   ", "x", "a" * 3000, "ab" * 2000 + " " + "é" * 500, prose(rng, 4000, "second"), " leading", "trailing ", "▁x"]


def test_equals_the_library(model):
    library, coder = SentencePieceProcessor(model_proto=model), PieceCoder(model)
    texts = odd_texts()
    for text, (ids, agrees) in zip(texts, coder.encode(texts), strict=True):
        assert agrees and ids == library.encode(text), text[:80]
        assert coder.decode(ids) == library.decode(ids), text[:80]


def test_least_rank_then_leftmost():
    assert joined_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert joined_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert joined_symbols("abc", {"ab": 2, "bc": 1, "abc": 3}) == ["abc"]
    assert joined_symbols("abab", {"ab": 1, "ba": 1}) == ["ab", "ab"]
    assert joined_symbols("", {}) == []


def test_rows(spark, model):
    rows = [(1, None, 7), (2, "", 7), (3, "Two  words\n", 7), (3, "Two  words\n", 7), (None, "é", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = piece_tokens(docs, model).collect()
    assert all(r.agrees for r in got)
    assert sorted((str(r.doc_id), r.decoded) for r in got) == sorted((str(k), t or "") for k, t, _ in rows)
    assert [list(r.ids) for r in got if r.doc_id in (1, 2)] == [[], []]
    assert piece_tokens(docs.limit(0), model).count() == 0
