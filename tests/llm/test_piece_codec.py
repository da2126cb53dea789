"""Piece ids against the sentencepiece library."""

from __future__ import annotations

import os
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import piece_codec

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "  two  blanks ", "▁x", "Ａ①ﬁ", "a\tb\n\nc\r\n", "no break", "é", "\0x", "<s>hi</s><0x0A>", "日本語テキスト😀",
       " " * 5000, "\n" * 5000, "x" * 3000, "ab" * 3000, "the quick brown fox\n jumps"]


@pytest.fixture(scope="module")
def codec():
    with open(MODEL, "rb") as file:
        return piece_codec.PieceCodec(file.read())


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from("theraing ▁\n\t'."), st.characters(exclude_categories=["Cs"]))))
def test_any_text_equals_the_library(codec, text):
    [ids], alike = codec.encode([text])
    ids = ids.tolist()
    assert alike == [True] and ids == codec.library.encode(text)
    assert codec.decode(ids) == codec.library.decode(ids)


def test_documents(spark, codec, tmp_path):
    rows = [(i % 12 or None, t, "clash") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = piece_codec.document_pieces(spark, str(tmp_path), MODEL)
    expected = []
    for i, text, _ in rows:
        ids = codec.library.encode(text or "")
        expected.append((i, len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         sha256(codec.library.decode(ids).encode()).hexdigest(), True, True))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert piece_codec.encode_texts(docs.limit(0), MODEL).count() == 0


def test_missing_ids_are_an_empty_text(spark):
    rows = spark.createDataFrame([(1, None), (2, [259, 29916]), (3, []), (4, None), (5, [259, 29891])], "doc_id int, ids array<int>").coalesce(1)
    found = {r.doc_id: (r.ids, r.decoded, r.decoded_alike) for r in piece_codec.decode_ids(rows, MODEL).collect()}
    assert [found[i][1] for i in (1, 3, 4)] == ["", "", ""] and found[1][0] is None
    assert found[2][1].strip() and found[5][1].strip() and found[2][1] != found[5][1]
    assert all(alike for _, _, alike in found.values())


def test_forgets_words_beyond_the_limit(codec, monkeypatch):
    monkeypatch.setattr(piece_codec, "MOST_WORDS", 2)
    text = "some few words that come again: some few words"
    assert codec.encode([text])[0][0].tolist() == codec.library.encode(text)


def test_other_ids_than_the_library_has_are_reported(codec, monkeypatch):
    monkeypatch.setattr(codec, "merge", lambda word: [5])
    assert codec.encode(["unheardof words", ""])[1] == [False, True]
