"""Token lengths and the corpus pipeline on the sample tables."""

from __future__ import annotations

import base64
import os

import pytest

import corpus_pipeline
from tillroll.llm import token_lengths


def test_length_report(spark, tmp_path):
    # A vocabulary of single bytes makes the number of tokens the number of bytes.
    vocabulary = tmp_path / "bytes.tiktoken"
    vocabulary.write_bytes(b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)))
    texts = [None, "", "abc", "abc", "é", "a" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    report = token_lengths.limit_report(token_lengths.token_counts(docs, str(vocabulary)))
    sizes = [len((t or "").encode()) for t in texts]
    rows = report.collect()
    assert {r.length for r in rows} == set(sizes)
    for r in rows:
        assert r.docs_within == sum(s <= r.length for s in sizes)
        assert r.tokens_within == sum(s for s in sizes if s <= r.length)
        assert r.tokens_kept == sum(min(s, r.length) for s in sizes)
    assert {r.share: r.length for r in token_lengths.length_quantiles(report, (0.5, 1.0)).collect()} == {0.5: 2, 1.0: 3000}
    assert token_lengths.limit_report(token_lengths.token_counts(docs.limit(0), str(vocabulary))).count() == 0


@pytest.fixture(scope="module")
def counter():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return token_lengths.TokenCounter(file.read())


@pytest.mark.parametrize("blank", [" ", "\n", " \n\t", "\x85\u3000"])
@pytest.mark.parametrize("around", [("", ""), ("a", ""), ("", "b"), ("it's", "'s"), ("é ", " 1\n"), ("x\n", "\x1c!")])
def test_long_blank_runs_count_as_the_encoder_does(counter, blank, around):
    text = (blank * 1500).join([*around, "more words"])
    assert counter.count(text) == len(counter.texts.encode_ordinary(text))


def test_millions_of_blanks_are_counted(counter):
    assert counter.count("a" + " " * 5_000_000 + "b") == 5_000_001
    assert counter.count("\n" * 5_000_000) == 2_500_000


def test_pipeline_keeps_documents_columns_and_order(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, sf001)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= left.count()
        left = kept.checkpoint()
    mixed = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in left.collect()}
    assert mixed.where("taken <= 0").count() == 0
