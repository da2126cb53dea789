"""Phrases of the language model: where they end, and what their counts add to a score."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import mixing_model
from tillroll.llm.text import text_pieces


def test_phrases_equal_a_cut_word_by_word():
    rng = np.random.default_rng(3)
    keys = {}
    for n in [1, 2, *rng.integers(3, 400, 60)]:
        ids = rng.choice([*range(20), mixing_model.ESCAPE], n)
        cut, before = [], 7
        for word in ids.tolist():
            if not cut or cut[-1][1][-1] % mixing_model.PHRASE_ENDS == 0:
                cut.append((before, [word]))
            else:
                cut[-1][1].append(word)
            before = word
        starts, preceding, found = mixing_model.phrases(ids, 7)
        assert starts.tolist() == np.cumsum([0, *(len(w) for _, w in cut[:-1])]).tolist()
        assert preceding.tolist() == [b for b, _ in cut]
        for (b, w), key in zip(cut, found.tolist()):
            assert keys.setdefault((b, *w), key) == key
    assert len(set(keys.values())) == len(keys) > 500


def test_phrase_hashes_are_written_alike(spark):
    keys = [0, 1, -1, 255, -2**63, 2**63 - 1, 1234567890123456789]
    written = spark.createDataFrame([(k,) for k in keys], "key long").select(mixing_model.phrase_word(F.col("key"))).collect()
    assert [r[0] for r in written] == mixing_model.phrase_words(np.array(keys)).to_pylist()
    assert all(r[0].startswith("A") for r in written)


@pytest.mark.parametrize("weight", mixing_model.PHRASE_WEIGHTS)
def test_probabilities_after_a_word_add_up_to_one(spark, weight):
    rows = spark.createDataFrame([(0.2, 1), (0.3, 9), (0.1, None), (0.4, None)], "p double, c long")
    score = mixing_model.phrase_score(F.log10("p"), F.lit(0.0), F.col("c"), F.lit(10), F.lit(0), weight)
    assert sum(10**r[0] for r in rows.select(score).collect()) == pytest.approx(1)


def test_a_text_is_predicted_by_others_but_not_by_itself(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 300, 400)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0], texts[1]])), "doc_id long, text string")
    # The second copy of the text with id 1 is held out.
    bits = {r.doc_id: r.bits_per_byte for r in mixing_model.score_texts(docs, F.col("doc_id") != 41).collect()}
    twice = {0, 40, 41}
    assert max(bits[i] for i in twice) < 0.5 * min(bits[i] for i in range(1, 40))


def test_rows_of_many_texts_leave_a_task_in_small_batches(spark, monkeypatch):
    text = " ".join(f"w{k % 97}" for k in range(2_000))
    docs = spark.createDataFrame([(k, text) for k in range(20)], "doc_id long, text string")
    tasks, run = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, task, *rest: tasks.append(task) or run(df, task, *rest))
    mixing_model.score_texts(docs, F.lit(True))
    n = 2_000
    batch = pa.RecordBatch.from_pydict({"row": [*range(n)], "doc_id": [*range(n)], "text": [None, *[text] * (n - 1)],
                                        "held_out": [False] * n})
    made = [b.num_rows for b in tasks[-1](iter([batch]))]
    assert sum(made) > 5 * max(made)


def test_pieces_hold_all_rows_in_order():
    texts = ["a" * 30, None, "b" * 250, "", *["c" * 40] * 9]
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(rows, pa.string())}) for rows in (texts, [], [None])]
    pieces = [piece.column("text").to_pylist() for piece in text_pieces(iter(batches), 100)]
    assert [text for piece in pieces for text in piece] == [*texts, None]
    assert all(len(piece) == 1 or sum(len(text or "") for text in piece[1:]) < 100 for piece in pieces)
