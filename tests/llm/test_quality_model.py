"""The quality model on made-up texts: held-out accuracy, odd texts, and its trees against full searches."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from orderlens.llm import quality_model


def test_held_out_accuracy_and_odd_rows(spark, tmp_path):
    random.seed(4)
    words = ["".join(random.choices("abcdefgh", k=random.randint(2, 9))) for _ in range(400)]
    texts: dict[int, str | None] = {}
    for i in range(600):
        chosen = random.choices(words, k=random.randint(20, 200))
        if i % 3 == 0:  # spoilt on purpose
            chosen = [w + "%%" for w in chosen] if i % 2 else [w for w in chosen[:10] for _ in range(9)]
        texts[i] = " ".join(chosen)
    texts |= {600: None, 601: "", 602: " \n ", 603: "one", 604: "é¡日本 " * 50_000}
    spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], "doc_id long, text string, id string, features string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 3 != 0), 0) for i in range(600)] + [(7, 0, 0), (8, None, 0), (603, None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = {r.doc_id: r for r in quality_model.document_quality_scores(spark, str(tmp_path)).collect()}
    assert rows.keys() == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for i, r in rows.items())
    held = [i for i in range(600) if rows[i].held_out]
    assert sum(rows[i].predicted == (i % 3 != 0) for i in held) >= 0.97 * len(held)
    assert rows[600].score == rows[601].score == rows[602].score


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "id long, good int")
    assert [r.score for r in quality_model.score(docs, none).collect()] == [0.5] * 3
    assert quality_model.score(docs.limit(0), none).collect() == []


def test_measures():
    got = dict(zip(quality_model.FEATURES, quality_model.measure_text("Aa aa aa #1.\nb\n\nb\n")))
    expected = {
        "distinct_words": 4 / 6, "top_word": 2 / 6, "repeated_next": 2 / 6, "repeated_lines": 1 / 3, "words_per_line": 2,
        "symbols": 1 / 11, "digits": 1 / 11, "stops": 1 / 11, "capitals": 1 / 8, "word_length": 11 / 6,
    }
    assert {k: got[k] for k in expected} == pytest.approx(expected)


def test_trees_find_the_best_cuts():
    rng = np.random.default_rng(2)
    gradient, weight = rng.standard_normal(12), rng.uniform(1, 2, 12)

    def gain(parts):
        return sum(gradient[p].sum() ** 2 / (weight[p].sum() + quality_model.SMOOTHING) for p in parts)

    best = max(range(1, 12), key=lambda c: gain([slice(0, c), slice(c, None)]))
    tree = quality_model.feature_tree(gradient, weight, leaves=2)
    assert np.flatnonzero(np.diff(tree)).tolist() == [best - 1]
    table = np.zeros((8, 8))
    table[:3, 5:] = 4.0
    found, values = quality_model.pair_tree(table, np.ones((8, 8)))
    assert found > 0 and np.allclose(values[:3, 5:], 36 / (9 + quality_model.SMOOTHING)) and np.count_nonzero(values) == 9
