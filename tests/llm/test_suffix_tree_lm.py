"""The suffix tree against one built in plain Python, on made-up texts."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.llm import suffix_tree_lm
from orderlens.llm.suffix_tree_lm import BACKOFF, DEPTH, MIN_GAIN
from orderlens.llm.tables import Workspace


def symbols(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return (*re.findall(r"[^\x20\x09-\x0D]+", lowered), "")


LEAST = 2


class PlainTree:
    def __init__(self, texts: list[str | None]) -> None:
        counts = Counter(s[k : k + n] for s in map(symbols, texts) for n in range(1, DEPTH + 2) for k in range(len(s) - n + 1))
        self.words = Counter({s[0]: n for s, n in counts.items() if len(s) == 1})
        self.total = self.words.total() + len(self.words) + 1
        self.counts = {s: n for s, n in counts.items() if n >= LEAST}
        self.next = defaultdict(dict)
        for s, n in self.counts.items():
            if len(s) > 1:
                self.next[s[:-1]][s[-1]] = n
        self.kept: set[tuple[str, ...]] = set()
        for context in sorted(self.next, key=len):
            following = self.next[context]
            gain = sum(n * math.log10(self.smoothed(context, w) / self.probability(context[1:], w)) for w, n in following.items())
            rest = counts[context] - sum(following.values())
            gain += rest * math.log10((rest + BACKOFF) / (counts[context] + BACKOFF))
            if gain >= MIN_GAIN:
                self.kept.add(context)

    def smoothed(self, context: tuple[str, ...], word: str) -> float:
        size, following = self.counts[context], self.next[context]
        left = size - sum(following.values()) + BACKOFF
        return (following.get(word, 0) + left * self.probability(context[1:], word)) / (size + BACKOFF)

    def probability(self, context: tuple[str, ...], word: str) -> float:
        if not context:
            return (self.words[word] + 1) / self.total
        return self.smoothed(context, word) if context in self.kept else self.probability(context[1:], word)

    def score(self, text: str | None) -> float:
        s = symbols(text)
        return sum(math.log10(self.probability(s[max(0, i - DEPTH) : i], s[i])) for i in range(len(s)))


@pytest.mark.parametrize("frequent", [1e-9, 5e-3, 2.0])
def test_scores_equal_a_plain_tree(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree_lm, "FREQUENT", frequent)
    monkeypatch.setattr(suffix_tree_lm, "LEAST", LEAST)
    random.seed(2)
    phrases = ["the cat sat on the mat", "A dog ran", "on the mat the cat", "é 日本 é", "once upon a time"]
    texts = [" ".join(random.choices(phrases, k=random.randint(1, 8)) + [f"w{random.randint(0, 60)}"]) for _ in range(120)]
    texts += [None, "", " \n", "unseen", texts[0], texts[0]]
    docs = spark.createDataFrame([(i % 124, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    tree = PlainTree([t for i, t in enumerate(texts) if (i % 124) % 5])
    assert {len(c) for c in tree.kept} == {1, 2}
    got = sorted((r.doc_id, r.score) for r in suffix_tree_lm.score_texts(docs, "doc_id % 5 <> 0").collect())
    expected = sorted((i % 124, tree.score(t)) for i, t in enumerate(texts))
    assert [i for i, _ in got] == [i for i, _ in expected]
    assert [s for _, s in got] == pytest.approx([s for _, s in expected], abs=1e-6)


def test_probabilities_add_up_and_word_order_matters():
    tree = PlainTree(["the cat sat on the mat", "the cat sat on the mat", "the dog sat"] * 3)
    for context in [(), ("the",), ("sat", "on"), ("never", "seen")]:
        assert sum(tree.probability(context, w) for w in [*tree.words, "unknown"]) == pytest.approx(1)
    assert tree.score("the cat sat on the mat") > tree.score("mat the on sat cat the") + 3


def test_held_out_texts_score_above_word_frequencies(spark, data_root):
    rows = suffix_tree_lm.document_scores(spark, f"{data_root}/sf0.1").where("held_out").agg({"score": "sum", "base_score": "sum"}).first()
    assert rows["sum(score)"] > rows["sum(base_score)"]


def test_saved_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    saved = Workspace(spark, "test").save(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    deadline = time.monotonic() + 20  # executors remove them in the background
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert saved.count() == 7


def test_scored_texts_leave_no_lookups_on_disk(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> dict[str, int]:
        files = disk.getAllFiles()
        found = (files.apply(i) for i in range(files.size()))
        return {name: f.length() for f in found if (name := f.getName()).startswith("shuffle_")}

    random.seed(3)
    texts = [" ".join(f"w{int(random.paretovariate(0.5)) % 20_000}" for _ in range(200)) for _ in range(2000)]
    before = shuffled()
    scored = suffix_tree_lm.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert len(scored.collect()) == len(texts)
    most, deadline = sum(map(len, texts)) / 20, time.monotonic() + 10  # executors remove files in the background
    while (left := sum(n for name, n in shuffled().items() if name not in before)) > most and time.monotonic() < deadline:
        time.sleep(0.2)
    assert left <= most
