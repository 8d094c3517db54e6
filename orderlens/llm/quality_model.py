"""Score text quality with a generalised additive model of features and pairs of features.

Each feature has a lookup table over its bins, and the most telling pairs of features
have two-way tables.  Boosting visits the features in turn; every visit fits a shallow
tree to what the model still gets wrong and adds a small share of it to the table.  A
score is the sum of one entry of each table, so each table shows what its feature does.

Texts are measured once, in Spark.  The model is fitted to at most ``TRAIN_ROWS``
labelled rows, chosen by a hash of their ids.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.hashing import chunks
from orderlens.llm.tables import Workspace, id_and_text, read_table

TRAIN_ROWS = 50_000
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 50, 10
RATE, SMOOTHING = 0.1, 5.0  # share of a tree that is added; weight that draws small leaves to zero

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FEATURES = [
    "log_words", "word_length", "distinct_words", "top_word", "repeated_next", "repeated_pairs", "letters",
    "capitals", "digits", "symbols", "stops", "other_marks", "repeated_lines", "words_per_line",
]

_BYTE_CLASS = np.zeros(256, np.intp)  # 0: white space and the later bytes of a character
_BYTE_CLASS[33:127] = 6
_BYTE_CLASS[0xC0:] = _BYTE_CLASS[97:123] = 1
_BYTE_CLASS[65:91], _BYTE_CLASS[48:58] = 2, 3
_BYTE_CLASS[list(b"#*$%&|<>")], _BYTE_CLASS[list(b".,;:?'-")] = 4, 5


def measure_text(text: str) -> list[float]:
    """The ``FEATURES`` of one whole text: shares and means, so that only the first depends on its length."""
    words = WORD.findall(text)
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    counts, pairs = Counter(words), Counter(zip(words, words[1:]))
    lines = Counter(line.strip() for line in text.split("\n"))
    del lines[""]
    n_lines = max(1, lines.total())
    kinds = np.bincount(_BYTE_CLASS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=7)
    marks, letters = max(1, kinds[1:].sum()), kinds[1] + kinds[2]
    return [
        float(np.log1p(n)), marks / n, len(counts) / n, max(counts.values()) / n,
        sum(c for (a, b), c in pairs.items() if a == b) / n, 1 - len(pairs) / max(1, n - 1), letters / marks,
        kinds[2] / max(1, letters), *(kinds[3:7] / marks).tolist(), 1 - len(lines) / n_lines, min(n / n_lines, 1000.0),
    ]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, features) of each document; a null text counts as empty."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                rows = [measure_text(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, pa.list_(pa.float64()))], ["id", "features"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(features, f"id {rows.schema['id'].dataType.simpleString()}, features array<double>")


@dataclass
class QualityModel:
    """``tables[f]`` is added for a feature's bin, ``pair_tables[f, g]`` for the coarser bins of two features."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability that each row of features belongs to a text of good quality."""
        bins = [np.searchsorted(e, column, "right") for e, column in zip(self.edges, values.T)]
        total = self.base + sum(t[b] for t, b in zip(self.tables, bins))
        for (f, g), table in self.pair_tables.items():
            total = total + table[self.coarse[f][bins[f]], self.coarse[g][bins[g]]]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + SMOOTHING)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + SMOOTHING)


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The best cut of a row of bins into a left and a right part: its gain and the right part's first bin."""
    left, below = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gains = _gain(left, below) + _gain(gradient.sum() - left, weight.sum() - below) - _gain(gradient.sum(), weight.sum())
    cut = int(np.argmax(gains))
    return float(gains[cut]), cut + 1


def feature_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 4) -> np.ndarray:
    """A tree over the bins of one feature, as the value of each bin."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        cuts = [(*_split(gradient[a:b], weight[a:b]), a, b) for a, b in parts if b - a > 1]
        gain, cut, a, b = max(cuts, default=(0.0, 0, 0, 0))
        if gain <= 1e-12:
            break
        parts.remove((a, b))
        parts += [(a, a + cut), (a + cut, b)]
    out = np.zeros(len(gradient))
    for a, b in parts:
        out[a:b] = _leaf(gradient[a:b].sum(), weight[a:b].sum())
    return out


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree over two features' bins: one cut of the first, then one of the second on each side.  Its gain and values."""
    best, out = 0.0, np.zeros_like(gradient)
    whole = float(_gain(gradient.sum(), weight.sum()))
    for row in range(1, len(gradient)):
        gain, sides = -whole, []
        for part in (slice(0, row), slice(row, None)):
            g, w = gradient[part].sum(axis=0), weight[part].sum(axis=0)
            more, cut = _split(g, w)
            gain += more + float(_gain(g.sum(), w.sum()))
            sides += [(part, slice(0, cut)), (part, slice(cut, None))]
        if gain > best:
            best, out = gain, np.zeros_like(gradient)
            for place in sides:
                out[place] = _leaf(gradient[place].sum(), weight[place].sum())
    return best, out


def fit(values: np.ndarray, good: np.ndarray) -> QualityModel:
    """Learn from a matrix of features and 0/1 marks.  Without rows every score is one half."""
    inner = np.arange(1, BINS) / BINS
    edges = [np.unique(np.quantile(column, inner)) if len(column) else np.empty(0) for column in values.T]
    coarse = [np.arange(len(e) + 1) * PAIR_BINS // (len(e) + 1) for e in edges]
    model = QualityModel(edges, coarse, tables=[np.zeros(len(e) + 1) for e in edges])
    if not len(good):
        return model
    share = (good.sum() + 1) / (len(good) + 2)
    model.base = float(np.log(share / (1 - share)))
    bins = [np.searchsorted(e, column, "right") for e, column in zip(edges, values.T)]
    total = np.full(len(good), model.base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f, table in enumerate(model.tables):
            gradient, weight = (np.bincount(bins[f], x, len(table)) for x in errors())
            step = RATE * feature_tree(gradient, weight)
            table += step
            total += step[bins[f]]

    cells = {(f, g): coarse[f][bins[f]] * PAIR_BINS + coarse[g][bins[g]] for f, g in combinations(range(len(edges)), 2)}

    def tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return pair_tree(*(np.bincount(cells[pair], x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in errors()))

    chosen = sorted(cells, key=lambda pair: -tree(pair)[0])[:PAIRS]
    model.pair_tables = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pair_tables.items():
            step = RATE * tree(pair)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def fit_labelled(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to the rows of ``measured`` that ``labels`` (id, good) marks 0 or 1; unmarked and contradictory ids are left out."""
    marks = labels.where("id IS NOT NULL AND good IN (0, 1)").groupBy("id").agg(F.min("good").alias("good"), F.max("good").alias("most"))
    rows = measured.join(marks.where("good = most"), "id").select("id", "features", "good")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(TRAIN_ROWS).toArrow()
    values = np.asarray(sample.column("features").combine_chunks().flatten()).reshape(-1, len(FEATURES))
    return fit(values, np.asarray(sample.column("good"), np.float64))


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score): the probability that each document is of good quality.

    ``labels`` has id and good (0 or 1) of the documents to learn from.  Null, empty and blank
    texts have the same features and so the same score.  Without labels every score is one half.
    Repeated rows get equal scores.
    """
    measured = Workspace(docs.sparkSession, "quality-model").save(measure(docs, id_col, text_col))
    model = fit_labelled(measured, labels)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column("features").flatten()).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(values))], ["id", "score"])

    return measured.mapInArrow(predict, f"id {measured.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def document_quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from learning to measure accuracy."""
    held_out = "crc32(cast({} AS string)) % 4 = 2"
    labels = read_table(spark, input_dir, "labels").where("NOT " + held_out.format("doc_id")).selectExpr("doc_id AS id", "quality AS good")
    scores = score(read_table(spark, input_dir, "documents"), labels)
    return scores.selectExpr("doc_id", held_out.format("doc_id") + " AS held_out", "score", "IF(score >= 0.7, 1, 0) AS predicted")
