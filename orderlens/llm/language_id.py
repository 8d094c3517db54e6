"""Language identification by word frequencies that back off to character n-grams.

A word that the model knows scores its log10 relative frequency in each
language.  An unseen word scores the mean over its character n-grams of the
greatest length of which any is known, then of shorter ones.  A text belongs to
the language with the highest mean over its words.

The frequencies come from Spark aggregations over labelled documents.  Only
entries above a relative frequency are kept, so a language has at most
``1 / min_share`` words, and as many n-grams of each length, however large the
corpus is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import read_table, prepare_workers

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
KEPT_WORDS = 250_000
WORDS_AT_ONCE = 10_000


@dataclass
class LanguageModel:
    """``words`` and ``grams`` map an entry to its row of ``scores``: its log10 relative frequency in each language.

    Row 0 holds zeros, for a word of which no n-gram is known.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray
    longest: int


def _frequencies(counts: DataFrame, min_share: float) -> DataFrame:
    """(kind, lang, entry, share) of the entries that hold at least ``min_share`` of their kind in a language."""
    totals = counts.groupBy("kind", "lang").agg(F.sum("n").alias("total"))
    share = (F.col("n") / F.col("total")).alias("share")
    return counts.join(F.broadcast(totals), ["kind", "lang"]).select("kind", "lang", "entry", share).where(F.col("share") >= min_share)


def train(
    labelled: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    docs_per_language: int = 4000,
    min_share: float = 2e-5,
    longest: int = 5,
) -> LanguageModel:
    """Learn from about ``docs_per_language`` labelled documents of each language, picked by a hash of the text.

    Rows without a label or a text teach nothing.  ``min_share`` bounds the model's size.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((1, 0)), longest)
    part = F.create_map(*[F.lit(x) for lang in languages for x in (lang, docs_per_language / sizes[lang])])
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < part[F.col("lang")] * (1 << 20))
    words = (
        picked.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("entry"))
        .groupBy("lang", "entry")
        .agg(F.count("*").alias("n"))
        .persist()
    )
    grams = (
        words.selectExpr("lang", "n", "concat(' ', entry, ' ') AS w")
        .selectExpr("*", "explode(sequence(1, length(w))) AS start")
        .selectExpr("*", f"explode(sequence(1, least({longest}, length(w) - start + 1))) AS kind")
        .groupBy("lang", F.expr("substring(w, start, kind)").alias("entry"))
        .agg(F.sum("n").alias("n"))
        .withColumn("kind", F.length("entry"))
    )
    found = _frequencies(words.withColumn("kind", F.lit(0)), min_share).unionByName(_frequencies(grams, min_share)).collect()
    words.unpersist()
    # An entry that a language lacks counts as half as frequent as the rarest that is kept.
    missing = np.log10(min_share / 2)
    place = {lang: i for i, lang in enumerate(languages)}
    words_and_grams: tuple[dict[str, int], dict[str, int]] = ({}, {})
    scores = [np.zeros(len(languages))]
    for r in found:
        table = words_and_grams[r["kind"] > 0]
        row = table.setdefault(r["entry"], len(scores))
        if row == len(scores):
            scores.append(np.full(len(languages), missing))
        scores[row][place[r["lang"]]] = np.log10(r["share"])
    return LanguageModel(languages, *words_and_grams, np.array(scores), longest)


class _WordScores:
    """Scores of the model's words and of the unseen words met so far, one row of ``table`` each."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.rows, self.table, self.used = dict(self.model.words), self.model.scores, len(self.model.scores)

    def add(self, words: list[str]) -> None:
        """Score unseen words by their longest known n-grams."""
        found: list[int] = []
        starts = []
        known = self.model.grams.get
        for word in words:
            framed = f" {word} "
            starts.append(len(found))
            for n in range(min(self.model.longest, len(framed)), 0, -1):
                rows = [row for i in range(len(framed) - n + 1) if (row := known(framed[i : i + n]))]
                if rows:
                    break
            found += rows or [0]
        sizes = np.diff(starts, append=len(found))
        end = self.used + len(words)
        if end > len(self.table):
            self.table = np.concatenate([self.table, np.zeros((max(end, len(self.table)), self.table.shape[1]))])
        self.table[self.used : end] = np.add.reduceat(self.model.scores[found], starts) / sizes[:, None]
        self.rows.update(zip(words, range(self.used, end)))
        self.used = end

    def best(self, text: str | None) -> tuple[str, float]:
        words = WORD.findall(text.lower()) if text else []
        # Numerals such as "½" match as words, but are not letters.
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        if self.used > KEPT_WORDS + len(self.model.scores):
            self.forget()
        unseen = list(set(words).difference(self.rows))
        for i in range(0, len(unseen), WORDS_AT_ONCE):
            self.add(unseen[i : i + WORDS_AT_ONCE])
        mean = self.table[[self.rows[w] for w in words]].mean(axis=0)
        odds = 10 ** (mean - mean.max())
        return self.model.languages[int(odds.argmax())], float(1 / odds.sum())


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` (`und` without text or letters) and ``score``, the posterior of an average word (0 to 1)."""
    prepare_workers(SparkSession.active())

    @F.arrow_udf("lang string, score double")
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = _WordScores(model)
        for texts in batches:
            langs, odds = zip(*(scores.best(t.as_py()) for t in texts)) if len(texts) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(odds, pa.float64())], names=["lang", "score"])

    # Marked so that a filter on the result does not make Spark compute it a second time.
    return best.asNondeterministic()(text)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    Documents whose crc32 of the id has remainder 2 modulo 4 are held out of the training.
    """
    docs = read_table(spark, input_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    found = language(F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
