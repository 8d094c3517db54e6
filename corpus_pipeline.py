"""Prepare the documents table for training a language model.

``run`` applies the stages in order to ``documents`` and returns token ids.  Each
stage's result is written to the shared folder and read back, so a stage never
repeats the work before it.  Every stage keeps the columns of ``documents``, except
the last, which returns tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontamination, language_id, ngram_join, personal_data, sentence_pieces
from orderlens.llm.tables import Workspace, read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the identified language; drop documents without any (no text or no letters).

    Without any labelled document to learn from, texts with letters stay and are undetermined.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.withColumn("lang", F.lit(language_id.UNDETERMINED)).where(F.col("text").rlike(r"\p{L}"))
    found = language_id.language(F.col("text"), model)["lang"]
    return docs.withColumn("lang", found).where(F.col("lang") != language_id.UNDETERMINED)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by five-word shingles at 0.8."""
    copies = ngram_join.linked_groups(docs, size=5, percent=80).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.benchmark_matches(F.col("text"), read_table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(found) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets and correct ``n_chars``."""
    return personal_data.mask(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, token ids and the text that they decode to."""
    model = sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentence_pieces.encode(docs, model, with_text=True)


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that pass every stage."""
    space = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = space.save(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
