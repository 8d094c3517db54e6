"""Judge documents by weakly supervised quality rules, with Spark SQL functions.

Each rule votes 1 (good), -1 (bad) or 0 (abstains).  Expectation-maximisation
estimates how often a good and a bad document gets each vote, from the counts of
the vote patterns over all documents, and a document is kept if the posterior
probability that it is good is at least one half.  No vote counts as fully
reliable: each fault is watched by two rules, and one bad vote among good ones
does not remove a document.

There are at most 3 ** len(RULES) patterns, so their counts are a small table
whatever the number of documents.

Toxic words are learned from labelled documents as word beginnings, so that one
entry covers the forms of a word in any language written with letters and spaces.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import Workspace, id_and_text, read_table

SPACE = r"[\\x20\\x09-\\x0D]+"
STEM = (3, 8)  # letters of a word's beginning, at least and at most
LABELLED = 30_000  # labelled documents that toxic words are learned from, at most
TOXIC_SHARE = 0.8  # of the labelled documents that hold a toxic stem
PACKED = 50_000
MOST = 4.0  # log-odds that one vote adds or takes, at most


@dataclass(frozen=True)
class Rule:
    """``vote`` is SQL over the measures.  ``bad`` and ``good`` are the chances of votes (-1, 0, 1) to start from."""

    name: str
    vote: str
    bad: tuple[float, float, float] = (0.3, 0.1, 0.6)
    good: tuple[float, float, float] = (0.01, 0.04, 0.95)


def _rule(name: str, bad: str, good: str) -> Rule:
    return Rule(name, f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END")


RULES = [
    _rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    _rule("punctuation", "n_marks > 0.08 * word_chars", "n_marks <= 0.05 * word_chars"),
    _rule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals <= 0.15 * word_chars"),
    _rule("word_length", "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words", "word_chars BETWEEN 3.5 * n_words AND 9 * n_words"),
    _rule("repeated_words", "n_repeat_words > 0.4 * n_words", "n_repeat_words <= 0.25 * n_words"),
    _rule("varied_words", "n_distinct < least(0.25 * n_words, 200)", "n_distinct >= least(0.4 * n_words, 300)"),
    _rule("repeated_lines", "n_dup_lines > greatest(2, 0.3 * n_lines)", "n_dup_lines <= greatest(2, 0.15 * n_lines)"),
    _rule("toxic_words", "n_toxic > greatest(1, 0.002 * n_words)", "n_toxic = 0"),
    _rule("toxic_variety", "n_toxic_stems > 1 + n_words / 5000", "n_toxic_stems = 0"),
]


def toxic_stems(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[str]:
    """Beginnings of words that mark a document as toxic, learned from ``labels`` (``id_col``, ``toxic`` 0 or 1).

    At most ``LABELLED`` documents are read, picked by a hash of their ids.  A stem counts if at least
    five toxic documents hold it and few others do.  Of stems found in the same documents the longest
    stays, so that "idiot" does not turn into "idi".
    """
    known = labels.where("toxic in (0, 1)").select(F.col(id_col).alias("id"), "toxic").orderBy(F.xxhash64(id_col), "toxic").limit(LABELLED)
    low, high = STEM
    words = rf"filter(array_distinct(split(lower(text), '[^\\p{{L}}]+')), w -> length(w) >= {low})"
    stems = f"explode(array_distinct(flatten(transform({words}, w -> transform(sequence({low}, least({high}, length(w))), k -> left(w, k)))))) AS stem"
    held = id_and_text(docs, id_col, text_col).join(F.broadcast(known), "id").selectExpr("toxic", stems)
    counts = held.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).where("toxic >= 5")
    often = {r["stem"]: (r["toxic"], r["all"]) for r in counts.where(f"toxic >= {TOXIC_SHARE / 2} * all").collect()}
    found = {x: n for x, (n, held_by) in often.items() if n >= TOXIC_SHARE * held_by}
    found = found.keys() - {x[:-1] for x, n in found.items() if n >= 0.8 * often.get(x[:-1], (math.inf, 0))[0]}
    return sorted(x for x in found if not any(x[:k] in found for k in range(low, len(x))))


def _find_stems(stems: Sequence[str]) -> str:
    """SQL for the beginnings of words in ``text`` that are among the stems."""
    if not stems:
        return "cast(array() AS array<string>)"
    by_letter: dict[str, list[str]] = {}
    for stem in stems:
        by_letter.setdefault(stem[0], []).append(stem[1:])
    choices = "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items())
    return rf"regexp_extract_all(lower(text), '(?<!\\p{{L}})(?:{choices})', 0)"


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stems: Sequence[str] = ()) -> DataFrame:
    """Counts over each whole text that the rules judge; a null text counts as empty.

    ``n_repeat_words`` counts the words in three-word windows that occur twice or more in
    the text.  Windows are sorted by hash, which brings equal ones together.  A text of up to
    ``PACKED`` words packs hash and place into one number, which sorts faster; in longer texts
    too few bits would be left for the hash.
    """
    rows = id_and_text(docs, id_col, text_col).selectExpr("id", "coalesce(text, '') AS text")
    rows = rows.selectExpr("*", f"array_remove(split(text, '{SPACE}'), '') AS words", r"filter(split(text, '\n'), x -> x RLIKE '[^\\x20\\x09-\\x0D]') AS lines")
    rows = rows.selectExpr("*", "size(words) AS n", "array_join(words, '') AS joined", "transform(words, x -> xxhash64(x)) AS hashes")
    window = "xxhash64(hashes[i], hashes[i + 1], hashes[i + 2])"
    packed = f"sort_array(transform(sequence(0, n - 3), i -> pmod({window}, 9223372036854775807 div n - 1) * n + i))"
    pairs = f"sort_array(transform(sequence(0, n - 3), i -> struct({window} AS key, i AS place)))"
    rows = rows.selectExpr("*", f"CASE WHEN n BETWEEN 4 AND {PACKED} THEN {packed} END AS packed", f"CASE WHEN n > {PACKED} THEN {pairs} END AS pairs")
    rows = rows.selectExpr("*", "coalesce(transform(packed, x -> x div n), pairs.key) AS keys", "coalesce(transform(packed, x -> int(x % n)), pairs.place) AS found")
    rows = rows.selectExpr("*", "filter(found, (x, i) -> keys[i] <=> get(keys, i - 1) OR keys[i] <=> get(keys, i + 1)) AS places")
    rows = rows.selectExpr("*", f"{_find_stems(stems)} AS toxic")
    return rows.selectExpr(
        f"id AS `{id_col}`",
        "cast(n AS bigint) AS n_words",
        "cast(length(joined) AS bigint) AS word_chars",
        "cast(length(regexp_replace(joined, '[^#*$%&|<>]+', '')) AS bigint) AS n_symbols",
        "cast(size(lines) - size(array_distinct(lines)) AS bigint) AS n_dup_lines",
        "cast(coalesce(size(array_union(array_union(places, transform(places, x -> x + 1)), transform(places, x -> x + 2))), 0) AS bigint) AS n_repeat_words",
        "cast(size(lines) AS bigint) AS n_lines",
        r"cast(length(regexp_replace(joined, '[^\\p{Lu}]+', '')) AS bigint) AS n_capitals",
        r"cast(length(regexp_replace(joined, '[\\p{L}\\p{N}]+', '')) AS bigint) AS n_marks",
        "cast(size(array_distinct(hashes)) AS bigint) AS n_distinct",
        "size(toxic) AS n_toxic",
        "size(array_distinct(toxic)) AS n_toxic_stems",
    )


def fit(votes: DataFrame, rules: list[Rule] = RULES, rounds: int = 50, weight: float = 0.2) -> tuple[float, list[dict[int, float]]]:
    """Prior log-odds of a good document, and for each rule the log-odds that each vote adds.

    ``votes`` has one column a rule.  The chances that a rule starts from count as ``weight``
    of the documents, which keeps the two classes from trading places.
    """
    patterns = [(tuple(r[: len(rules)]), r["count"]) for r in votes.groupBy(*[r.name for r in rules]).count().collect()]
    return fit_patterns(patterns, rules, rounds, weight)


def fit_patterns(patterns: list[tuple[tuple[int, ...], int]], rules: list[Rule], rounds: int, weight: float) -> tuple[float, list[dict[int, float]]]:
    """``fit`` for the numbers of documents with each pattern of votes."""
    total = sum(n for _, n in patterns)
    good, chances = 0.9, [(dict(zip((-1, 0, 1), r.bad)), dict(zip((-1, 0, 1), r.good))) for r in rules]
    start = chances

    def odds() -> tuple[float, list[dict[int, float]]]:
        return math.log(good / (1 - good)), [{v: max(-MOST, min(MOST, math.log(g[v] / b[v]))) for v in b} for b, g in chances]

    for _ in range(rounds if total else 0):
        prior, added = odds()
        share = [1 / (1 + math.exp(-prior - sum(a[v] for a, v in zip(added, p)))) for p, _ in patterns]
        sums = sum(s * n for s, (_, n) in zip(share, patterns))
        good = (sums + 0.9 * weight * total) / (total * (1 + weight))
        chances = []
        for k in range(len(rules)):
            bad_votes, good_votes = ({v: weight * total * x for v, x in side.items()} for side in start[k])
            for s, (p, n) in zip(share, patterns):
                good_votes[p[k]] += s * n
                bad_votes[p[k]] += (1 - s) * n
            chances.append(tuple({v: x / sum(side.values()) for v, x in side.items()} for side in (bad_votes, good_votes)))
    return odds()


def posterior(prior: float, added: list[dict[int, float]], rules: list[Rule] = RULES) -> Column:
    terms = [F.expr(f"CASE `{r.name}` " + " ".join(f"WHEN {v} THEN {x!r}D" for v, x in a.items()) + " END") for r, a in zip(rules, added)]
    return 1 / (1 + F.exp(-(F.lit(prior) + sum(terms, F.lit(0.0)))))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[Rule] = RULES, stems: Sequence[str] = ()) -> DataFrame:
    """The measures of each document, each rule's vote and ``p_good``.  No documents give no rows.

    ``stems`` are those of ``toxic_stems``; without them no document counts as toxic.
    """
    measures = measure(docs, id_col, text_col, stems)
    votes = Workspace(docs.sparkSession, "quality").save(measures.selectExpr("*", *[f"{r.vote} AS `{r.name}`" for r in rules]))
    return votes.withColumn("p_good", posterior(*fit(votes, rules), rules))


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measures and verdict per document; short or mostly repeated texts fail whatever the rules say."""
    failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    docs = read_table(spark, input_dir, "documents")
    stems = toxic_stems(docs, read_table(spark, input_dir, "labels"))
    return judge(docs, stems=stems).selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        f"({failed}) AS base_failed", f"NOT ({failed}) AND p_good >= 0.5 AS kept", "p_good",
    )
