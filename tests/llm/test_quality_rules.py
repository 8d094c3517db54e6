"""The verdicts of the quality rules against expectation-maximisation in plain Python, over made-up texts."""

from __future__ import annotations

import math
import random

from orderlens.llm import quality_rules
from orderlens.llm.quality_rules import MOST, RULES


def posteriors(votes: list[list[int]]) -> list[float]:
    """The chance that each document is good, estimated document by document."""
    prior, weight, n = 0.9, 0.2, len(votes)
    start = [{side: dict(zip((-1, 0, 1), getattr(r, side))) for side in ("good", "bad")} for r in RULES]
    chances = start

    def judge() -> list[float]:
        result = []
        for v in votes:
            odds = math.log(prior / (1 - prior))
            for k, x in enumerate(v):
                odds += max(-MOST, min(MOST, math.log(chances[k]["good"][x] / chances[k]["bad"][x])))
            result.append(1 / (1 + math.exp(-odds)))
        return result

    for _ in range(50):
        good = judge()
        prior = (sum(good) / n + 0.9 * weight) / (1 + weight)
        chances = []
        for k in range(len(RULES)):
            sides = {}
            for side, share in (("good", good), ("bad", [1 - g for g in good])):
                counts = {x: weight * n * start[k][side][x] + sum(s for s, v in zip(share, votes) if v[k] == x) for x in (-1, 0, 1)}
                sides[side] = {x: c / sum(counts.values()) for x, c in counts.items()}
            chances.append(sides)
    return judge()


def test_verdicts(spark, tmp_path):
    random.seed(6)
    words = ["".join(random.choices("abcdefghij", k=random.randint(3, 8))) for _ in range(900)]
    texts: dict[int, str | None] = {}
    for i in range(300):
        chosen = random.sample(words, 120)
        if i % 10 == 0:  # spoilt on purpose: marks after each word
            chosen = [w + "%%" for w in chosen]
        elif i % 10 == 1:  # invented insults
            chosen[5:9] = ["grumpfel", "schnorz", "grumpfel", "schnorz"]
        elif i % 10 == 2:  # one fault alone
            chosen = [w.upper() if k % 2 else w for k, w in enumerate(chosen)]
        texts[i] = " ".join(chosen)
    texts |= {300: None, 301: "", 302: "few words", 303: "the same words again " * 30}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 == 1)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    rows = {r.doc_id: r for r in quality_rules.document_quality(spark, str(tmp_path)).collect()}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    votes = {r.doc_id: [r[rule.name] for rule in RULES] for r in quality_rules.judge(docs, stems=["grumpfel", "schnorz"]).collect()}
    expected = dict(zip(votes, posteriors(list(votes.values()))))
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        assert r.base_failed == (i >= 300) and math.isclose(r.p_good, expected[i], rel_tol=1e-6)
        assert r.kept == (i < 300 and expected[i] >= 0.5)
    assert [i for i in range(300) if not rows[i].kept] == [i for i in range(300) if i % 10 < 2]
    assert all(votes[i].count(-1) == 1 for i in range(300) if i % 10 == 2)
