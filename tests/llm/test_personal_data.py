"""Personal data against plain Python, on made-up addresses and numbers."""

from __future__ import annotations

import hashlib
import random
import re
import time

from orderlens.llm import personal_data

KINDS = ["email", "ip", "card", "phone"]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    def find(pattern, valid):
        return [m.span() for m in re.finditer(pattern, text) if valid(m[0], re.sub("[^0-9]", "", m[0]))]

    return {
        "email": find(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": find(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) <= 255 for x in m.split("."))),
        "card": find(r"[0-9]([\x20-]?[0-9])+", lambda m, d: 13 <= len(d) <= 19 and luhn(d)),
        "phone": find(r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
    }


def test_documents_equal_plain_python(spark, tmp_path):
    random.seed(8)
    parts = ["a@b.c", "x.y@", "@", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (305) 555-1234", "+", " ", ".", "-", "7", "12", "é", "日本", "😀", "\n", "card", "word "]
    texts = ["".join(random.choices(parts, k=random.randint(0, 60))) for _ in range(400)] + [None, ""]
    texts += ["".join(random.choices(parts, k=3000))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data.document_personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = base_spans(texts[r.doc_id] or "")
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(len(expected[k]) for k in KINDS)
        listed = [f"{k}:{a}:{b}" for k in KINDS for a, b in expected[k]]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) | {""}

    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r.personal_spans for r in personal_data.find(docs).collect()}
    for r in personal_data.mask(docs).collect():
        text, at, out = texts[r.doc_id], 0, ""
        for s in sorted(found[r.doc_id], key=lambda s: (s.start, -s.end)):
            if s.start >= at:
                out += text[at : s.start] + f"[{s.kind.upper()}]"
            at = max(at, s.end)
        assert r.text == (text and out + text[at:]) and r.spans == "x"


def test_time_grows_with_the_number_of_matches(spark):
    many = 100_000
    docs = spark.createDataFrame([(1, "a@b.c " * many)], "doc_id long, text string")
    start = time.time()
    assert personal_data.mask(docs).first().text == "[EMAIL] " * many
    assert time.time() - start < 60
