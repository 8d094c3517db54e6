"""The corpus operators against brute force, on small texts made up for these tests."""

from __future__ import annotations

import gzip
import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import (
    decontamination,
    hashing,
    language_id,
    ngram_join,
    page_text,
    personal_data,
    quality_rules,
    repeated_passages,
    sentence_pieces,
    suffix_tree_lm,
    warc,
)
from orderlens.llm.tables import BATCH_BYTES, id_and_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, row string, n string"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Near copies, shared passages, repeated rows, and odd rows: null, empty, blank, one word, one very long text."""
    random.seed(7)
    vocabulary = [f"w{i}" for i in range(200)]
    bases = [random.choices(vocabulary, k=n) for n in (150, 80, 9)]
    rows: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two", "the " * 300, "é¡日本 " * 60, " ".join(random.choices(vocabulary, k=30_000))]
    for _ in range(150):
        words = list(random.choice(bases))
        for _ in range(random.randint(0, 4)):
            words[random.randrange(len(words))] = random.choice(vocabulary)
        rows.append(random.choice([" ", "\n"]).join(words))
        first = random.randint(0, 60)
        rows.append(" ".join(random.choices(vocabulary, k=20) + bases[0][first : first + 70] + random.choices(vocabulary, k=5)))
    return dict(enumerate(rows + rows[:20]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_linked_groups(docs, texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lowered(text))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.linked_groups(docs, size, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def without_repeats(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    """Words, removed words and kept text of each text, by comparing all windows."""
    size, first = repeated_passages.WINDOW, {}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i, w in words.items():
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k : k + size]), i)
    expected = {}
    for i, w in words.items():
        gone = {x for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < i for x in range(k, k + size)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return expected


def test_repeated_passages(docs, texts):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.drop_repeats(docs).collect()}
    assert got == without_repeats(texts)


def test_passages_repeated_within_a_text(spark):
    random.seed(5)
    fresh = (f"f{i}" for i in range(100_000))
    texts = {}
    for i in range(0, 40, 2):
        passage, before, after = ([next(fresh) for _ in range(n)] for n in (random.randint(50, 90), 60, 60))
        texts[i] = " ".join([next(fresh), *passage, next(fresh)])
        texts[i + 1] = " ".join([*before, *passage, *after, next(fresh)] + [*before, *passage, *after] * 2)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.drop_repeats(docs).collect()}
    assert got == without_repeats(texts)


def test_tokens_equal_the_library(docs, texts):
    model = sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in sentence_pieces.encode(docs, model, with_text=True).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.token_ids, r.decoded) == (ids, library.decode(ids) if ids else "")
    tokenizer = sentence_pieces.tokenizer(model)
    random.seed(1)
    for _ in range(2000):
        text = "".join(random.choices("ab  \n\t▁théing日本😀.,12\x00", k=random.randint(0, 50)))
        assert tokenizer.encode(text) == library.encode(text)
        assert tokenizer.decode(tokenizer.encode(text)) == library.decode(library.encode(text))


def test_scores(docs, texts):
    words = {i: WORD.findall(lowered(t)) for i, t in texts.items()}
    trained = [w for i, w in words.items() if i % 3]
    counts = Counter(x for w in trained for x in w) | Counter({"": len(trained)})
    total, kinds = sum(counts.values()), len(counts)
    for r in suffix_tree_lm.score_texts(docs, "doc_id % 3 <> 0").collect():
        tokens = [*words[r.doc_id], ""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens), rel_tol=1e-9)
        assert r.score < 0


def test_quality_measures(docs, texts):
    for r in quality_rules.judge(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {x for k, w in enumerate(windows) if often[w] > 1 for x in range(k, k + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_symbols, r.n_distinct) == (len(re.findall(r"[#*$%&|<>]", text)), len(set(words)))


def test_toxic_words_are_learned_from_labels(spark):
    # Made-up texts: two invented insults, one of them with endings, among invented words.
    random.seed(11)
    plain = ["".join(random.choices("abcdefgh", k=7)) for _ in range(300)]
    rows = []
    for i in range(120):
        insults = ["Grumpfel", "schnörz" + random.choice(["en", "te", "is"])] if i % 3 == 0 else []
        rows.append((i, " ".join(random.choices(plain, k=60) + insults), int(i % 3 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    stems = quality_rules.toxic_stems(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    assert stems == ["grumpfel", "schnörz"]
    texts = ["schnörzal, GRUMPFEL", "one grumpfel", "angrumpfel unschnörz", None]
    new = spark.createDataFrame([(i, t and " ".join(plain[:60]) + " " + t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n_toxic, r.n_toxic_stems, r.toxic_words, r.toxic_variety) for r in quality_rules.judge(new, stems=stems).collect()}
    assert found == {0: (2, 2, -1, -1), 1: (1, 1, 0, 0), 2: (0, 0, 1, 1), 3: (0, 0, 1, 1)}
    assert quality_rules.toxic_stems(labelled, labelled.where("false").select("doc_id", "toxic")) == []


def test_personal_data(spark):
    # Made-up addresses and numbers; the card number is a public test number.
    text = "é a@b.c_d@e.f 1.2.3.4.5 300.1.1.1 card 4111 1111-1111 1111, 4111111111111112 +1 (305) 555-1234 iban DE89370400440532013000 123-45-6789"
    rows = [(1, text), (2, None), (3, ""), (4, "a@b.c " * 500)]
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)
    found = {r.doc_id: [(s.kind, (r.text or "")[s.start : s.end]) for s in r.personal_spans] for r in personal_data.find(docs).collect()}
    assert found[1] == [
        ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (305) 555-1234"),
        ("iban", "DE89370400440532013000"),
    ]
    assert found[2] == found[3] == [] and found[4] == [("email", "a@b.c")] * 500
    masked = {r.doc_id: r for r in personal_data.mask(docs).collect()}
    assert masked[1].text.startswith("é [EMAIL][EMAIL] [IP].5 300.1.1.1 card [CARD], 4111111111111112 [PHONE] iban [IBAN] ")
    assert masked[2].text is None and masked[4].text == "[EMAIL] " * 500 and masked[1].row == "y"


def test_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.train(docs.where("doc_id % 4 <> 0"))
    found = language_id.language(F.col("text"), model)["lang"]
    right = docs.where("doc_id % 4 = 0").select((found == F.col("lang")).cast("int").alias("r")).agg(F.avg("r")).first()[0]
    assert right > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("½ ② Ⅳ",)], "text string")
    assert [r[0] for r in odd.select(found).collect()] == ["und"] * 4
    assert language_id.train(docs.where("false")).languages == []


def test_texts_stay_without_language_labels(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, "12 !", None), (3, None, None), (4, "été", None)], "doc_id long, text string, lang string")
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {(1, "und"), (4, "und")}


def test_unseen_words_take_their_longest_known_ngrams(monkeypatch):
    monkeypatch.setattr(language_id, "WORDS_AT_ONCE", 2)
    monkeypatch.setattr(language_id, "KEPT_WORDS", 3)
    rows = np.array([[0, 0], [-1, -3], [-2, -4], [-6, -2], [-3, -1]], dtype=float)
    model = language_id.LanguageModel(["aa", "bb"], {"house": 1}, {"ab": 2, "bc": 3, "a": 4}, rows, 3)
    scores = language_id._WordScores(model)
    expected = {"house": [-1, -3], "abc": [-4, -3], "xab": [-2, -4], "xa": [-3, -1], "aa": [-3, -1], "zz": [0, 0]}
    for text in ["house abc xab xa aa zz zz", "zz abc", "house", "aa xa"]:
        mean = np.mean([expected[w] for w in text.split()], axis=0)
        lang, score = scores.best(text)
        assert lang == model.languages[int(mean.argmax())]
        assert score == pytest.approx(10 ** mean.max() / (10**mean).sum())
    assert scores.best("12 !") == scores.best("") == scores.best(None) == ("und", 0.0)


def test_benchmark_matches(spark):
    random.seed(3)
    item = [f"Item{i}" for i in range(40)]
    edited = [*item[:38], "changed", item[39]]
    other = [f"o{i}" for i in range(500)]
    rows = [other + item + other, item[:20] + other, edited, other, []]
    docs = spark.createDataFrame([(i, " ".join(w) if w else None) for i, w in enumerate(rows)], "doc_id long, text string")
    items = spark.createDataFrame([(7, ", ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = docs.select("doc_id", F.inline(decontamination.benchmark_matches(F.col("text"), items))).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found] == [(0, 7, 500, 40), (2, 7, 0, 40)]
    assert found[0].similarity == 1.0 and 0.8 <= found[1].similarity < 1
    none = docs.select(F.size(decontamination.benchmark_matches(F.col("text"), items.where("false"))).alias("n"))
    assert {r.n for r in none.collect()} == {0}


def test_benchmark_items_in_any_script_and_punctuation():
    item = "Which of these planets, seen from the Earth, is the brightest one in the evening sky after sunset today?"
    chinese = "昨天晚上镇上的居民聚集在桥边一起清理河岸为节日做准备"
    index = decontamination.ItemIndex([1, 2], [item, chinese])
    for text, found in (
        (item.replace(" ", "\u00a0"), 1), (item.replace(", ", "\u2014"), 1), (" ".join(f"\u201c{w}\u201d" for w in item.split()), 1),
        (f"新闻{chinese}。完", 2), ("Which of these cities has the most people in it and why is that so, do you think, today or ever?", None),
    ):
        words = decontamination.fold_words(pa.array([f"Some words before it. {text} And some more after it."]))
        assert [m["item_id"] for m in index.matches(words.windows(decontamination.SHINGLE))] == ([found] if found else [])


def test_texts_shorter_than_a_benchmark_item():
    item = [f"item{i}" for i in range(40)]
    index = decontamination.ItemIndex([7], [" ".join(item)])
    for words, similarity in ((item[:38], 34 / 36), (item[3:], 33 / 36), (item[:20], None)):
        shingles = decontamination.fold_words(pa.array([" ".join(words)])).windows(decontamination.SHINGLE)
        expected = [{"item_id": 7, "first_word": 0, "n_words": len(words), "similarity": similarity}] if similarity else []
        assert index.matches(shingles) == expected


def test_page_text():
    page = """<html><head><title>T</title><script>var a = "<p>";</script></head><body><header>Site</header><div id="menu"><a href=x>Home</a></div>
    <div class="content"><h2>A &amp; title</h2><p>This is the first paragraph of the story, and it is long enough to hold the words that we look for.</p>
    <p>Short\n one.</p><p>It was the end of the day, and the people of the town went to the house by the river.</p></div>
    <div class="comments"><p>I like this and that of the article a lot, it is the best of all that I have read.</p></div><footer>&copy; x</footer>"""
    text = page_text.main_text(page)
    assert text.startswith("A & title This is the first") and " Short one. It was" in text and text.endswith("by the river.")
    assert page_text.main_text("<article><p>Tiny.<p>Text <b>he</b>re</article><p>Outside of the article there is a text that is as good.") == "Tiny. Text here"
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<script>never closed") == ""


@pytest.mark.parametrize("story", [
    "Wczoraj wieczorem mieszkańcy miasteczka spotkali się przy moście, żeby wspólnie posprzątać brzeg rzeki przed świętem. " * 3,
    "Вчера вечером жители городка собрались у моста, чтобы вместе убрать берег реки перед праздником.",
    "昨天晚上，镇上的居民聚集在桥边，一起清理河岸，为即将到来的节日做准备。",
])
def test_page_text_in_other_languages(story):
    page = f"<div><a href=x>{story}</a></div><div><p>{story}</p><p>{story}</p></div><div>© {story}</div>"
    assert page_text.main_text(page) == f"{story.strip()} {story.strip()}"
    quote = "It was the end of the day, and the people of the town went to the house by the river."
    assert page_text.main_text(f"<p>{story * 9}</p><p>{quote}</p>") == f"{' '.join((story * 9).split())} {quote}"


def test_archive_records(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Long: a\r\n b\r\n\r\n<p>caf\xe9</p>"
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:x:1>", "WARC-Target-URI": "http://x.example/", "WARC-Date": "2024-01-01T00:00:00Z"}
    records = [warc.write_record(source, http), warc.write_record({"WARC-Type": "request"}, b""), None, b""]
    rows = warc.derivatives(spark.createDataFrame([(r,) for r in records], "record binary")).collect()
    assert [(r.warc_type, r.refers_to, r.target_uri) for r in rows] == [(k, "<urn:x:1>", "http://x.example/") for k in ("metadata", "conversion")]
    assert b"http-header-x-long: a b\r\n" in rows[0].content and warc.digest(b"<p>caf\xe9</p>").encode() in rows[0].content
    headers, content = warc.read_record(warc.write_record(rows[1].headers, bytes(rows[1].content)))
    assert content.decode() == "café" and headers["WARC-Block-Digest"] == warc.digest(content) and headers["WARC-Refers-To"] == "<urn:x:1>"


def test_page_text_inside_layout_elements():
    story = "<h1>Title</h1><p>First part.</p>"
    topics = '<h2 id="related-work">Related work</h2><p>Second.</p><section id="social-impact"><p>Third.</p></section>'
    whole = "Title First part. Related work Second. Third."
    article = f"<article>{story}{topics}</article>"
    for page in (
        f'<div class="wrapper has-sidebar">{article}<div class="sidebar">Other news</div></div>',
        f"<body><form action=x><nav>Menu</nav>{article}<input name=y></form></body>",
        f'<div class="page-with-banner banner">Offer{article}</div>',
        f'{article}<div class="user-comments"><article>Nice one!</article></div>',
        f'<div class="comments"><article>Nice one!</article></div>{article}',
        f'<article>{story}{topics}<div id="comments">Nice one!</div><div class="share-buttons">Share</div></article><aside><article>Teaser</article></aside>',
    ):
        assert page_text.main_text(page) == whole


def test_malformed_archive_records():
    http = b"HTTP/1.1 200 OK\r\ncontent-type: text/html; charset=%s\r\n\r\n<p>text"
    head = b"WARC/1.0\r\nwarc-type: response\r\nwarc-record-id: <urn:x:1>\r\nWARC-TARGET-URI: http://x.example/\r\ncontent-length: %s\r\n\r\n"
    for length, charset in ((b"x", b"utf-8"), (b"", b"idna"), (b"-3", b"hex"), ("²".encode(), b"undefined"), (b"9999", b"none")):
        records = warc.derive_records(head % length + http % charset)
        assert [(r[1], r[2], r[3]) for r in records] == [("<urn:x:1>", k, "http://x.example/") for k in ("metadata", "conversion")]
        assert records[1][-1] == b"text"


def test_archived_text_is_whole():
    page = b"""<head><title>A &amp; B</title><style>p {}</style></head><nav><a href=x>Home</a></nav><form><p>Story<script>x</script>
    <select><option>One<option>Two</select></form><div class="comments">Nice</div><footer>Contact</footer>"""
    packed = gzip.compress(page)
    chunked = b"".join(b"%x\r\n%s\r\n" % (len(x), x) for x in (packed[:50], packed[50:])) + b"0\r\n\r\n"
    bodies = [("", page), ("Content-Encoding: gzip\r\n", packed), ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n", chunked)]
    bodies.append((bodies[-1][0], page))  # stored decoded, under the headers it was sent with
    for headers, body in bodies:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{headers}\r\n".encode() + body
        records = warc.derive_records(warc.write_record({"WARC-Type": "response", "WARC-Record-ID": "<urn:x:1>"}, http))
        assert records[1][-1].decode().split("\n") == ["A & B", "Home", "Story", "One", "Two", "Nice", "Contact"]
    unknown = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: br\r\n\r\n\xff\xfe\x00"
    assert len(warc.derive_records(warc.write_record({"WARC-Type": "response", "WARC-Record-ID": "<urn:x:1>"}, unknown))) == 1


def test_empty_tables(docs):
    none = docs.where("false")
    assert ngram_join.linked_groups(none).count() == repeated_passages.drop_repeats(none).count() == 0
    assert suffix_tree_lm.score_texts(none).count() == quality_rules.judge(none).count() == 0
    digest = hashlib.sha256(b"").hexdigest()
    assert personal_data.mask(none).select(F.lit(digest)).count() == 0


def test_long_texts_reach_workers_in_bounded_batches(spark):
    size = 1 << 20
    docs = spark.range(0, 24, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.lit(size)).alias("text"))

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    found = [r["n"] for r in id_and_text(docs, "doc_id", "text").mapInArrow(measure, "n long").collect()]
    assert sum(found) >= 24 * size
    assert max(found) <= BATCH_BYTES + 2 * size


def test_hashing_a_batch_takes_little_memory():
    batch = pa.record_batch({"text": ["one two three " * 700] * 400})

    def run():
        return sum(len(hashing.hash_words(part.column("text")).hashes) for part in hashing.chunks(batch))

    run()  # fills the tables that are kept between calls
    tracemalloc.start()
    assert run() == 3 * 700 * 400
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 << 20
