"""Extract the main text of web pages with two-pass block rules.

A page is cut into blocks at block-level tags.  Parts that are never main text
(scripts, styles, forms, menus, and elements whose class or id says advert, cookie
notice, comments and the like) are left out.  The first pass classifies each block by length,
link density and stop-word density; short blocks without a clear sign stay open.
Where a page has hardly any known stop words, or no block has enough of them, length and link density decide alone.
The second pass gives open blocks the label of their nearest decided neighbours.
Inside an ``article`` or ``main`` element a block is main text unless it is
mostly links, and such an element, where there is one, decides for the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import read_table, prepare_workers

# Frequent function words of German, English, Spanish and French.
STOP_WORDS = frozenset(
    """aber als auch auf aus bei das dem den der des die ein eine einen er es für hat im in ist mit nicht noch oder sich sie sind
    und von war wie wird zu zum a an and are as at be but by for from had has have he her his in is it not of on or she that the
    their they this to was were which with you al como con de del el en es esta la las lo los más no o para pero por que se
    sin son su sus un una y au avec ce cette dans des du elle est et il ils je le les leur mais ne nous ou par pas pour
    qui sa ses son sont sur une vous""".split()
)
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
RAW = frozenset("script style textarea title noscript iframe".split())
SKIPPED = RAW | frozenset("head nav footer aside form button select svg template menu dialog".split())
UNWANTED = frozenset(
    """ad ads advert adverts advertisement advertisements banner banners breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer menu nav navbar navigation newsletter notice notices popup promo promos related share sharing sidebar social
    sponsored subscribe toolbar widget widgets""".split()
)
# Names that start so describe the layout around an element: "has-sidebar" is not a sidebar.
LAYOUT = frozenset("has with without no hide show".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is text without markup, and those that separate text once nothing is left out.
PLAIN = frozenset("title textarea".split())
APART = SKIPPED - frozenset("script style svg".split()) | frozenset("legend optgroup option".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    """address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li
    main ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
WORD = re.compile(r"[^\W\d_]+")
# Chinese, Japanese and Korean characters, each of which says about as much as three letters.
WIDE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")
SHORT, LONG = 70, 200
GOOD, BAD, OPEN = 1, -1, 0


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    main: bool = False
    heading: bool = False

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def unwanted_name(attributes: str, in_main: bool) -> str:
    """The first word in an element's class, role or id that says it holds no main text, or "".

    Within the main text ids name its topics ("related-work"), so only an id of one such word counts.
    """
    for kind, value in ATTRIBUTE.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = [w for w in re.split(r"[\W_]+", name) if w]
            if words and words[0] not in LAYOUT and not (in_main and kind.lower() == "id" and len(words) > 1):
                if found := next((w for w in words if w in UNWANTED), ""):
                    return found
    return ""


def blocks(page: str, whole: bool = False) -> list[Block]:
    """The blocks of a page outside skipped elements, in order; ``whole`` skips only scripts and styles.

    A form, or an element that only its name rules out, is not skipped from the page's first
    ``article`` or ``main`` element on, if it holds that.
    """
    out, block, at = [], Block(), 0
    stack: list[str] = []  # open elements that matter: skipped, main or link ones
    skipped = main = links = 0
    seen_main = False
    pos, size = 0, len(page)
    marks: list[str] = []

    def add(text: str) -> None:
        if text and not skipped:
            plain = html.unescape(text)
            block.parts.append(plain)
            block.linked += len(plain.strip()) if links else 0
            block.main = block.main or main > 0

    while pos < size:
        token = TOKEN.search(page, pos)
        if token is None:
            add(page[pos:])
            break
        add(page[pos : token.start()])
        pos = token.end()
        if not token[2]:
            continue
        closing, name = token[1], token[2].lower()
        if (name in BLOCK or (whole and name in APART)) and not skipped:
            out.append(block)
            block = Block(heading=name in HEADINGS and not closing)
        if closing:
            if name in stack:
                while stack:
                    last, mark = stack.pop(), marks.pop()
                    skipped -= mark in ("skip", "perhaps")
                    main -= mark == "main"
                    links -= mark == "link"
                    if last == name:
                        break
            continue
        if name in VOID or token[3].endswith("/"):
            continue
        if name in RAW and (not whole or name in PLAIN or name in ("script", "style")):
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, pos)
            if whole and name in PLAIN:
                add(page[pos : end.start() if end else size])
                out.append(block)
                block = Block()
            pos = end.end() if end else size
            continue
        mark = ""
        if name in ("article", "main"):
            if not seen_main and "skip" not in marks:
                marks, skipped = ["" if m == "perhaps" else m for m in marks], 0
            mark, seen_main = "main", seen_main or not skipped
        elif whole:
            mark = "link" if name == "a" else ""
        elif name == "form":
            mark = "perhaps"
        elif name in SKIPPED or (name == "header" and not main):
            mark = "skip"
        elif token[3] and name not in ("html", "body") and name not in HEADINGS and (word := unwanted_name(token[3], main > 0)):
            mark = "skip" if word in ("comment", "comments", "disqus") else "perhaps"
        elif name == "a":
            mark = "link"
        elif not skipped and name not in ("div", "section", "header", "span", "li", "ul", "ol", "table"):
            continue
        stack.append(name)
        marks.append(mark)
        skipped += mark in ("skip", "perhaps")
        main += mark == "main"
        links += mark == "link"
    out.append(block)
    return [b for b in out if b.text]


def stop_density(text: str) -> float:
    words = WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words) + len(WIDE.findall(text)))


def first_pass(block: Block) -> int:
    text = block.text
    if block.linked > (0.8 if block.main else 0.3) * len(text):
        return BAD
    if block.main:
        return GOOD
    if "©" in text:
        return BAD
    if len(text) < SHORT:
        return OPEN
    density = stop_density(text)
    if density >= 0.25:
        return GOOD
    return OPEN if density >= 0.1 or len(text) < LONG else BAD


def by_length(block: Block, label: int) -> int:
    """The label of a block in a language without known stop words, from the label of the first pass."""
    text = block.text
    if block.linked > 0.3 * len(text) or "©" in text:
        return label
    return GOOD if len(text) + 2 * len(WIDE.findall(text)) >= SHORT else OPEN


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks joined by a space; a null or empty page has none."""
    found = blocks(page or "")
    if any(b.main for b in found):
        found = [b for b in found if b.main]
    labels = [first_pass(b) for b in found]
    if not any(b.main for b in found) and (GOOD not in labels or stop_density(" ".join(b.text for b in found)) < 0.1):
        labels = [by_length(b, label) for b, label in zip(found, labels)]
    before, last = [], (BAD, len(found) + 1)
    for label in labels:
        last = (label, 0) if label else (last[0], last[1] + 1)
        before.append(last)
    after, last = [], (BAD, len(found) + 1)
    for label in reversed(labels):
        last = (label, 0) if label else (last[0], last[1] + 1)
        after.append(last)
    kept = []
    for block, label, left, right in zip(found, labels, before, reversed(after)):
        # A heading belongs to what follows it; at equal distance main text wins.
        near = right if block.heading else min(left, right, key=lambda x: (x[1], -x[0]))
        if (label or near[0]) == GOOD:
            kept.append(block.text)
    return " ".join(kept)


def extract(page: Column) -> Column:
    """Main text of an HTML column."""
    prepare_workers(SparkSession.active())

    @F.pandas_udf("string")
    def text(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text, na_action=None)

    return text(page)


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, input_dir, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
