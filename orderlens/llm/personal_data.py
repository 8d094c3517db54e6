"""Find and mask personal data with Spark SQL functions.

Regular expressions propose spans, validators confirm them (value ranges, digit
counts, the Luhn and mod-97 checksums), and words near a span adjust its score.
E-mail addresses, IP addresses, card and phone numbers that pass their validator
are always reported; the other kinds need a score of ``MIN_SCORE``.

``regexp_extract_all`` gives the matches of a pattern and ``split`` the text
between them, so the positions follow from the lengths of both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import read_table

MIN_SCORE = 0.5
NEAR = 40


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is a cheap condition without which a text has no match; ``valid`` is a
    condition on the match ``x.m`` and its digits ``x.d``; ``context`` adds 0.3 to ``score``.
    """

    name: str
    pattern: str
    hint: str
    valid: str
    context: str
    score: float


# A match starts where a run of its first characters starts, or where the last match
# ended (\G).  Possessive quantifiers keep the search linear in the text's length.
LUHN = """aggregate(sequence(1, length(x.d)), 0, (s, i) -> s + CASE WHEN i % 2 = 1 THEN int(substring(x.d, -i, 1))
          ELSE int(substring(x.d, -i, 1)) * 2 - IF(substring(x.d, -i, 1) > '4', 9, 0) END) % 10 = 0"""
MOD_97 = """aggregate(split(regexp_replace(x.m, '^(....)(.*)$', '$2$1'), ''), 0, (r, c) -> CASE WHEN c IN ('', ' ') THEN r
            WHEN c <= '9' THEN (r * 10 + int(c)) % 97 ELSE (r * 100 + ascii(c) - 55) % 97 END) = 1"""
PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
BASE_KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "text LIKE '%@%'", "true", "mail|contact|write", 0.7),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", r"text RLIKE '[0-9]\\.[0-9]'", rf"x.m RLIKE '^{PART}(\\.{PART}){{3}}$'", "ip|host|server|address", 0.7),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "text RLIKE '[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]'", f"length(x.d) BETWEEN 13 AND 19 AND {LUHN}", "card|visa|credit|pay", 0.7),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "text LIKE '%+%'", "length(x.d) BETWEEN 9 AND 15", "phone|tel|call|mobile|fax", 0.7),
]
MORE_KINDS = [
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])", "text RLIKE '[A-Z][A-Z][0-9][0-9]'", MOD_97, "iban|account|bank", 0.6),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "text RLIKE '[0-9]-[0-9]'", "x.d NOT RLIKE '^(000|666|9)|^...00|0000$'", "ssn|social security", 0.3),
]
KINDS = BASE_KINDS + MORE_KINDS


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _per_kind(expression: str, suffix: str = "") -> list[str]:
    """``expression`` for the column of each kind, evaluated only where that kind has matches."""
    return [f"CASE WHEN size({k.name}) > 0 THEN {expression.replace('{k}', k.name).replace('{pattern}', _literal(k.pattern))} END AS {k.name}{suffix}" for k in KINDS]


ADD, GREATEST = "(s, y) -> s + y", "(s, y) -> greatest(s, y)"


def _blocks(values: str, fold: str) -> str:
    """SQL: each 64 numbers of an array folded into one."""
    return f"transform(sequence(0, (size({values}) - 1) div 64), b -> aggregate(slice({values}, b * 64 + 1, 64), 0, {fold}))"


def _before(blocks: str, fold: str) -> str:
    """SQL: for each block, all blocks before it folded into one number."""
    return f"transform({blocks}, (x, b) -> aggregate(slice({blocks}, 1, b), 0, {fold}))"


def _running(values: str, before: str, fold: str, count: str) -> str:
    """SQL: the first numbers of an array folded into one, up to ``count`` numbers of the block that holds place i."""
    return f"aggregate(slice({values}, i div 64 * 64 + 1, {count}), {before}[i div 64], {fold})"


def _spans(k: Kind) -> str:
    """SQL for the valid spans of a kind.  A match ends where the texts and matches up to it end."""
    n = k.name
    end = _running(f"{n}_lengths", f"{n}_before", ADD, "i % 64 + 1")
    near = f"lower(concat(right({n}_gaps[i], {NEAR}), ' ', left({n}_gaps[i + 1], {NEAR})))"
    score = f"{k.score}D + IF({near} RLIKE {_literal(f'(^|[^a-z])({k.context})')}, 0.3D, 0D)"
    found = f"transform({n}, (m, i) -> named_struct('m', m, 'd', regexp_replace(m, '[^0-9]', ''), 'end', {end}, 'score', {score}))"
    # Spark computes a column that is used in one place only there, here once per match.  So each is used twice.
    return f"""CASE WHEN size({n}) > 0 AND size({n}_before) > 0 THEN transform(filter({found}, x -> x.score >= {MIN_SCORE} AND {k.valid}),
        x -> named_struct('kind', '{n}', 'start', x.end - length(x.m), 'end', x.end, 'score', x.score)) END"""


def find(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``personal_spans``: an array of (kind, start, end, score), by kind, then position.

    Positions are code points from 0, the end exclusive.  A null or empty text has no
    spans.  A column of that name is replaced; all others stay.
    """
    kept = docs.drop("personal_spans")
    rows = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.selectExpr("*", *[f"CASE WHEN {k.hint} THEN regexp_extract_all(text, {_literal(k.pattern)}, 0) END AS {k.name}" for k in KINDS])
    rows = rows.selectExpr("*", *_per_kind("split(text, {pattern}, -1)", "_gaps"))
    rows = rows.selectExpr("*", *_per_kind("transform({k}, (m, i) -> length(m) + length({k}_gaps[i]))", "_lengths"))
    rows = rows.selectExpr("*", *_per_kind(_blocks("{k}_lengths", ADD), "_blocks"))
    rows = rows.selectExpr("*", *_per_kind(_before("{k}_blocks", ADD), "_before"))
    empty = "cast(array() AS array<struct<kind: string, start: int, end: int, score: double>>)"
    return rows.selectExpr("row.*", f"concat({', '.join(f'coalesce({_spans(k)}, {empty})' for k in KINDS)}) AS personal_spans")


def mask(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each span that ``find`` reports by its kind in brackets, e.g. ``[EMAIL]``.

    Where spans overlap, the mask of the first one, or of the longest of those, stands for all.  All columns stay.
    """
    found = find(docs, text_col)
    rows = found.select(F.struct(*[F.col(f"`{c}`") for c in found.columns if c != "personal_spans"]).alias("row"), F.col(text_col).alias("text"), "personal_spans")
    rows = rows.selectExpr(
        "row", "text", "sort_array(transform(personal_spans, x -> struct(x.start AS start, -x.end AS back, x.kind AS kind))) AS spans",
        # Pieces of the text, because reaching a place in a string takes time in proportion to it.
        "CASE WHEN size(personal_spans) > 0 THEN regexp_extract_all(text, '(?s).{1,256}', 0) END AS pieces",
    )
    rows = rows.selectExpr("*", "transform(spans, x -> -x.back) AS ends")
    rows = rows.selectExpr("*", f"CASE WHEN size(ends) > 0 THEN {_blocks('ends', GREATEST)} END AS blocks")
    rows = rows.selectExpr("*", f"CASE WHEN size(ends) > 0 THEN {_before('blocks', GREATEST)} END AS before")
    rows = rows.selectExpr("*", f"CASE WHEN size(before) > 0 THEN transform(spans, (x, i) -> {_running('ends', 'before', GREATEST, 'i % 64')}) END AS done")
    between = "substring(array_join(slice(pieces, done[i] div 256 + 1, x.start div 256 - done[i] div 256 + 1), ''), done[i] % 256 + 1, x.start - done[i])"
    parts = f"transform(spans, (x, i) -> IF(x.start >= done[i], concat({between}, '[', upper(x.kind), ']'), ''))"
    masked = f"CASE WHEN size(spans) > 0 AND size(done) > 0 AND size(pieces) > 0 THEN concat(array_join({parts}, ''), substring(text, array_max(ends) + 1)) ELSE text END"
    row = rows.select(F.col("row").withField(f"`{text_col}`", F.expr(masked)).alias("row"))
    return row.select("row.*")


def _listed(spans: str) -> str:
    return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"


def document_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document: the count of each basic kind, a digest of the basic spans, and all spans as kind:start:end."""
    names = [k.name for k in BASE_KINDS]
    base = "filter(personal_spans, x -> x.kind IN ({}))".format(", ".join(f"'{n}'" for n in names))
    return find(read_table(spark, input_dir, "documents").select("doc_id", "text")).selectExpr(
        "doc_id",
        *[f"cast(size(filter(personal_spans, x -> x.kind = '{n}')) AS bigint) AS n_{n}" for n in names],
        f"sha2({_listed(base)}, 256) AS base_sha256",
        f"{_listed('personal_spans')} AS spans",
    )
