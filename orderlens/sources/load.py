"""Readers for the raw marketplace tables and the load rule.

The load rule, applied to every raw table before cleaning:

1. drop rows that exactly repeat an earlier row (all columns equal, null equal
   to null), before any trimming;
2. strip leading and trailing Unicode whitespace from every string column
   ('' stays '', never null);
3. parse the table's date columns from text to ``timestamp_ntz``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import WHITESPACE, normalize_name
from orderlens.functions.timefmt import parse_timestamp_text
from orderlens.session import store
from orderlens.sources.schemas import DATE_COLUMNS, RAW_SCHEMAS

# Texts that the CSV reader treats as missing values, as spreadsheet and
# dataframe tools do by default.
CSV_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def table_path(input_dir: str, table: str, fmt: str) -> str:
    return f"{input_dir.rstrip('/')}/{table}.{fmt}"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a header CSV the way the raw exports are written.

    Quoted newlines and doubled quotes are read as one record; headers are
    normalised; the usual missing-value tokens become null.  With ``schema`` the
    columns are bound by (normalised) name and cast with ``try_cast``, so a bad
    number becomes null instead of failing the job.
    """
    raw = spark.read.csv(path, header=True, multiLine=True, escape='"', inferSchema=False)
    raw = normalize_columns(raw)
    tokens = F.array(*[F.lit(t) for t in CSV_NULL_TOKENS])
    cleaned = raw.select(
        *[F.when(F.array_contains(tokens, F.col(c)), F.lit(None)).otherwise(F.col(c)).alias(c) for c in raw.columns]
    )
    if schema is None:
        return cleaned
    cols = []
    for fld in schema.fields:
        if fld.name not in cleaned.columns:
            cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
        elif isinstance(fld.dataType, T.IntegralType):
            cols.append(F.col(fld.name).try_cast("double").try_cast(fld.dataType).alias(fld.name))
        else:
            cols.append(F.col(fld.name).try_cast(fld.dataType).alias(fld.name))
    return cleaned.select(*cols)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns by ``normalize_name``; raises if two names collide."""
    names = [normalize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalisation: {names}")
    return df.toDF(*names)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (null equals null).  Partial aggregation collapses
    repeats before the shuffle, so a heavily repeated row costs no skew."""
    return df.dropDuplicates()


def _sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``, every character written as a \\u escape."""
    return "'" + "".join(f"\\u{ord(ch):04x}" for ch in text) + "'"


_TRIM_SET = _sql_string(WHITESPACE)


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip outer Unicode whitespace from every string column (one projection, built as SQL text)."""
    exprs = [
        f"trim(BOTH {_TRIM_SET} FROM `{f.name}`) AS `{f.name}`" if isinstance(f.dataType, T.StringType) else f"`{f.name}`"
        for f in df.schema.fields
    ]
    return df.selectExpr(*exprs)


def coerce_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse listed text columns into ``timestamp_ntz``; absent or already-typed columns are left alone."""
    typed = {f.name: f.dataType for f in df.schema.fields}
    todo = {c: parse_timestamp_text(F.col(c)) for c in columns if isinstance(typed.get(c), T.StringType)}
    return df.withColumns(todo) if todo else df


def apply_load_rule(df: DataFrame, date_columns: Iterable[str] = ()) -> DataFrame:
    """Dedup exact rows, then trim text, then parse dates (in that order)."""
    return tidy_values(dedup_rows(df), date_columns)


def tidy_values(df: DataFrame, date_columns: Iterable[str] = ()) -> DataFrame:
    """The load rule for rows of which none repeats another: trim text, then parse dates."""
    return coerce_timestamps(trim_strings(df), date_columns)


@dataclass(frozen=True)
class RawSource:
    """The nine raw marketplace tables under one folder, one file or directory per table.

    ``fmt`` is the storage format ('parquet' or 'csv'); ``names`` maps a table
    to a different file stem when the folder uses other names.
    """

    spark: SparkSession
    input_dir: str
    fmt: str = "parquet"
    names: dict[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return table_path(self.input_dir, self.names.get(table, table), self.fmt)

    def raw(self, table: str) -> DataFrame:
        """The table as stored, with its declared schema and no cleaning."""
        schema = RAW_SCHEMAS[table]
        if self.fmt == "csv":
            return read_csv_table(self.spark, self.path(table), schema)
        return self.spark.read.schema(schema).format(self.fmt).load(self.path(table))

    def stored_columns(self, table: str) -> T.StructType:
        """The columns that the table's files have, in their order, with the declared type where there is one."""
        reader = self.spark.read.format(self.fmt)
        stored = reader.load(self.path(table)) if self.fmt != "csv" else normalize_columns(reader.option("header", True).load(self.path(table)))
        declared = {f.name: f for f in RAW_SCHEMAS[table].fields}
        return T.StructType([declared.get(f.name, f) for f in stored.schema.fields])

    def distinct(self, table: str) -> DataFrame:
        """The stored rows without exact repeats."""
        return dedup_rows(self.raw(table))

    def loaded(self, table: str) -> DataFrame:
        """The table after the load rule."""
        return tidy_values(self.distinct(table), DATE_COLUMNS.get(table, ()))


@dataclass(frozen=True)
class StoredSource(RawSource):
    """Raw tables for jobs that go over them several times.

    The rows of a table are compared with each other only once, at its first use.  Equal rows have
    equal hashes, so a shuffle of the hashes finds the rows that may repeat.  If they are few, only
    they are compared in full and stored, and every use reads the others from the table itself.
    Otherwise, and for small tables, the whole table is stored without its repeats.
    """

    few: int = 100_000  # rows of a small table, and hashes that may be sent to every task
    stored: dict[str, DataFrame] = field(default_factory=dict)

    def distinct(self, table: str) -> DataFrame:
        rows = self.raw(table)
        if rows.count() <= self.few:
            return store(dedup_rows(rows), f"distinct-{table}")
        hashed = rows.withColumn("__hash", F.xxhash64(*rows.columns))
        repeated = store(hashed.groupBy("__hash").count().where("count > 1").select("__hash"), f"repeated-{table}")
        if repeated.count() > self.few:
            return store(dedup_rows(rows), f"distinct-{table}")
        single, several = (hashed.join(F.broadcast(repeated), "__hash", how).select(*rows.columns) for how in ("left_anti", "left_semi"))
        return single.unionAll(store(dedup_rows(several), f"distinct-{table}"))

    def loaded(self, table: str) -> DataFrame:
        if table not in self.stored:
            self.stored[table] = super().loaded(table)
        return self.stored[table]
