"""Table profiles: row, null and duplicate counts, schema listings, key grain checks.

Each profile is one aggregation over the table (plus one shuffle where rows
must be compared), returned as a small DataFrame that can be stacked with
``unionByName``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of frames with the same column names."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def _null_count_in_row(columns: Sequence[str]) -> F.Column:
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in columns], F.lit(0).cast("long"))


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """One row: table, rows, columns, missing_cells, duplicate_rows (rows minus distinct rows).

    Rows are grouped by all columns once; the group counts give the row count,
    the distinct count and the null cells together, and partial aggregation
    collapses heavily repeated rows before the shuffle.
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("__distinct"),
        F.coalesce(F.sum(_null_count_in_row(cols) * F.col("__n")), F.lit(0)).cast("long").alias("missing_cells"),
    ).select(
        F.lit(name).alias("table"),
        "rows",
        F.lit(len(cols)).cast("long").alias("columns"),
        "missing_cells",
        (F.col("rows") - F.col("__distinct")).cast("long").alias("duplicate_rows"),
    )


def null_counts(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """(table, column_name, missing_count, position) for every listed column, zeros included; one pass."""
    cols = list(columns) if columns is not None else df.columns
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("missing_count"), F.lit(i).alias("position"))
            for i, c in enumerate(cols)
        ]
    )
    return row.select(F.lit(name).alias("table"), F.inline(entries))


def schema_listing(spark: SparkSession, schema: T.StructType, name: str) -> DataFrame:
    """(table, position, column_name, data_type): the ordered columns of one stored table."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "table string, position int, column_name string, data_type string")


def grain_check(df: DataFrame, key: str) -> DataFrame:
    """One row: rows, distinct non-null keys, and repeated keys (a second null is a repeat)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.count(key).alias("unique_keys"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("repeated_keys"),
    )


def key_fanout(df: DataFrame, key: str) -> DataFrame:
    """One row: distinct non-null keys and the largest number of rows sharing one key."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(F.count(F.lit(1)).alias("unique_keys"), F.max("__n").cast("long").alias("max_rows_per_key"))
