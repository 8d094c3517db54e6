"""Mine hard negatives: rows of another label that score close to an anchor's nearest rows of its own.

Scores are inner products of integer vectors.  Blocks of anchors meet every row in
tiles of bounded size; a tile's scores come from Strassen's multiplication on int64,
whose sums are exact.  Each task keeps one heap for each anchor's positives, and in a
second pass one for each (anchor, positive) pair's negatives.  Heaps of different tasks
merge by taking the best entries of both, so no task holds all scores of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import Workspace, prepare_workers, read_table

ANCHOR_BLOCK = 8192  # anchors that each pass over the rows serves; they are broadcast
TILE = 1024  # anchors and rows of one multiplication, at most
LEAF = 32  # a side of this length or less is not split further
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's seven products, sides padded with zeros to even length.

    Sums wrap at 64 bits like all int64 arithmetic, so the result is exact wherever it fits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _multiply_leaf(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = m1 + m4 - m5 + m7
    out[:i, j:] = m3 + m5
    out[i:, :j] = m2 + m4
    out[i:, j:] = m1 - m2 + m3 + m6
    return out[:rows, :columns]


def _multiply_leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Doubles hold integers up to 2**53 exactly and multiply much faster; larger sums stay int64."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


class Heaps:
    """The ``size`` best entries of each slot: higher scores first, then smaller ids."""

    def __init__(self, slots: int, size: int) -> None:
        self.size = size
        self.slot, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        self.worst_score = np.full(slots, LOWEST)
        self.worst_id = np.full(slots, HIGHEST)

    def offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take the allowed entries of a matrix of scores (slots x ids) that beat the worst one kept."""
        worst = self.worst_score[slots][:, None]
        better = scores > worst
        better |= (scores == worst) & (ids < self.worst_id[slots][:, None])
        better &= allowed
        row, column = np.nonzero(better)
        if not len(row):
            return
        slot = np.concatenate([self.slot, slots[row]])
        score = np.concatenate([self.score, scores[row, column]])
        id_ = np.concatenate([self.id, ids[column]])
        order = np.lexsort((id_, -score, slot))
        slot, score, id_ = slot[order], score[order], id_[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        full = rank == self.size - 1
        self.worst_score[slot[full]], self.worst_id[slot[full]] = score[full], id_[full]
        kept = rank < self.size
        self.slot, self.score, self.id = slot[kept], score[kept], id_[kept]


@dataclass
class Rows:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _rows(table: pa.Table | pa.RecordBatch, width: int) -> Rows:
    """The rows as arrays; components that a vector lacks are zero, those beyond ``width`` are left out."""
    column = table.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(column.value_lengths(), np.int64)
    values = np.asarray(column.flatten(), np.int64)
    if (lengths == width).all():
        vectors = values.reshape(len(lengths), width)
    else:
        row = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        vectors = np.zeros((len(lengths), width), np.int64)
        vectors[row[place < width], place[place < width]] = values[place < width]
    return Rows(np.asarray(table.column("id"), np.int64), np.asarray(table.column("label"), np.int64), vectors)


def _tiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Rows]:
    """Slices of the rows, small ones first: they fill the heaps, which then turn most entries away."""
    length = 64
    for batch in batches:
        first = 0
        while first < batch.num_rows:
            yield _rows(batch.slice(first, length), width)
            first, length = first + length, min(2 * length, TILE)


@dataclass
class Search:
    """What one pass looks for.  ``low`` and ``high`` bound the scores of each anchor's slots (anchors x slots)."""

    anchors: Rows
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    size: int

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, per_anchor = self.low.shape
        parts = [slice(k, min(k + TILE, count)) for k in range(0, count, TILE)]
        heaps = [Heaps((part.stop - part.start) * per_anchor, self.size) for part in parts]
        for tile in _tiles(batches, self.anchors.vectors.shape[1]):
            columns = np.ascontiguousarray(tile.vectors.T)
            for part, heap in zip(parts, heaps):
                scores = multiply(self.anchors.vectors[part], columns)
                allowed = self.anchors.labels[part][:, None] == tile.labels
                if self.same_label:
                    allowed &= self.anchors.ids[part][:, None] != tile.ids
                else:
                    allowed = ~allowed
                for k in range(per_anchor):
                    inside = allowed & (scores >= self.low[part, k][:, None]) & (scores <= self.high[part, k][:, None])
                    heap.offer(np.arange(len(scores)) * per_anchor + k, scores, tile.ids, inside)
        for part, heap in zip(parts, heaps):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (heap.slot + part.start * per_anchor, heap.score, heap.id)], ["slot", "score", "id"])


def _run(rows: DataFrame, search: Search) -> DataFrame:
    """(slot, score, id, rank): the best entries of each slot over all rows."""
    shared = rows.sparkSession.sparkContext.broadcast(search)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shared.value.best(batches)

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(best, "slot long, score long, id long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.size)


def _share(scores: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of the scores, rounded down, without leaving 64 bits."""
    return scores // 100 * percent + scores % 100 * percent // 100


def mine(rows: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has id (long), label (long), vector (array of long) and is_anchor.  An anchor's
    positives are the other rows of its label with the highest scores.  The negatives of a
    positive are the rows of other labels with the highest scores from ``low`` to ``high``
    percent of the positive's.  Equal scores come in the order of their ids.

    Rows with a null id, label, vector or component take no part, nor do vectors with a squared
    length beyond 64 bits, whose scores would not fit.  Components that the shorter of two
    vectors lacks count as zero.  A repeated row counts as often as it occurs.
    """
    spark = rows.sparkSession
    prepare_workers(spark)
    space = Workspace(spark, "hard-negatives")
    whole = "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    fits = "aggregate(vector, 0D, (s, x) -> s + double(x) * x) < 9.2e18D"
    rows = space.save(rows.where(whole).where(fits).selectExpr("id", "cast(label AS bigint) AS label", "vector", "coalesce(is_anchor, false) AS is_anchor"))
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    blocks = -(-anchors.count() // (ANCHOR_BLOCK // 2)) or 1
    found = []
    for block in range(blocks):
        part = anchors.where(f"pmod(xxhash64(id), {blocks}) = {block}").toArrow()
        lengths = part.column("vector").combine_chunks().value_lengths()
        chosen = _rows(part, max(lengths.to_pylist(), default=0))
        found.append(space.save(_mine_block(rows, chosen, positives, negatives, low, high)))
    return reduce(DataFrame.unionAll, found)


def _mine_block(rows: DataFrame, anchors: Rows, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    count = len(anchors.ids)
    everything = np.full((count, 1), LOWEST), np.full((count, 1), HIGHEST)
    best = _run(rows, Search(anchors, *everything, True, positives)).toArrow()
    anchor, score, place = (np.asarray(best.column(c), np.int64) for c in ("slot", "score", "rank"))
    # No score lies between these two, so that missing positives find nothing.
    least, most = np.full((count, positives), HIGHEST), np.full((count, positives), LOWEST)
    least[anchor, place - 1], most[anchor, place - 1] = -_share(-score, low), _share(score, high)
    windows = _run(rows, Search(anchors, least, most, False, negatives))
    pairs = pa.table({
        "slot": anchor * positives + place - 1, "anchor_id": anchors.ids[anchor],
        "positive_id": np.asarray(best.column("id"), np.int64), "positive_score": score,
    })
    named = rows.sparkSession.createDataFrame(pairs)
    return windows.join(F.broadcast(named), "slot").selectExpr(
        "anchor_id", "positive_id", "rank", "id AS negative_id", "positive_score", "score AS negative_score"
    )


def embedding_hard_negatives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Components are scaled by 256 and rounded down.  Every seventh label is moved to the next of
    the ten classes, so that a class also holds rows that do not resemble it.
    """
    # A component that is not finite, or too large for a long, becomes null, which rules the row out.
    return mine(
        read_table(spark, input_dir, "embeddings").selectExpr(
            "vec_id AS id",
            "IF(vec_id % 7 = 0, (label + 1) % 10, label) AS label",
            "transform(embedding, x -> CASE WHEN abs(x) < 1e16D THEN floor(256D * x) END) AS vector",
            "vec_id % 100 = 0 AS is_anchor",
        )
    )
