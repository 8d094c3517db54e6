"""Remove passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words.  A word goes if a window that covers it
also starts in a document with a smaller id.  Windows are compared by their
Rabin-Karp hashes, as 64-bit values.

Counting every window would shuffle a row for each word of the corpus.  Instead
each window is filed under an anchor, the smallest hash of the ``GRAM``-word runs
in it; equal windows have equal anchors.  Consecutive windows with one anchor form
a segment, about one for twenty words.  A segment whose whole content occurs in an
earlier document is removed as it stands.  Only where one anchor has segments of
different content (at the edges of a shared passage) are single windows counted.
They are counted only in the earliest document with each distinct content, wherever
it stands there, since every later document loses that content as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.hashing import chunks, hash_words, spans
from orderlens.llm.tables import Workspace, id_and_text, read_table

WINDOW = 50
GRAM = 10


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values, by doubling."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, anchor, content, first window, number of windows) of each segment, and whether its text holds the content before."""
    for batch in batches:
        for part in chunks(batch):
            words = hash_words(part.column("text"))
            if len(words.hashes) < WINDOW:
                continue
            anchors = _sliding_min(words.windows(GRAM), WINDOW - GRAM + 1)
            first, end = words.window_bounds(WINDOW)
            steps = np.zeros(len(anchors) + 1, np.int8)
            np.add.at(steps, first[first < end], 1)
            np.add.at(steps, end[first < end], -1)
            within = np.cumsum(steps[:-1]) > 0
            before = np.concatenate([[False], within[:-1]])
            new = within & (~before | np.concatenate([[True], anchors[1:] != anchors[:-1]]))
            starts = np.flatnonzero(new)
            stops = np.flatnonzero(new | (before & ~within))
            stops = np.concatenate([stops, [len(within)]])
            stops = stops[np.searchsorted(stops, starts, "right")]
            doc = np.searchsorted(words.bounds, starts, "right") - 1
            contents = spans(words.hashes, starts, stops + WINDOW - 1).view(np.int64)
            order = np.lexsort((starts, contents, doc))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (contents[order[1:]] == contents[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
            columns = [
                part.column("id").take(pa.array(doc)),
                pa.array(anchors[starts].view(np.int64)),
                pa.array(contents),
                pa.array((starts - words.bounds[doc]).astype(np.int32)),
                pa.array((stops - starts).astype(np.int32)),
                pa.array(again),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "anchor", "content", "first", "n", "again"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, hash, first word) of each window in the wanted segments of each text."""
    for batch in batches:
        for part in chunks(batch):
            words = hash_words(part.column("text"))
            hashes = words.windows(WINDOW)
            wanted = part.column("segments")
            lengths = wanted.value_lengths().to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(len(part)), lengths)
            flat = wanted.flatten()
            n = flat.field("n").to_numpy()
            doc, first = np.repeat(doc, n), np.repeat(flat.field("first").to_numpy(), n)
            first = first + np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n)
            columns = [part.column("id").take(pa.array(doc)), pa.array(hashes[words.bounds[doc] + first].view(np.int64)), pa.array(first.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "hash", "first"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's repeated spans into maximal intervals and drop their words."""
    for batch in batches:
        for part in chunks(batch):
            rows = []
            for text, repeated in zip(part.column("text").to_pylist(), part.column("repeated").to_pylist()):
                words = (text or "").encode().split()
                kept, at, removed = [], 0, []
                for first, end in sorted((r["first"], r["end"]) for r in repeated or []):
                    if removed and first <= at:
                        removed[-1][1] = at = max(at, end)
                        continue
                    kept += words[at:first]
                    removed.append([first, end])
                    at = end
                kept += words[at:]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode(), [dict(zip(("first", "end"), r)) for r in removed]))
            total, gone, texts, intervals = zip(*rows)
            kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
            columns = [part.column("id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string()), pa.array(intervals, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_removed", "kept_text", "removed"])


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_removed``, ``kept_text`` (kept words, one space between) and the
    ``removed`` intervals of words.

    Null texts have no words; texts under ``WINDOW`` words and rows without an id stay whole.  Ids
    must be unique and orderable.
    """
    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    space = Workspace(docs.sparkSession, "repeats")
    segments = space.save(rows.where("id is not null").mapInArrow(_segments, f"id {kind}, anchor bigint, content bigint, first int, n int, again boolean"))
    contents = space.save(
        segments.groupBy("anchor", "content").agg(F.min(F.struct("id", "first", "n")).alias("owner"), F.count("*").alias("copies"))
    )
    whole = (
        segments.join(contents.where("copies > 1").select("anchor", "content", F.col("owner.id").alias("owner")), ["anchor", "content"])
        .where("owner < id")
        .select("id", "first", (F.col("first") + F.col("n") + WINDOW - 1).alias("end"))
    )
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    owned = contents.select("anchor", "content", "owner.*")
    again = segments.where("again").join(owned.select("anchor", "content", "id"), ["anchor", "content", "id"]).select(owned.columns)
    wanted = owned.unionByName(again).join(mixed, "anchor").groupBy("id").agg(F.collect_list(F.struct("first", "n")).alias("segments"))
    windows = space.save(rows.join(wanted, "id").select("id", "text", "segments").mapInArrow(_windows, f"id {kind}, hash bigint, first int"))
    owners = windows.groupBy("hash").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last").select("hash", "owner")
    single = windows.join(owners, "hash").where("owner < id").select("id", "first", (F.col("first") + WINDOW).alias("end"))
    repeated = whole.unionByName(single).groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("repeated"))
    schema = f"id {kind}, n_words bigint, n_removed bigint, kept_text string, removed array<struct<first: int, end: int>>"
    return rows.join(repeated, "id", "left").select("id", "text", "repeated").mapInArrow(_cut, schema).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Word counts and a digest of the kept words of every document."""
    return drop_repeats(read_table(spark, input_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
