"""Link documents whose sets of word n-grams are similar, and label the linked groups.

Two documents link if the Jaccard similarity of their n-gram sets is at least
``percent`` / 100.  The join is a grouped prefix join:

- Equal sets become one.  The n-grams of a set are put in one global order, those
  in frequent hash buckets last.  Linked sets share an n-gram among their first few
  (the prefix), because they differ in few.
- Sets with the same prefix and size form a group, and groups that share a prefix
  n-gram are candidate pairs if their sizes and the n-gram's places allow a link.
- Candidate groups are expanded to their members.  A histogram of each set bounds the
  difference of two sets from below and excludes most pairs; the rest are compared
  exactly.

Only the connected groups are wanted, so not every link is computed.  First each
group is compared with the hub of each shared n-gram, which already joins most
copies of a text.  Then only pairs in different components are compared, and for
each n-gram only pairs with a member outside its largest component.  No link
between components is missed, and large groups of near copies need no all-pairs
comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected
from orderlens.llm.hashing import LOWER, WORD_BYTES, chunks, hash_words, mix, spans
from orderlens.llm.tables import Workspace, id_and_text, read_table

BUCKETS = 1 << 20
BINS = 64

Batches = Iterator[pa.RecordBatch]


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Sorted distinct n-gram hashes of each text; a text of fewer words has one, of all its words."""
    for part in chunks(batch):
        words = hash_words(part.column("text"), WORD_BYTES, LOWER)
        grams, (first, end) = words.windows(size), words.window_bounds(size)
        whole = spans(words.hashes, words.bounds[:-1], words.bounds[1:])
        short = np.diff(words.bounds) > 0
        yield part, [np.unique(grams[a:b]) if b > a else whole[i : i + 1][short[i : i + 1]] for i, (a, b) in enumerate(zip(first, end))]


def _lists(values: list[np.ndarray], kind: type) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, kind), *values]).astype(kind, copy=False))


def _bucket_counts(size: int) -> Callable[[Batches], Batches]:
    """(bucket, n): how many sets of the partition have an n-gram in each hash bucket, empty ones left out."""

    def run(batches: Batches) -> Batches:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, sets in _sets(batch, size):
                total += np.bincount((np.concatenate([np.empty(0, np.uint64), *sets]) & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        for first in range(0, len(used), 1 << 16):
            part = used[first : first + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], names=["bucket", "n"])

    return run


def _signatures(size: int, percent: int, weights: np.ndarray) -> Callable[[Batches], Batches]:
    """(id, n, low, high, prefix, bins): size, 128-bit digest, first n-grams in the global order, histogram."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part, sets in _sets(batch, size):
                prefixes, bins = [], []
                for s in sets:
                    length = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                    order = np.argsort(weights[(s & np.uint64(BUCKETS - 1)).astype(np.int64)], kind="stable")
                    prefixes.append(s[order[:length]].view(np.int64))
                    bins.append(np.minimum(np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=BINS), 32767).astype(np.int16))
                sums = [np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for salt in (0, 0x5BD1E995)]
                columns = [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums), _lists(prefixes, np.int64), _lists(bins, np.int16)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "low", "high", "prefix", "bins"])

    return run


def _full_sets(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part, sets in _sets(batch, size):
                yield pa.RecordBatch.from_arrays([part.column("id"), _lists([s.view(np.int64) for s in sets], np.int64)], names=["id", "grams"])

    return run


class _Join:
    """The state of one join: the texts, the threshold and the intermediate tables."""

    def __init__(self, rows: DataFrame, size: int, percent: int) -> None:
        self.rows, self.size, self.percent = rows, size, percent
        self.id_type = rows.schema["id"].dataType.simpleString()
        self.space = Workspace(rows.sparkSession, "ngram-join")

    def signatures(self) -> DataFrame:
        counts = self.rows.select("text").mapInArrow(_bucket_counts(self.size), "bucket int, n bigint")
        counts = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        weights = np.zeros(BUCKETS, np.int64)
        weights[np.asarray(counts["bucket"])] = np.asarray(counts["n"])
        schema = f"id {self.id_type}, n bigint, low bigint, high bigint, prefix array<bigint>, bins array<smallint>"
        return self.space.save(self.rows.mapInArrow(_signatures(self.size, self.percent, weights), schema))

    def fits(self, places: bool) -> str:
        """SQL: whether sizes an and bn (and the places of a shared n-gram) allow a link."""
        sizes = f"100 * least(an, bn) >= {self.percent} * greatest(an, bn)"
        return sizes + f" AND {100 + self.percent} * least(an - a_place, bn - b_place) >= {self.percent} * (an + bn)" * places

    def near(self) -> str:
        """SQL: whether the histograms allow a link."""
        apart = "aggregate(zip_with(a_bins, b_bins, (x, y) -> abs(int(x) - int(y))), 0, (s, x) -> s + x)"
        return f"{100 + self.percent} * {apart} <= {100 - self.percent} * (an + bn)"

    def linked(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of ids whose sets are similar enough."""
        pairs = self.space.save(pairs.select("a", "b").distinct())
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        sets = self.space.save(self.rows.join(wanted, "id").select("id", "text").mapInArrow(_full_sets(self.size), f"id {self.id_type}, grams array<bigint>"))
        both = pairs.join(sets.toDF("a", "a_grams"), "a").join(sets.toDF("b", "b_grams"), "b")
        both = both.select("a", "b", F.size("a_grams").alias("an"), F.size("b_grams").alias("bn"), F.size(F.array_intersect("a_grams", "b_grams")).alias("same"))
        return self.space.save(both.where(f"100 * same >= {self.percent} * (an + bn - same)").select("a", "b"))


def linked_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_shingles``, its number of distinct n-grams of ``size`` words, and ``component_id``,
    the smallest id that links reach from it.

    Words are runs without white space, A-Z in lower case.  A text without words has no n-grams
    and links with nothing.  A row without an id has no component.  Ids must be unique and orderable.
    """
    job = _Join(id_and_text(docs, id_col, text_col), size, percent)
    signatures = job.signatures()
    distinct = signatures.where("n > 0 AND id IS NOT NULL").groupBy("low", "high", "n")
    sets = distinct.agg(F.min("id").alias("id"), F.first("prefix").alias("prefix"), F.first("bins").alias("bins"))
    sets = job.space.save(sets.withColumn("group", F.xxhash64("prefix", "n")))
    groups = sets.groupBy("group").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"), F.min("id").alias("lead"))
    posts = groups.select("group", "n", F.posexplode("prefix").alias("place", "gram"))
    shared = posts.groupBy("gram").agg(F.count("*").alias("groups")).where("groups > 1")
    posts = job.space.save(posts.join(shared, "gram"))
    # The hub of an n-gram is its group with the most widely shared prefix: of copies, the least edited.
    central = posts.groupBy("group").agg(F.sum("groups").alias("shared"))
    hubs = posts.join(central, "group").groupBy("gram").agg(F.max(F.struct("shared", "group", "n", "place")).alias("hub"))

    # Each group against the hubs of its n-grams, and the members of a group against its first.
    leads = sets.groupBy("group").agg(F.min(F.struct("id", "n", "bins")).alias("lead")).select(F.col("group").alias("hub"), F.col("lead.id").alias("a"), F.col("lead.n").alias("an"), F.col("lead.bins").alias("a_bins"))
    stars = posts.join(hubs, "gram").selectExpr("hub.group AS hub", "group", "hub.n AS an", "n AS bn", "hub.place AS a_place", "place AS b_place").where(job.fits(True)).select("hub", "group").distinct()
    own = sets.groupBy("group").count().where("count > 1").select(F.col("group").alias("hub"), "group")
    members = sets.select("group", F.col("id").alias("b"), F.col("n").alias("bn"), F.col("bins").alias("b_bins"))
    links = job.linked(stars.unionByName(own).distinct().join(leads, "hub").join(members, "group").where("a <> b").where(job.near()))
    labels = connected(links, job.space)

    # What is left: pairs in different components.
    sets = job.space.save(sets.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id")))
    spread = sets.groupBy("group").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    posts = posts.drop("groups").join(spread, "group")
    largest = (
        posts.groupBy("gram", "least").agg(F.count("*").alias("groups"), F.max("most").alias("most"))
        .groupBy("gram").agg(F.max_by("least", "groups").alias("main"), F.min("least").alias("lowest"), F.max("most").alias("highest"))
        .where("lowest <> highest").select("gram", "main")
    )
    posts = job.space.save(posts.join(largest, "gram"))
    left = posts.where("least <> main OR most <> main").selectExpr("gram", "group AS a_group", "n AS an", "place AS a_place", "least AS a_least", "most AS a_most")
    right = posts.selectExpr("gram", "group AS b_group", "n AS bn", "place AS b_place", "least AS b_least", "most AS b_most")
    apart = "a_group <> b_group AND NOT (a_least = b_most AND a_most = b_least)"
    pairs = left.join(right, "gram").where(f"{apart} AND {job.fits(True)}").selectExpr("least(a_group, b_group) AS a_group", "greatest(a_group, b_group) AS b_group")
    mixed = spread.where("least <> most").selectExpr("group AS a_group", "group AS b_group")
    a, b = (sets.selectExpr(f"group AS {x}_group", f"id AS {x}", f"n AS {x}n", f"bins AS {x}_bins", f"component AS {x}_component") for x in "ab")
    pairs = pairs.unionByName(mixed).distinct().join(a, "a_group").join(b, "b_group").where("a_component <> b_component").where(job.near())
    # These links join whole components.
    more = job.linked(pairs)
    a, b = (sets.select(F.col("id").alias(x), F.col("component").alias(f"{x}_component")) for x in "ab")
    joined = connected(more.join(a, "a").join(b, "b").select(F.col("a_component").alias("a"), F.col("b_component").alias("b")), job.space)

    found = sets.join(joined.toDF("component", "joined"), "component", "left").select("low", "high", "n", F.coalesce("joined", "component").alias("component"))
    return signatures.select("id", "low", "high", "n").join(found, ["low", "high", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    )


def document_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return linked_groups(read_table(spark, input_dir, "documents"), size=3, percent=90)
