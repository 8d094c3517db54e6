"""Find benchmark items inside documents.

For each item length, every window of that many words that could match is reduced
to a 64-bit SimHash of its five-word shingles, weighted by how often they occur.
The fingerprint is split into blocks: if two fingerprints differ in at most
``RADIUS`` bits, some block differs in at most ``RADIUS // BLOCKS`` bits, so
looking up all such neighbours of each block finds every item within the radius.
The items found are then compared exactly: a match needs a weighted Jaccard
similarity of ``SIMILARITY``.

A text shorter than an item is compared with it as one window.

A window with that similarity has at least that share of its shingles in the
benchmark.  Windows with less are skipped before they are fingerprinted, which
loses nothing and leaves few to do.

Words are lower-cased runs of letters and digits of any script, so spaces, dashes and quotes
of all kinds separate them.  A character of a script without spaces between words is a word
of its own.  Items under five words have no
shingles and match nothing.  Items are taken in blocks of bounded number, so the
index in a task stays small for any benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.hashing import Words, byte_classes, chunks, hash_words
from orderlens.llm.tables import id_and_text, read_table, prepare_workers

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 19
BLOCKS = 8
REGION = 1 << 15
ITEMS_AT_ONCE = 50_000
LETTERS = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))
APART = r"[^\pL\pM\pN]+"
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
BITS = np.arange(64, dtype=np.uint64)
MATCH = "array<struct<item_id: bigint, first_word: int, n_words: int, similarity: double>>"


def fold_words(texts: pa.Array) -> Words:
    """Hashes of the lower-cased words."""
    spaced = pc.replace_substring_regex(pc.replace_substring_regex(texts, APART, " "), UNSPACED, r" \1 ")
    return hash_words(pc.utf8_lower(spaced), LETTERS)


def _signs(shingles: np.ndarray) -> np.ndarray:
    """A row of 64 times +1 or -1 for each shingle."""
    return ((shingles[:, None] >> BITS) & np.uint64(1)).astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return ((sums > 0).astype(np.uint64) << BITS).sum(axis=1, dtype=np.uint64)


def _blocks(marks: np.ndarray) -> np.ndarray:
    """The BLOCKS bytes of each fingerprint."""
    return marks[:, None].view(np.uint8)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles; a shingle weighs as often as it occurs."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    return float(shared / (len(a) + len(b) - shared))


class ItemIndex:
    """Items by length, block and block value."""

    def __init__(self, ids: list[int], texts: list[str | None]) -> None:
        words = fold_words(pa.array(texts, pa.string()))
        windows, (first, end) = words.windows(SHINGLE), words.window_bounds(SHINGLE)
        self.ids = ids
        self.shingles = [windows[a:b] for a, b in zip(first, end)]
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *self.shingles]))
        self.filter = np.zeros(1 << 22, bool)
        self.filter[(self.known & np.uint64(len(self.filter) - 1)).astype(np.int64)] = True
        self.by_length: dict[int, list[int]] = {}
        for i, shingles in enumerate(self.shingles):
            if len(shingles):
                self.by_length.setdefault(len(shingles), []).append(i)
        self.longest = max(self.by_length, default=0)
        self.prints: dict[int, np.ndarray] = {}
        self.near: dict[int, np.ndarray] = {}
        for n, items in self.by_length.items():
            marks = self.prints[n] = _fingerprints(np.array([_signs(self.shingles[i]).sum(axis=0) for i in items]))
            # near[block, value, item]: the block's value is close enough to the item's
            apart = np.arange(256, dtype=np.uint8)[None, :, None] ^ _blocks(marks).T[:, None, :]
            self.near[n] = np.bitwise_count(apart) <= RADIUS // BLOCKS

    def within(self, n: int, marks: np.ndarray) -> list[tuple[int, int]]:
        """(place in ``marks``, item) of each item of n shingles within the radius of a fingerprint."""
        found = np.zeros((len(marks), len(self.by_length[n])), bool)
        for near, values in zip(self.near[n], _blocks(marks).T):
            found |= near[values]
        at, item = np.nonzero(found)
        close = np.bitwise_count(marks[at] ^ self.prints[n][item]) <= RADIUS
        return [(k, self.by_length[n][i]) for k, i in zip(at[close].tolist(), item[close].tolist())]

    def regions(self, hit: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of a text that hold every window worth a look, each of bounded length."""
        places = np.flatnonzero(hit)
        for group in np.split(places, np.flatnonzero(np.diff(places) > self.longest) + 1):
            last = min(len(hit), int(group[-1]) + self.longest)
            for first in range(max(0, int(group[0]) - self.longest), last, REGION):
                yield first, min(last, first + REGION + self.longest)

    def matches(self, shingles: np.ndarray) -> list[dict[str, float]]:
        """The best match of each item in a text with these shingles."""
        hit = self.filter[(shingles & np.uint64(len(self.filter) - 1)).astype(np.int64)]
        if not hit.any():
            return []
        maybe = shingles[hit]
        hit[hit] = self.known[np.minimum(np.searchsorted(self.known, maybe), len(self.known) - 1)] == maybe
        best: dict[int, tuple[float, int, int]] = {}
        for n in self.by_length:
            if len(shingles) < n and hit.sum() >= SIMILARITY * n:
                for _, i in self.within(n, _fingerprints(_signs(shingles).sum(axis=0)[None])):
                    same = similarity(shingles, self.shingles[i])
                    if same >= SIMILARITY:
                        best[i] = (same, 0, len(shingles))
        for first, end in self.regions(hit) if hit.any() else ():
            total = np.concatenate([[0], np.cumsum(hit[first:end])])
            if total[-1] < SIMILARITY * min(self.by_length):
                continue
            sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(shingles[first:end]), axis=0, dtype=np.int32)])
            for n in self.by_length:
                if n > end - first:
                    continue
                starts = np.flatnonzero(total[n:] - total[:-n] >= SIMILARITY * n)
                for k, i in self.within(n, _fingerprints(sums[starts + n] - sums[starts])) if len(starts) else ():
                    at = first + int(starts[k])
                    same = similarity(shingles[at : at + n], self.shingles[i])
                    if same >= SIMILARITY and same > best.get(i, (0,))[0]:
                        best[i] = (same, at, n)
        return [
            {"item_id": self.ids[i], "first_word": at, "n_words": n + SHINGLE - 1, "similarity": same}
            for i, (same, at, n) in sorted(best.items())
        ]


def _matcher(index: ItemIndex) -> Column:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("similarity", pa.float64())]))

    @F.arrow_udf(MATCH)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for part in chunks(pa.RecordBatch.from_arrays([texts], names=["text"])):
                words = fold_words(part.column("text"))
                windows, (first, end) = words.windows(SHINGLE), words.window_bounds(SHINGLE)
                rows += [index.matches(windows[a:b]) for a, b in zip(first, end)]
            yield pa.array(rows, kind)

    return match.asNondeterministic()


def benchmark_matches(text: Column, items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Column:
    """Array of the items found in a text: item_id, first word, number of words and similarity.

    Null and empty texts match nothing; items without an id or a text are left out.
    """
    prepare_workers(items.sparkSession)
    rows = id_and_text(items, id_col, text_col).where("id is not null and text is not null")
    parts = -(-rows.count() // ITEMS_AT_ONCE)
    found = F.expr(f"cast(array() AS {MATCH})")
    for part in range(parts):
        block = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        found = F.concat(found, _matcher(ItemIndex([r["id"] for r in block], [r["text"] for r in block]))(text))
    return found


def contaminated_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row for each benchmark item found in a document, with its best place there."""
    found = benchmark_matches(F.col("text"), read_table(spark, input_dir, "benchmark"))
    return read_table(spark, input_dir, "documents").select("doc_id", F.inline(found))
