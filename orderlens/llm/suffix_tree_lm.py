"""Score texts with a probabilistic suffix tree over words.

A text is its words and one end symbol.  The tree holds contexts of one to ``DEPTH``
preceding words.  A context stays only if predicting the corpus's next symbols with it,
rather than with its own suffix, gains enough likelihood.  Its distribution is smoothed with
that of its suffix, down to the add-one frequencies of single words, and every symbol is
scored by the longest context kept that precedes it.

The tree grows with the corpus: it holds every word and every sequence that occurs at least
``LEAST`` times, in a table that Spark counts and joins.  A sequence can only be that frequent
if the shorter ones in it are, so each length is counted with the help of a bitmap of the
shorter ones, whose size grows with the corpus up to a limit.

A sequence is identified by its context (all but the last symbol) and its suffix (all but the
first), so one shuffle both counts it and says what it consists of.  Sequences travel and are
stored packed, many to a row, and the texts are scored in slices: so the disk needed at any time
stays at a few bytes for each word of the corpus.

Log probabilities add up: a sequence has one weight, which covers its last symbol's gain over
the shorter context and what the sequence, as a context, leaves to its suffix.  So a text's score is
the sum of the weights of all sequences in it, one lookup each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.hashing import LOWER, WORD_BYTES, chunks, hash_words, mix
from orderlens.llm.tables import Workspace, id_and_text, read_table

DEPTH = 2
LEAST = 2
BACKOFF = 1.0  # occurrences that a context always leaves to its suffix
MIN_GAIN = 2.0  # log10 likelihood that a context must gain
FREQUENT = 1e-6  # sequences with this share of all tokens are sent to every task: at most 1 / FREQUENT of each length
END = np.uint64(0x2545F4914F6CDD1D)
STEP = np.uint64(0x9FB21C651E98DF25)
LEAST_BITS, MOST_BITS = 26, 30  # a bitmap has 2 ** this many bits
BUCKET_BYTES = 16 << 20  # text for which there is one bucket, at least
BLOCK = 1 << 20  # sequences that a task combines before it sends them on
TEXTS = 1 << 15  # texts looked up together, at most twice as many
SLICES = 4  # the corpus is scored in this many parts, so that only one part's lookups are on disk

Batches = Iterator[pa.RecordBatch]


@dataclass
class Sequences:
    """All sequences of one length in some texts: hash, text, and the hashes without the last and the first symbol."""

    hashes: np.ndarray
    texts: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray

    def only(self, wanted: np.ndarray) -> Sequences:
        return Sequences(self.hashes[wanted], self.texts[wanted], self.contexts[wanted], self.suffixes[wanted])


def _in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set; few other hashes share it."""
    place = hashes >> np.uint64(64 - (len(bitmap) * 8 - 1).bit_length())
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _joined(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """The hashes of sequences, from those of their contexts and suffixes."""
    return mix(contexts * STEP + suffixes)


def sequences(texts: pa.Array, longest: int) -> list[Sequences]:
    """The sequences of 1 to ``longest`` symbols of each text."""
    words = hash_words(texts, WORD_BYTES, LOWER)
    symbols = np.insert(words.hashes, words.bounds[1:], END)
    sizes = np.diff(words.bounds) + 1
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found, last = [Sequences(symbols, text, symbols, symbols)], symbols
    for length in range(2, longest + 1):
        hashes = np.zeros_like(symbols)
        hashes[1:] = _joined(last[:-1], last[1:])
        before = np.roll(last, 1)
        found.append(Sequences(hashes, text, before, last).only(place >= length - 1))
        last = hashes
    return found


def _blocks(batches: Batches, length: int, wanted: Callable[[Sequences], np.ndarray] | None = None) -> Iterator[Sequences]:
    """The wanted sequences of ``length`` symbols, about ``BLOCK`` at a time; their texts are not told apart."""
    held, size = [], 0
    for batch in batches:
        for part in chunks(batch):
            found = sequences(part.column("text"), length)[-1]
            held.append(found.only(wanted(found)) if wanted else found)
            size += len(held[-1].hashes)
            if size >= BLOCK:
                yield _together(held)
                held, size = [], 0
    if size:
        yield _together(held)


def _together(parts: list[Sequences]) -> Sequences:
    return Sequences(*(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Sequences)))


@dataclass
class Buckets:
    """Hashes are dealt to 2 ** ``bits`` buckets by their first bits; a bucket's share of a bitmap has 2 ** ``share`` bits.

    A row holds the values of many hashes of one bucket, each column packed into one binary value, so that
    Spark moves a few large rows instead of many small ones.  The number of buckets grows with the corpus.
    """

    bits: int
    share: int

    @classmethod
    def of(cls, size: int) -> Buckets:
        """Buckets for texts of ``size`` bytes, and a bitmap with about two bits for each of their tokens."""
        bits = max(6, (size // BUCKET_BYTES).bit_length())
        return cls(bits, max(3, min(MOST_BITS, max(LEAST_BITS, (size // 3).bit_length())) - bits))

    def deal(self, hashes: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
        """The bucket and the packed columns of each row; ``hashes`` are sorted."""
        of = (hashes >> np.uint64(64 - self.bits)).astype(np.int32)
        starts = _runs(of)
        return [pa.array(of[starts]), *(_pack(np.append(starts, len(of)), c) for c in columns)]

    def bitmap(self, hashes: np.ndarray) -> bytes:
        """One bucket's share of a bitmap of hashes."""
        flags = np.zeros(1 << self.share, bool)
        flags[(hashes >> np.uint64(64 - self.bits - self.share)) & np.uint64(len(flags) - 1)] = True
        return np.packbits(flags, bitorder="little").tobytes()

    def whole_bitmap(self, table: DataFrame) -> np.ndarray:
        """The bitmap whose shares are in the rows of ``table`` that have ``bits``."""
        bits = np.zeros((1 << self.bits, 1 << self.share - 3), np.uint8)
        for row in table.where("bits IS NOT NULL").select("bucket", "bits").toLocalIterator():
            bits[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
        return bits.reshape(-1)


def _pack(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """One binary value for each slice of an array; the slices follow each other."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32) * values.itemsize), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack(table: pa.Table | pa.RecordBatch, **kinds: type) -> list[np.ndarray]:
    """The values of packed columns, over all rows."""
    return [np.frombuffer(b"".join(v for v in table[name].to_pylist() if v), kind) for name, kind in kinds.items()]


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def _count_words(texts: DataFrame, buckets: Buckets) -> DataFrame:
    """(bucket, hash, n, bits, tokens, kinds) of every word and the end symbol; ``bits`` are of the frequent ones."""

    def run(batches: Batches) -> Batches:
        for found in _blocks(batches, 1):
            hashes, n = np.unique(found.hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays(buckets.deal(hashes, hashes, n), ["bucket", "hash", "n"])

    def add(group: pa.Table) -> pa.Table:
        hashes, n = _unpack(group, hash=np.uint64, n=np.int64)
        order = np.argsort(hashes)
        starts = _runs(hashes[order])
        hashes, n = hashes[order][starts], _sums(n[order], starts)
        columns = [*buckets.deal(hashes, hashes, n), [buckets.bitmap(hashes[n >= LEAST])], [int(n.sum())], [len(n)]]
        return pa.table(columns, ["bucket", "hash", "n", "bits", "tokens", "kinds"])

    counts = texts.select("text").mapInArrow(run, "bucket int, hash binary, n binary")
    return counts.groupBy("bucket").applyInArrow(add, "bucket int, hash binary, n binary, bits binary, tokens bigint, kinds bigint")


def _count(texts: DataFrame, buckets: Buckets, length: int, shorter: Broadcast) -> DataFrame:
    """(bucket, context, suffix, n) of the frequent sequences of one length, whose parts are in the bitmap ``shorter``.

    They are dealt by their suffixes.  Rows with ``bits`` hold the bitmap of the sequences instead.
    """
    names = ["bucket", "context", "suffix", "n"]

    def likely(found: Sequences) -> np.ndarray:
        return _in_bitmap(shorter.value, found.contexts) & _in_bitmap(shorter.value, found.suffixes)

    def run(batches: Batches) -> Batches:
        for found in _blocks(batches, length, likely):
            order = np.argsort(found.hashes)
            hashes = found.hashes[order]
            starts = _runs(hashes)
            at, n = order[starts], np.diff(np.append(starts, len(hashes)))
            yield pa.RecordBatch.from_arrays(buckets.deal(hashes[starts], found.contexts[at], found.suffixes[at], n.astype(np.uint32)), names)

    def add(group: pa.Table) -> pa.Table:
        contexts, suffixes, n = _unpack(group, context=np.uint64, suffix=np.uint64, n=np.uint32)
        hashes = _joined(contexts, suffixes)
        order = np.argsort(hashes)
        starts = _runs(hashes[order])
        n = _sums(n[order].astype(np.int64), starts)
        at, n = order[starts][n >= LEAST], n[n >= LEAST]
        bits = pa.table([group["bucket"][:1], [buckets.bitmap(hashes[at])]], ["bucket", "bits"])
        order = np.argsort(suffixes[at])
        at, n = at[order], n[order]
        found = pa.table(buckets.deal(suffixes[at], contexts[at], suffixes[at], n), names)
        return pa.concat_tables([found, bits], promote_options="default")

    counts = texts.select("text").mapInArrow(run, "bucket int, context binary, suffix binary, n binary")
    return counts.groupBy("bucket").applyInArrow(add, "bucket int, context binary, suffix binary, n binary, bits binary")


def _grow(buckets: Buckets, counts: DataFrame, parent: DataFrame, last: bool) -> DataFrame:
    """The next length of the tree, from its counts and the length before (bucket, hash, n, p).

    Returns (bucket, hash, n, p, gain): the probability of a sequence's last symbol, and its log10 weight over
    the shorter context.  Rows without p belong to the kept contexts: the log10 share left to their suffix.
    Nothing grows from the last length, so it has no p and no sequences without a gain.
    """

    def with_suffix(group: pa.Table, shorter: pa.Table) -> pa.Table:
        contexts, suffixes, n = _unpack(group, context=np.uint64, suffix=np.uint64, n=np.int64)
        known, p = _unpack(shorter, hash=np.uint64, p=np.float64)
        order = np.argsort(known)
        q = p[order[np.searchsorted(known, suffixes, sorter=order)]]
        order = np.argsort(contexts)
        columns = buckets.deal(contexts[order], *(c[order] for c in (contexts, suffixes, n, q)))
        return pa.table(columns, ["bucket", "context", "suffix", "n", "q"])

    def with_context(group: pa.Table, shorter: pa.Table) -> pa.Table:
        contexts, suffixes, n, q = _unpack(group, context=np.uint64, suffix=np.uint64, n=np.int64, q=np.float64)
        order = np.lexsort((suffixes, contexts))
        contexts, suffixes, n, q = (c[order] for c in (contexts, suffixes, n, q))
        starts = _runs(contexts)
        each = np.diff(np.append(starts, len(contexts)))
        known, sizes = _unpack(shorter, hash=np.uint64, n=np.int64)
        order = np.argsort(known)
        size = sizes[order[np.searchsorted(known, contexts[starts], sorter=order)]]
        unseen = size - _sums(n, starts)
        share = (unseen + BACKOFF) / (size + BACKOFF)
        smoothed = n / np.repeat(size + BACKOFF, each) + np.repeat(share, each) * q
        kept = _sums(n * np.log10(smoothed / q), starts) + unseen * np.log10(share) >= MIN_GAIN
        left = buckets.deal(contexts[starts][kept], contexts[starts][kept], size[kept], np.log10(share[kept]))
        kept, share = np.repeat(kept, each), np.repeat(share, each)
        gain = np.where(kept, np.log10(smoothed / q) - np.log10(share), 0.0)
        hashes, p = _joined(contexts, suffixes), np.where(kept, smoothed, q)
        order = np.argsort(hashes)
        if last:
            order = order[gain[order] != 0]
        columns = {"hash": hashes, "n": n, "gain": gain} | ({} if last else {"p": p})
        level = buckets.deal(hashes[order], *(c[order] for c in columns.values()))
        tables = pa.table(level, ["bucket", *columns]), pa.table(left, ["bucket", "hash", "n", "gain"])
        return pa.concat_tables(tables, promote_options="default").select(names)

    names = ["bucket", "hash", "n", "gain"] + ([] if last else ["p"])
    rows = counts.where("bits IS NULL").drop("bits").groupBy("bucket").cogroup(parent.select("bucket", "hash", "p").groupBy("bucket"))
    rows = rows.applyInArrow(with_suffix, "bucket int, context binary, suffix binary, n binary, q binary")
    rows = rows.groupBy("bucket").cogroup(parent.select("bucket", "hash", "n").groupBy("bucket"))
    return rows.applyInArrow(with_context, "bucket int, " + ", ".join(f"{c} binary" for c in names[1:]))


@dataclass
class SuffixTree:
    """``weights`` has the packed columns hash, n and gain; those of words have no gain.

    A sequence may have two gains: one for the sequence, one more if it is a context.
    ``longer`` is a bitmap of the sequences of two and more symbols.
    """

    weights: DataFrame
    longer: np.ndarray
    tokens: int
    kinds: int


def learn(texts: DataFrame, space: Workspace, buckets: Buckets) -> SuffixTree:
    """Count the sequences of a column ``text`` and keep the contexts that help."""
    words = space.save(_count_words(texts, buckets))
    tokens, kinds = words.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()

    def with_p(batches: Batches) -> Batches:
        for batch in batches:
            p = [((np.frombuffer(n, np.int64) + 1) / (tokens + kinds + 1)).tobytes() for n in batch["n"].to_pylist()]
            yield batch.append_column("p", pa.array(p, pa.binary()))

    level = words.select("bucket", "hash", "n").mapInArrow(with_p, "bucket int, hash binary, n binary, p binary")
    shorter, levels, longer = buckets.whole_bitmap(words), [], 0
    for length in range(2, DEPTH + 2):
        shared = space.spark.sparkContext.broadcast(shorter)
        counts = space.save(_count(texts, buckets, length, shared))
        shared.destroy()
        shorter = buckets.whole_bitmap(counts)
        longer = longer | shorter
        levels.append(space.save(_grow(buckets, counts, level, last=length > DEPTH)))
        space.drop(counts)
        if length <= DEPTH:
            level = levels[-1].where("p IS NOT NULL")
    weights = [words.withColumn("gain", F.lit(None).cast("binary")), *levels]
    return SuffixTree(reduce(DataFrame.unionAll, [w.select("bucket", "hash", "n", "gain") for w in weights]), longer, tokens, kinds)


def _frequent(tree: SuffixTree) -> tuple[np.ndarray, ...]:
    """Hash, base (log10 of n + 1 for words, else 0), known (1 for words) and gain of the frequent sequences."""
    least = FREQUENT * tree.tokens

    def pick(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                hashes, n, gain = _unpack(one, hash=np.uint64, n=np.int64, gain=np.float64)
                often = n >= least
                word = np.full(often.sum(), not len(gain))
                gain = gain[often] if len(gain) else np.zeros(len(word))
                columns = [hashes[often].view(np.int64), np.log10(n[often] + 1) * word, word.astype(float), gain]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "base", "known", "gain"])

    found = tree.weights.mapInArrow(pick, "hash bigint, base double, known double, gain double").toArrow()
    hashes = np.asarray(found["hash"]).view(np.uint64)
    order = np.argsort(hashes)
    starts = _runs(hashes[order])
    return hashes[order][starts], *(_sums(np.asarray(found[c])[order], starts) for c in ("base", "known", "gain"))


def _positions(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted values are in a sorted array, and where."""
    at = np.searchsorted(ordered, wanted)
    here = np.flatnonzero(ordered[np.minimum(at, len(ordered) - 1)] == wanted) if len(ordered) else at[:0]
    return here, at[here]


def _look_up(rows: DataFrame, buckets: Buckets, shared: Broadcast) -> DataFrame:
    """Blocks of texts, in two kinds of rows.

    One row of each block has the ids, the numbers of tokens and the sums over frequent sequences of its texts.
    The others have, for a bucket, the hashes of further words and of longer sequences that may be in the tree,
    and the texts they are in.  ``shared`` has the frequent sequences and the bitmap of the longer ones.
    """
    def look_up(block: int, parts: list[pa.RecordBatch], found: list[list[Sequences]]) -> Batches:
        (known, *weights), longer = shared.value
        ids = pa.concat_arrays([p.column("id") for p in parts])
        first = np.cumsum([0] + [p.num_rows for p in parts])
        hashes = np.concatenate([s.hashes for every in found for s in every])
        texts = np.concatenate([s.texts + start for every, start in zip(found, first) for s in every])
        single = np.concatenate([np.full(len(s.hashes), not length) for every in found for length, s in enumerate(every)])
        n_tokens = np.bincount(texts[single], minlength=len(ids))
        order = np.argsort(hashes)
        hashes, texts, single = hashes[order], texts[order], single[order]
        here, at = _positions(known, hashes)
        sums = [np.bincount(texts[here], w[at], len(ids)) for w in weights]
        packed = [pa.array([c.tobytes()], pa.binary()) for c in (n_tokens, *sums)]
        whole = [pa.array([block % (1 << buckets.bits)], pa.int32()), pa.ListArray.from_arrays([0, len(ids)], ids), *packed]
        rest = single | _in_bitmap(longer, hashes)
        rest[here] = False
        dealt = buckets.deal(hashes[rest], hashes[rest], texts[rest].astype(np.uint16))
        schema = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("ids", pa.list_(ids.type)), *((c, pa.binary()) for c in binary)])
        for columns, names in ((whole, ["bucket", "ids", "n_tokens", "base", "known", "gain"]), (dealt, ["bucket", "hash", "text"])):
            have = dict(zip(names, columns), block=pa.array(np.full(len(columns[0]), block)))
            yield pa.RecordBatch.from_arrays([have.get(f.name, pa.nulls(len(columns[0]), f.type)) for f in schema], schema=schema)

    binary = ["n_tokens", "base", "known", "gain", "hash", "text"]

    def run(batches: Batches) -> Batches:
        block = TaskContext.get().partitionId() << 33
        parts, found, size, n_texts = [], [], 0, 0
        for batch in batches:
            for chunk in chunks(batch):
                for start in range(0, chunk.num_rows, TEXTS):
                    parts.append(chunk.slice(start, TEXTS))
                    found.append(sequences(parts[-1].column("text"), DEPTH + 1))
                    size, n_texts = size + len(found[-1][0].hashes), n_texts + parts[-1].num_rows
                    if size >= BLOCK // 2 or n_texts >= TEXTS:
                        yield from look_up(block, parts, found)
                        block, parts, found, size, n_texts = block + 1, [], [], 0, 0
        if parts:
            yield from look_up(block, parts, found)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"bucket int, block bigint, ids array<{kind}>, " + ", ".join(f"{c} binary" for c in binary))


def _weigh(looked_up: DataFrame, weights: DataFrame) -> DataFrame:
    """The rows of ``_look_up`` with the sums of weights per text in place of hashes."""

    def per_text(place: np.ndarray, blocks: np.ndarray, **values: np.ndarray) -> pa.Table:
        """Sums by text, packed into one row for each block; ``place`` is the row and the text."""
        order = np.argsort(place, kind="stable")
        starts = _runs(place[order])
        place = place[order][starts]
        rows = _runs(place >> 16)
        columns = {"text": place.astype(np.uint16)} | {c: _sums(v[order], starts) for c, v in values.items()}
        return pa.table({"block": blocks[place[rows] >> 16]} | {c: _pack(np.append(rows, len(place)), v) for c, v in columns.items()})

    def weigh(group: pa.Table, tree: pa.Table) -> pa.Table:
        whole, wanted = (group.filter(test(group["ids"])).drop_columns("bucket") for test in (pc.is_valid, pc.is_null))
        hashes, texts = _unpack(wanted, hash=np.uint64, text=np.uint16)
        sizes = pc.binary_length(wanted["hash"]).to_numpy() // 8
        place = (np.repeat(np.arange(len(sizes)), sizes) << 16) + texts
        blocks = wanted["block"].to_numpy()
        words, n = _unpack(tree.filter(pc.is_null(tree["gain"])), hash=np.uint64, n=np.int64)
        order = np.argsort(words)
        here, at = _positions(words[order], hashes)
        of_words = per_text(place[here], blocks, base=np.log10(n[order][at] + 1), known=np.ones(len(at)))
        longer, gain = _unpack(tree.filter(pc.is_valid(tree["gain"])), hash=np.uint64, gain=np.float64)
        order = np.argsort(longer, kind="stable")
        starts = _runs(longer[order])
        here, at = _positions(longer[order][starts], hashes)
        of_longer = per_text(place[here], blocks, gain=_sums(gain[order], starts)[at])
        return pa.concat_tables([whole.drop_columns("hash"), of_words, of_longer], promote_options="default").select(names)

    schema = [f for f in looked_up.schema if f.name not in ("bucket", "hash")]
    names = [f.name for f in schema]
    weights = weights.select("bucket", "hash", F.when(F.col("gain").isNull(), F.col("n")).alias("n"), "gain")
    return looked_up.groupBy("bucket").cogroup(weights.groupBy("bucket")).applyInArrow(weigh, StructType(schema))


def _total(weighed: DataFrame) -> DataFrame:
    """(id, n_tokens, base, known, gain) of each text."""

    def total(block: pa.Table) -> pa.Table:
        whole = block.filter(pc.is_valid(block["ids"]))
        (n_tokens,) = _unpack(whole, n_tokens=np.int64)
        columns = {"id": whole["ids"].combine_chunks().flatten(), "n_tokens": n_tokens}
        rest = block.filter(pc.is_null(block["ids"]))
        for name in ("base", "known", "gain"):
            some = rest.filter(pc.is_valid(rest[name]))
            texts, more = _unpack(some, text=np.uint16, **{name: np.float64})
            columns[name] = _unpack(whole, **{name: np.float64})[0] + np.bincount(texts, more, len(n_tokens))
        return pa.table(columns)

    kind = weighed.schema["ids"].dataType.elementType.simpleString()
    return weighed.groupBy("block").applyInArrow(total, f"id {kind}, n_tokens bigint, base double, known double, gain double")


def score_texts(docs: DataFrame, training: str = "true", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score`` (the tree), both log10.

    ``training`` is SQL over the documents that picks those to learn from; null counts as false.
    Null texts are empty.  Without training documents every token has probability 1.  Repeated rows
    are scored each.
    """
    space = Workspace(docs.sparkSession, "suffix-tree")
    texts = id_and_text(docs.where(training), id_col, text_col)
    buckets = Buckets.of(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    tree = learn(texts, space, buckets)
    shared = docs.sparkSession.sparkContext.broadcast((_frequent(tree), tree.longer))
    rows = id_and_text(docs, id_col, text_col)
    slices = [rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(SLICES)) == i) for i in range(SLICES)]
    scored = reduce(DataFrame.unionAll, [space.save(_total(_weigh(_look_up(s, buckets, shared), tree.weights))) for s in slices])
    shared.destroy()
    each = float(np.log10(tree.tokens + tree.kinds + 1))
    base = F.col("base") - F.col("n_tokens") * each
    return scored.select(
        F.col("id").alias(id_col),
        "n_tokens",
        F.col("known").cast("long").alias("n_known"),
        F.lit(tree.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain")).alias("score"),
    )


def document_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scores of every document, learned from six sevenths of them.

    Documents whose crc32 of the id has remainder 2 modulo 7 are held out of the training.
    """
    held_out = "crc32(cast(doc_id AS string)) % 7 = 2"
    return score_texts(read_table(spark, input_dir, "documents"), f"NOT ({held_out})").selectExpr("doc_id", f"{held_out} AS held_out", "* EXCEPT (doc_id)")
