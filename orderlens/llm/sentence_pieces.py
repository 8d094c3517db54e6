"""Encode texts with a SentencePiece BPE vocabulary, and decode ids back.

The ids equal those of the sentencepiece library (without begin or end ids).
BPE merges depend only on the merged piece's score, so every prefix of a word
has one possible last piece: the piece that ends there and is compatible with
the last piece of the prefix before it.  One pass over a word fills that table
(an Aho-Corasick automaton proposes the pieces that end at each character), and
the ids are read from it backwards.  Two pieces are compatible if merging their
joined characters gives exactly the two back; results are kept per pair.

Words repeat, so a task keeps the ids of the words it has seen, up to a bound, and
starts anew beyond it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import id_and_text, read_table

SPACE = "▁"
NORMAL, BYTE = 1, 6
KEPT_WORDS = 250_000


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


class PieceTokenizer(dict):
    """The vocabulary; as a dict it maps a word, with the spaces before it, to its ids."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm, trainer = proto.normalizer_spec, proto.trainer_spec
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        odd = [p for p in self.ids if SPACE in p.lstrip(SPACE)]
        plain = norm.name == "identity" and norm.add_dummy_prefix and not norm.remove_extra_whitespaces
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or not plain or odd:
            raise ValueError("need a BPE model with byte fallback, identity normalisation and pieces within words")
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.surface = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in proto.pieces]
        self.surface[proto.trainer_spec.unk_id] = trainer.unk_surface.encode()
        for value, i in self.byte_ids.items():
            self.surface[i] = bytes([value])
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if piece.strip(SPACE) or piece == SPACE:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # A line break in no piece never merges, so words may also end there.
        lines = "" if any("\n" in p for p in self.ids) else "\n"
        self.words = re.compile(f" *[^ {lines}]+| +" + f"|{lines}" * bool(lines))
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Join the neighbours whose piece scores highest, leftmost first, while any pair is a piece."""
        score = self.scores.get
        while True:
            best, at = -np.inf, -1
            for i in range(len(symbols) - 1):
                found = score(symbols[i] + symbols[i + 1])
                if found is not None and found > best:
                    best, at = found, i
            if at < 0:
                return symbols
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined characters gives the two pieces back; at a word's start left is empty."""
        if len(self.pairs) > KEPT_WORDS:
            self.pairs.clear()
        known = self.pairs[left, right] = self.merge([*left, *right]) == ([left, right] if left else [right])
        return known

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word; a character in no piece stands for itself."""
        last, done, pairs = [*word], -1, self.pairs
        for end, piece in self.automaton.iter(word):
            size = len(piece)
            if size == 1 or end == done:
                continue
            before = last[end - size] if end >= size else ""
            known = pairs.get((before, piece))
            if known or (known is None and self.compatible(before, piece)):
                last[end], done = piece, end
        out, end = [], len(word) - 1
        while end >= 0:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def spaces(self, n: int) -> list[str]:
        """Pieces of n spaces.  Pieces of spaces share one score, so the leftmost grows first."""
        done: list[str] = []
        for _ in range(n):
            done.append(SPACE)
            while len(done) > 1 and done[-2] + done[-1] in self.scores:
                done[-2:] = [done[-2] + done[-1]]
        return done

    def __missing__(self, word: str) -> list[int]:
        text = word.lstrip(" ")
        n = len(word) - len(text)
        found = self.pieces((SPACE if n else "") + text) if text else []
        if n and text:
            n -= 1
            if found[0] == SPACE:
                found, n = found[1:], n + 1
        ids: list[int] = []
        for piece in self.spaces(n) + found:
            i = self.ids.get(piece)
            ids += [i] if i is not None else [self.byte_ids[b] for b in piece.encode()]
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        return list(chain.from_iterable(map(self.__getitem__, self.words.findall(" " + text.replace(SPACE, " ")))))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_loaded: dict[bytes, PieceTokenizer] = {}


def tokenizer(model: bytes) -> PieceTokenizer:
    """One tokenizer per model and Python worker."""
    if model not in _loaded:
        _loaded[model] = PieceTokenizer(model)
    return _loaded[model]


def _encoder(model: bytes, with_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizer(model)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                ids = [np.array(tok.encode(t), np.int32) for t in part.column("text").to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                columns = [part.column("id"), pa.ListArray.from_arrays(offsets, np.concatenate(ids))]
                if with_text:
                    columns.append(pa.array([tok.decode(x.tolist()) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "token_ids", "decoded"][: len(columns)])
        # Later work in this Python worker needs the memory.
        tok.clear()
        pa.default_memory_pool().release_unused()

    return run


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """One row per document: its id and ``token_ids``; ``with_text`` adds ``decoded``.

    Null and empty texts have no tokens.  Other columns are ignored.
    """
    rows = id_and_text(docs, id_col, text_col)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>" + ", decoded string" * with_text
    return rows.mapInArrow(_encoder(model, with_text), schema).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """One row per list of ids: its id and the ``text`` that the ids stand for (null: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizer(model)
        for batch in batches:
            texts = [tok.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    rows = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, input_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``model_path`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode(read_table(spark, input_dir, "documents"), model, with_text=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
