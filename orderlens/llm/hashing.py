"""64-bit hashes of the words and word windows of whole Arrow text columns.

Hashes are polynomials modulo 2**64 with odd bases, so the hash of any slice
follows from two prefix sums; everything runs on numpy arrays, a few
nanoseconds a byte.  A chunk holds ``CHUNK_BYTES`` of text or one longer text,
which bounds the memory of a task by its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
SPACE = b" \t\n\v\f\r"

_WORD_BASE = 0xD6E8FEB86659FD93
_WINDOW_BASE = 0xA0761D6478BD642F
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), kept and extended between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors)
    return known[:n]


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole value (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_classes(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)
WORD_BYTES = byte_classes(SPACE)


@dataclass
class Words:
    """The words of some texts: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text i."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on, across texts; see ``window_bounds``."""
        return rolling(self.hashes, size)

    def window_bounds(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First and end index of the windows that lie within each text."""
        first = self.bounds[:-1]
        return first, np.maximum(self.bounds[1:] - size + 1, first)


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_WINDOW_BASE, len(hashes)), out=total[1:])
    n = len(hashes) - size + 1
    return mix((total[size:] - total[:n]) * _power(_inverse(_WINDOW_BASE), n))


def spans(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words ``first`` to ``end`` (exclusive) of each span, their number included."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_WINDOW_BASE, len(hashes)), out=total[1:])
    same_place = (total[end] - total[first]) * _power(_inverse(_WINDOW_BASE), len(hashes) + 1)[first]
    return mix(same_place ^ mix((end - first).astype(np.uint64)))


def chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch (id, text, ...) with at most CHUNK_BYTES of text, or one text."""
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    first = 0
    while first < len(lengths):
        end = max(first + 1, int(np.searchsorted(total, total[first] + CHUNK_BYTES, "right")) - 1)
        yield batch.slice(first, end - first)
        first = end
    # Arrow keeps freed buffers; the JVM beside this worker needs the memory.
    pa.default_memory_pool().release_unused()


def hash_words(texts: pa.Array, word_bytes: np.ndarray = WORD_BYTES, fold: np.ndarray = SAME) -> Words:
    """Hash every word of the texts (null: no words); ``fold`` maps bytes first, e.g. LOWER."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = fold[np.frombuffer(whole, np.uint8)[offsets[0] : offsets[-1]]] if whole else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    n = len(data)
    # inside[i]: bytes i - 1 and i belong to one word
    is_word = word_bytes[data]
    inside = np.zeros(n + 1, bool)
    inside[1:n] = is_word[1:] & is_word[:-1]
    inside[offsets] = False
    starts = np.flatnonzero(is_word & ~inside[:-1])
    ends = np.flatnonzero(is_word & ~inside[1:]) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_WORD_BASE, n), out=total[1:])
    hashes = (total[ends] - total[starts]) * _power(_inverse(_WORD_BASE), n + 1)[starts]
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data)
