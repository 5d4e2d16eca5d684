"""Texts of an Arrow batch as flat NumPy arrays, for steps that look at every
byte or word of a corpus.

A batch's strings lie in one buffer of UTF-8 bytes. :func:`packed_texts` cuts
it into pieces of whole texts, small enough for the arrays made from them;
:class:`Rolling` hashes any span of such a piece in constant time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once. A longer text is handled alone.
PIECE_BYTES = 1 << 20

_U = np.uint64


@dataclass
class Piece:
    """Texts ``first``, ``first + 1``, ... of a batch: text ``i`` of the piece
    is ``data[starts[i]:ends[i]]``; texts are contiguous."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def packed_texts(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """The texts of a string or binary column, in order; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + piece_bytes, "right")) - 1)
        last = min(last, len(texts))
        cut = at[first:last + 1] - at[first]
        yield Piece(first, whole[at[first]:at[last]], cut[:-1], cut[1:])
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


#: One random 64-bit value for each byte.
BYTE_CODES = mixed(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95  # odd, as its powers need inverses modulo 2**64


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(length, base, dtype=_U)
        out[0] = 1
        return np.cumprod(out, dtype=_U)

    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


class Rolling:
    """Hashes of spans of a sequence of 64-bit codes. Equal spans have equal
    hashes, wherever they stand."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(16, int(len(codes) + 1).bit_length())
        power, self.inverse = _powers(size)
        self.sums = np.zeros(len(codes) + 1, dtype=_U)
        np.cumsum(codes * power[:len(codes)], dtype=_U, out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every span of ``width`` codes, by its start."""
        n = max(0, len(self.sums) - width)
        return mixed((self.sums[width:width + n] - self.sums[:n]) * self.inverse[:n])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)


#: Bytes that part words: the blank and U+0009 to U+000D.
BLANKS = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def word_spans(piece: Piece, blanks: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of a piece, and for each text the number of
    words before it (one entry more than texts)."""
    inside = ~blanks[piece.data]
    n = len(inside)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = piece.ends > piece.starts
    first, last = piece.starts[full], piece.ends[full] - 1
    begins[first] = inside[first]
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    bounds = np.append(piece.starts, n)
    return start, end, np.searchsorted(start, bounds)
