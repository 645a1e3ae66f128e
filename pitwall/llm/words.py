"""Words and character counts of many texts at once, in numpy.

Texts come as an Arrow array and are worked on as bytes, in blocks of about a megabyte, so memory stays
bounded whatever the length of a text: a text longer than a block is cut between two words.  A word is a
run of ASCII letters and of bytes above 127, lower-cased in ASCII; it is known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 20
_LETTER = np.zeros(256, np.uint64)
for _byte in range(256):
    if chr(_byte).isascii():
        _LETTER[_byte] = ord(chr(_byte).lower()) if chr(_byte).isalpha() else 0
    else:
        _LETTER[_byte] = _byte
#: A word's hash is its letters as digits in this odd base, so a running sum gives the hash of every word.
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * _BLOCK), _powers(pow(_BASE, -1, 1 << 64), 2 * _BLOCK)


@dataclass
class Block:
    """Some pieces of texts, end to end."""

    data: np.ndarray
    starts: np.ndarray  # of the pieces in data
    rows: np.ndarray  # whose text each piece is of
    whole: np.ndarray  # whether a piece is its whole text

    def words(self, beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the piece that each is in.

        With ``beginnings`` the hashes have a further column for each of these lengths: the hash of the word's
        first letters (bytes), or 0 for words that are no longer than that.
        """
        letters = _LETTER[self.data]
        edge = np.zeros(len(letters) + 1, bool)
        edge[self.starts] = edge[-1] = True
        inside = letters > 0
        first = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
        last = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False]))
        sums = np.cumsum(letters * _UP[:len(letters)], dtype=np.uint64)
        before = sums[first] - letters[first] * _UP[first]
        hashes = _mixed((sums[last] - before) * _DOWN[first])
        if beginnings:
            columns = [hashes]
            for n in beginnings:
                longer = last - first >= n
                part = _mixed((sums[np.where(longer, first + n - 1, 0)] - before) * _DOWN[first] + np.uint64(n))
                columns.append(np.where(longer, part, 0))
            hashes = np.stack(columns, axis=1)
        return hashes, np.searchsorted(self.starts, first, "right") - 1


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def blocks(texts: pa.Array, overlap: int = 0) -> Iterator[Block]:
    """The texts (strings or binary) in blocks; null and empty ones are in none.

    A piece of a longer text starts up to ``overlap`` bytes before the end of the piece before it.
    """
    texts = texts.cast(pa.binary()).cast(pa.large_binary()) if pa.types.is_string(texts.type) else texts.cast(
        pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    valid = ~np.asarray(texts.is_null())
    pieces: list[tuple[int, int, int, bool]] = []
    size = 0
    for row in np.flatnonzero(valid & (offsets[1:] > offsets[:-1])):
        start, stop = int(offsets[row]), int(offsets[row + 1])
        whole = stop - start <= _BLOCK
        while start < stop:
            end = stop if stop - start <= _BLOCK else _cut(data, start + _BLOCK - 4096, start + _BLOCK)
            if size + end - start > _BLOCK and pieces:
                yield _block(data, pieces)
                pieces, size = [], 0
            pieces.append((int(row), start, end, whole))
            size += end - start
            start = end if end == stop else max(start + 1, _cut(data, end - overlap, end) if overlap else end)
    if pieces:
        yield _block(data, pieces)


def _cut(data: np.ndarray, low: int, high: int) -> int:
    """The first place from ``low`` on that is not inside a word, or else ``high``."""
    gaps = np.flatnonzero(_LETTER[data[low:high]] == 0)
    return low + int(gaps[0]) if len(gaps) else high


def _block(data: np.ndarray, pieces: list[tuple[int, int, int, bool]]) -> Block:
    rows, starts, ends, whole = map(np.array, zip(*pieces))
    return Block(np.concatenate([data[a:b] for a, b in zip(starts, ends)]),
                 np.r_[0, np.cumsum(ends - starts)[:-1]], rows, whole)
