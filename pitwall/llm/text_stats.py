"""Statistics of texts that tell prose from junk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.llm.words import blocks

STATISTICS = ("words", "word_length", "distinct_share", "top_word_share", "capital_share", "digit_share",
              "symbol_share", "space_share", "words_per_line")

_CLASSES = np.full(256, 4, np.uint8)  # other symbols and control characters
for _i, _characters in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                  " \t\r\v\f", "\n")):
    _CLASSES[list(_characters.encode())] = (0, 1, 2, 3, 5)[_i]
_CLASSES[128:] = 0


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text and one column per name in ``STATISTICS``; zeros for null and empty texts."""
    n = len(texts)
    counts = np.zeros((n, 6))
    words, distinct, top = np.zeros((3, n))
    parts: list[np.ndarray] = [np.zeros((0, 3), np.uint64)]  # tallies of the texts that reach over blocks

    def finish(tally: np.ndarray) -> None:
        row, times = tally[:, 0].astype(np.int64), tally[:, 2].astype(float)
        np.add.at(distinct, row, 1)
        np.maximum.at(top, row, times)

    for block in blocks(texts):
        piece = np.repeat(np.arange(len(block.rows)), np.diff(np.r_[block.starts, len(block.data)]))
        by_class = np.bincount(piece * 6 + _CLASSES[block.data], minlength=6 * len(block.rows)).reshape(-1, 6)
        np.add.at(counts, block.rows, by_class)
        hashes, piece = block.words()
        np.add.at(words, block.rows, np.bincount(piece, minlength=len(block.rows)))
        tally = _tally(block.rows[piece].astype(np.uint64), hashes, np.ones(len(hashes), np.uint64))
        if block.whole.all():
            finish(tally)
        else:
            split = np.isin(tally[:, 0], block.rows[~block.whole])
            finish(tally[~split])
            parts.append(tally[split])
    finish(_tally(*np.concatenate(parts).T))
    letters, capitals, digits, spaces, symbols, lines = counts.T
    letters = letters + capitals
    size = np.maximum(1, counts.sum(axis=1))
    some = np.maximum(1, words)
    return np.stack([words, letters / some, distinct / some, top / some, capitals / np.maximum(1, letters),
                     digits / size, symbols / size, spaces / size, words / (lines + 1)], axis=1)


def _tally(rows: np.ndarray, hashes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Distinct (row, hash) with the sum of ``times``."""
    if not len(rows):
        return np.zeros((0, 3), np.uint64)
    order = np.lexsort((hashes, rows))
    rows, hashes, times = rows[order], hashes[order], times[order]
    first = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])])
    return np.stack([rows[first], hashes[first], np.add.reduceat(times, first)], axis=1)


def statistics_column(text: Column) -> Column:
    """A struct with a double for each statistic."""
    def apply(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in statistics(texts).T], STATISTICS)

    return F.arrow_udf(apply, ", ".join(f"{name} double" for name in STATISTICS))(text.cast("binary"))
