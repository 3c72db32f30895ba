"""Texts of an Arrow batch as flat byte arrays, with words and hashes computed for many texts at once.

Python code that touches each word costs about a microsecond a word; the
functions here work on whole arrays instead. A batch is handled in blocks of
about a megabyte of text, which bounds the memory of the temporary arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE_NUMBER = 0x9E3779B97F4A7C15
_BASE = np.uint64(_BASE_NUMBER)
_BASE_INVERSE = np.uint64(pow(_BASE_NUMBER, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: The white space that ends a word: space, and the characters 9 to 13.
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])

_values = np.random.default_rng(20250302).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: A random number for each byte value, and the same with A-Z counted as a-z.
EXACT = _values
FOLDED = _values.copy()
FOLDED[65:91] = _values[97:123]


@dataclass(frozen=True)
class Block:
    """Neighbouring rows of a batch: their text, and where each row's text starts and ends in it."""

    first_row: int
    text: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass(frozen=True)
class Words:
    """Byte positions of the words of a block; row r has the words ``bounds[r]`` to ``bounds[r + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a column in blocks of at most ``limit`` bytes, or of one longer text. NULL is empty."""
    binary = column.fill_null("").cast(pa.large_string())
    if not len(binary):
        return
    _, ends, data = binary.buffers()
    ends = np.frombuffer(ends, np.int64)[binary.offset : binary.offset + len(binary) + 1]
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first, rows = 0, len(binary)
    while first < rows:
        last = min(rows, max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1))
        yield Block(first, text[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(direction: str, length: int) -> np.ndarray:
    if len(_powers[direction]) < length:
        factors = np.full(max(length, BLOCK_BYTES + 1), _BASE if direction == "up" else _BASE_INVERSE)
        factors[0] = 1
        _powers[direction] = np.cumprod(factors)
    return _powers[direction][:length]


def span_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values`` (one number per byte), equal for equal spans."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=total[1:])
    return mixed((total[stops] - total[starts]) * _power("down", len(values) + 1)[starts])


def find_words(block: Block, gaps: np.ndarray = SPACE) -> Words:
    """Maximal runs without the bytes that ``gaps`` marks, white space by default, never across two rows."""
    return find_runs(block, ~gaps[block.text])


def find_runs(block: Block, word: np.ndarray) -> Words:
    """Maximal runs of the bytes of the block that ``word`` marks, never across two rows."""
    starts, stops = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    heads = block.bounds[:-1][block.bounds[:-1] < len(word)]
    tails = heads[heads > 0] - 1
    starts[heads], stops[tails] = word[heads], word[tails]
    starts = np.flatnonzero(starts)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, block.bounds))


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """The row that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every ``width`` neighbouring elements of a row, and the bounds of each row's windows.

    A row with fewer elements, but at least one, has a single window over all of them.
    """
    counts = np.diff(bounds)
    windows = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(windows)])
    first = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], windows)
    end = np.repeat(bounds[1:], windows)
    total = np.zeros(len(first), np.uint64)
    padded = np.append(hashes, np.zeros(width, np.uint64))
    for k in range(width):
        factor = np.uint64(pow(_BASE_NUMBER, k + 1, 1 << 64))
        total += np.where(first + k < end, padded[first + k], np.uint64(0)) * factor
    return mixed(total), out


def gathered(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``pool[start : start + length]``, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return pool[:0]
    return pool[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)]
