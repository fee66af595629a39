"""Words of many texts at once, held as numpy arrays.

The text operators judge every word of every document. Splitting texts into
Python strings would cost more than the work itself, so the words of an Arrow
text column are found, hashed and combined on its UTF-8 bytes. Two words are
taken as equal when their 64-bit hashes are; hashes are stable across
machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SEEDS = np.random.default_rng(20_011)
_BYTE_CODES = _SEEDS.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    members = np.zeros(256, dtype=bool)
    for first, last in ranges:
        members[first : last + 1] = True
    return members


#: Bytes of words split at ASCII white space only.
SPACED = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of letters and digits: digits, a-z and everything beyond ASCII.
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mixed(values: np.ndarray) -> np.ndarray:
    """The 64-bit values with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_blocks(column: pa.Array, block_bytes: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges of about block_bytes of text each, so that the arrays built
    for a block stay small whatever the batch; one long text is one block."""
    bounds = text_bytes(column)[1]
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


@dataclass
class Words:
    """The words of some texts in order; text i has words[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.empty(0, dtype=np.uint64)
        lengths = self.ends - self.starts
        powers = np.cumprod(np.full(int(lengths.max()), _BASE, dtype=np.uint64))
        first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        codes = _BYTE_CODES[self.data[place + np.repeat(self.starts, lengths)]]
        return mixed(np.add.reduceat(codes * powers[place], first))

    def runs(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """A hash of each run of size consecutive words, by its first word.
        Runs that would cross into the next text are there too; see whole."""
        n = max(0, len(hashes) - size + 1)
        total = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            total = total * _STEP + hashes[k : k + n]
        return mixed(total)

    def whole(self, size: int) -> np.ndarray:
        """Whether the run of size words from each word lies in one text."""
        n = max(0, len(self.starts) - size + 1)
        inside = np.ones(n, dtype=bool)
        for back in range(1, size):
            at = self.bounds[1:-1] - back
            inside[at[(at >= 0) & (at < n)]] = False
        return inside


def split_words(column: pa.Array, members: np.ndarray = SPACED, lower: bool = False) -> Words:
    """The words of a text column: longest runs of the member bytes, after
    A-Z were lower-cased if asked for."""
    data, bounds = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = np.concatenate([[False], members[data], [False]])
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    opens[cuts] = closes[cuts] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(data, starts, ends, np.searchsorted(starts, bounds))
