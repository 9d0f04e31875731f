"""Words, lines and their hashes for whole Arrow text columns at once.

The jobs that read every word of a corpus spend their time here, so a block of
documents is treated as one array of UTF-8 bytes: word borders, lengths and
64-bit hashes come from a few NumPy passes instead of a Python loop over words.
White space is the ASCII set (space, tab, line feed, vertical tab, form feed,
carriage return), so borders never fall inside a multi-byte character.

A null text reads as an empty one.  Memory is a few dozen bytes per text byte of
one block; a block holds ``BLOCK_BYTES`` of text, or one document if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
NO_LETTER = np.zeros(256, dtype=bool)  # all ASCII characters but letters
NO_LETTER[[x for x in range(128) if not chr(x).isalpha()]] = True
NO_LETTER_OR_DIGIT = NO_LETTER.copy()
NO_LETTER_OR_DIGIT[48:58] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table("up", len(data))[:len(data)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * _power_table("down", len(data) + 1)[starts]
    return mix(h + (ends - starts).astype(np.uint64) * _BASE)


def span_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Each ``data[start:end]`` as a string; the spans are sorted and don't overlap."""
    border = np.zeros(len(data) + 1, np.int8)
    border[starts] += 1
    border[ends] -= 1
    inside = np.cumsum(border[:-1], dtype=np.int8).view(bool)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each ``values[start:start + length]``, one after another."""
    before = np.cumsum(lengths) - lengths
    return values[np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)]


@dataclass
class Block:
    """Some rows of a text column: the bytes, and where each document begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Block:
        """The same block with A-Z in lower case; other letters stay."""
        return Block(self.first_row, _LOWER[self.data], self.offsets)

    def words(self, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and per document the index of its first word.

        ``between`` tells for each byte whether it separates words; by default white space does.
        """
        inside = np.append(~between[self.data], False)
        border = np.zeros(len(self.data) + 1, dtype=bool)
        border[self.offsets] = True
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        starts = np.flatnonzero(inside & (~before | border))
        ends = np.flatnonzero(before & (~inside | border))
        return starts, ends, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all lines, and per document the index of its first line.

        A document has one line more than line feeds, so an empty one has one empty line.
        """
        feeds = np.flatnonzero(self.data == 10)
        docs = np.searchsorted(self.offsets, feeds, side="right") - 1
        first = np.concatenate([[0], np.cumsum(1 + np.bincount(docs, minlength=self.n_docs))])
        starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
        inner = np.ones(first[-1], dtype=bool)
        inner[first[:-1]] = False
        starts[first[:-1]], starts[inner] = self.offsets[:-1], feeds + 1
        inner = np.ones(first[-1], dtype=bool)
        inner[first[1:] - 1] = False
        ends[first[1:] - 1], ends[inner] = self.offsets[1:], feeds
        return starts, ends, first

    def solid(self) -> np.ndarray:
        """Positions of all bytes that are not white space."""
        return np.flatnonzero(~_SPACE[self.data])

    def counts(self, table: np.ndarray) -> np.ndarray:
        """Per document, the sum over its bytes of ``table[byte]``."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(table[self.data], out=sums[1:])
        return np.diff(sums[self.offsets])


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole documents."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end
    pa.default_memory_pool().release_unused()


def shingle_hashes(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and per document the index of its first run.

    A document with fewer words gives its whole word sequence as one run; one
    without words gives none.
    """
    starts, ends, first = block.words()
    words = span_hashes(block.data, starts, ends)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for k in range(size):
        runs += padded[k:k + len(words)] * factors[k]
    counts = np.diff(first)
    keep = np.ones(len(words) + 1, dtype=np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    for doc in short:
        a, n = first[doc], counts[doc]
        runs[a] = (words[a:a + n] * factors[:n]).sum(dtype=np.uint64) + np.uint64(n)
    keep[-1] = 0
    doc_of = np.repeat(np.arange(block.n_docs), counts)
    place = np.arange(len(words)) - first[doc_of]
    keep[:-1] = place < np.maximum(counts[doc_of] - size + 1, 1)
    kept = keep[:-1].astype(bool)
    sums = np.concatenate([[0], np.cumsum(keep[:-1])])
    return mix(runs[kept]), sums[first]
