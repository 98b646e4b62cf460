"""Words and rolling hashes of many texts at once, as numpy arrays.

Tasks receive texts as Arrow batches.  The helpers here look at a batch as one
run of UTF-8 bytes, so splitting and hashing need no Python loop over words.
Everything is a pure function of the text: equal text gives equal hashes in
every task, on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U = np.uint64
#: Bytes of text that are turned into arrays at a time; one longer text is taken alone.
BLOCK_BYTES = 1 << 19
#: Word separators: the space and the control characters tab to carriage return.
SEPARATORS = b" \t\n\v\f\r"

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
#: Low bits in which ``leftmost_least`` keeps a place; the same for all blocks, so that all of them compare alike.
PLACE_BITS = 28
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other one."""
    h = h ^ (h >> U(30))
    h *= U(0xBF58476D1CE4E5B9)
    h ^= h >> U(27)
    h *= U(0x94D049BB133111EB)
    h ^= h >> U(31)
    return h


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class Block:
    """Some texts of a batch as one run of bytes; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a block: where each starts and ends, its text, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string array into blocks of about ``most`` bytes; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, where, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield Block(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def words(block: Block) -> Words:
    """Find the words (runs of bytes other than ``SEPARATORS``) of every text in a block."""
    n = len(block.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = _IS_WORD[block.data]
    turns = inside[1:] != inside[:-1]
    cuts = block.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    both = np.unique(cuts[inside[cuts] & inside[cuts + 1]])  # a word ends and another starts at a text's end
    edges = np.flatnonzero(turns)
    if len(both):
        edges = np.sort(np.concatenate([edges, both, both]))
    start, end = edges[::2], edges[1::2]
    bounds = np.searchsorted(start, block.offsets)
    text = np.repeat(np.arange(len(block)), np.diff(bounds))
    return Words(start, end, text, bounds)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers_of(_BASE, n), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers_of(_BASE_INVERSE, n + 1)[start])


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive items, by doubling the run."""
    out, done, part, size, left = None, 0, items, 1, length
    while True:
        if left & 1:
            if out is None:
                out, done = part, size
            else:
                m = max(0, len(part) - done)
                out, done = _joined(out[:m], part[done : done + m]), done + size
        left >>= 1
        if not left:
            return out[: max(0, len(items) - length + 1)]
        m = max(0, len(part) - size)
        part, size = _joined(part[:m], part[size:]), 2 * size


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * U(0xD6E8FEB86659FD93)
    h ^= h >> U(32)
    h += b
    h *= U(0xFF51AFD7ED558CCD)
    return h


def leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the position of its leftmost least one.

    Compares the values' upper bits only, which is fair for hashes, and the
    same text has its least value at the same place wherever it stands.
    """
    n = len(values)
    if n < width:
        return np.empty(0, np.int64)
    low = U((1 << PLACE_BITS) - 1)
    best, size = (values & ~low) | np.arange(n, dtype=np.uint64), 1
    while 2 * size <= width:
        best, size = np.minimum(best[: len(best) - size], best[size:]), 2 * size
    if size < width:
        best = np.minimum(best[: n - width + 1], best[width - size :])
    return (best & low).astype(np.int64)
