"""Vectorised word and shingle hashing over Arrow text columns.

Texts are handled as UTF-8 bytes.  A word is a maximal run of bytes other than
space and U+0009 to U+000D.  Hashes are 64-bit: a polynomial over randomised
byte values, read from one running sum per block, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
IS_MARK = IS_SPACE.copy()
IS_MARK[[b for b in range(128) if not chr(b).isalnum()]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept per worker and grown when a longer text comes."""
    table = _powers.get(str(base))
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[str(base)] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class TextBlock(NamedTuple):
    """Some whole texts of a batch: rows ``first`` on, their bytes end to end, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block in order: their first byte, end, text (counted within the block) and hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string or binary column into runs of whole texts of about ``block_bytes``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` reads the hash of any byte range."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges; equal bytes have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(sums))[start])


def split_words(block: TextBlock, lower: bool = False, breaks: np.ndarray = IS_SPACE) -> Words:
    """Find and hash the words of every text of a block; ``breaks`` says which bytes part words."""
    data = LOWER_ASCII[block.data] if lower else block.data
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(breaks[data], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = block.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    text = np.searchsorted(block.offsets, start, side="right") - 1
    return Words(start, end, text, span_hash(running_hash(data), start, end))


def shingles(words: Words, size: int, texts: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words and the text of each.

    With ``short``, a text with fewer words gives its whole sequence as one shingle.
    """
    n = len(words.hash)
    count = max(0, n - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = (total + words.hash[k : k + count]) * _BASE
    whole = words.text[:count] == words.text[size - 1 :] if count else np.zeros(0, bool)
    hashes, owner = mix(total[whole]), words.text[:count][whole]
    if short:
        counts = np.bincount(words.text, minlength=texts)
        first = np.cumsum(counts) - counts
        few = np.flatnonzero((counts > 0) & (counts < size))
        if len(few):
            total = np.zeros(len(few), dtype=np.uint64)
            for k in range(size - 1):
                here = counts[few] > k
                total[here] = (total[here] + words.hash[first[few][here] + k]) * _BASE
            hashes = np.concatenate([hashes, mix(total ^ counts[few].astype(np.uint64))])
            owner = np.concatenate([owner, few])
            order = np.argsort(owner, kind="stable")
            hashes, owner = hashes[order], owner[order]
    return hashes, owner


def distinct_per_text(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of every text, and offsets of each text's part."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[fresh], owner[fresh]
    return hashes, np.searchsorted(owner, np.arange(texts + 1))
