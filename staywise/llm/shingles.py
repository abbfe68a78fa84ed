"""Word and shingle hashes of whole batches of texts, computed with numpy on the raw bytes.

Words are what lies between ASCII blanks, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
WORDS_PER_SHINGLE = 5

_RNG = np.random.default_rng(20)
_BYTES = _RNG.integers(1, 1 << 63, 256, np.uint64)
_PLACES = _RNG.integers(1, 1 << 63, 1 << 12, np.uint64) | np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
for _upper in range(65, 91):
    _BYTES[_upper] = _BYTES[_upper + 32]
_BYTES[_BLANK] = 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E6C63D0876A9A35)
    return x ^ (x >> np.uint64(29))


def small_batches(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches with at most ``most`` bytes of text each, or a single row.

    What is derived from a slice takes many times its size, and a batch of long texts may hold hundreds of megabytes.
    """
    for batch in batches:
        texts = batch.column(text).cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        row = 0
        while row < len(batch):
            upto = max(int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1, row + 1)
            yield batch.slice(row, upto - row)
            row = upto


def word_bounds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last byte of every word; no word crosses the ``ends`` of texts."""
    gap = np.concatenate([[True], _BLANK[data], [True]])
    word = ~gap
    starts, stops = word[1:-1] & gap[:-2], word[1:-1] & gap[2:]
    inner = ends[(ends > 0) & (ends < len(data))]
    starts[inner] |= word[1:-1][inner]
    stops[inner - 1] |= word[1:-1][inner - 1]
    return np.flatnonzero(starts), np.flatnonzero(stops) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    ends = offsets - offsets[0]
    starts, stops = word_bounds(data, ends)
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # blocks of whole words keep memory small for texts of any length
        upto = max(int(np.searchsorted(starts, starts[at] + BLOCK_BYTES)), at + 1)
        first, last = starts[at], stops[upto - 1]
        own = starts[at:upto] - first
        place = np.arange(last - first) - np.repeat(own, np.diff(np.append(own, last - first)))
        out[at:upto] = np.add.reduceat(_BYTES[data[first:last]] * _PLACES[place & 0xFFF] + (place >> 12).astype(np.uint64) * _BYTES[data[first:last]], own)
        at = upto
    return mixed(out), np.searchsorted(starts, ends)


def shingle_hashes(words: np.ndarray, size: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : len(total) + i]
    return mixed(total)


def row_blocks(bounds: np.ndarray, most: int, max_rows: int = 8192) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows that hold at most ``most`` words together, or a single row."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        upto = int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1
        upto = min(max(upto, row + 1), row + max_rows, rows)
        yield row, upto
        row = upto
