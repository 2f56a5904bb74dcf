"""Texts of Arrow batches as flat byte arrays, and hashes of their words.

The functions run inside Spark tasks. A batch is cut into slices of about a megabyte, so the
working arrays stay small whatever the number of rows in a batch; a single text larger than
a slice is still handled whole. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20
BATCH_ROWS = 2_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

_RNG = np.random.default_rng(20240229)
# One odd 64-bit value per byte; upper-case ASCII letters share the value of the lower case.
_BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES_FOLDED = _BYTE_VALUES.copy()
_BYTE_VALUES_FOLDED[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
# Words are separated by the space and the control characters from tab to carriage return.
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``BATCH_ROWS`` rows, unless they are smaller already.

    A batch is held in the JVM and in Python at once, for every running task. With whole texts in
    its rows, Spark's default of 10,000 takes tens of megabytes each time.
    """
    rows = int(spark.conf.get(_BATCH_SETTING))
    if not 0 < rows <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power 0, 1, ..., modulo 2**64; kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        table = np.full(max(size, SLICE_BYTES * 5 // 4), base, dtype=np.uint64)
        table[0] = 1
        known = _powers[base] = np.multiply.accumulate(table)
    return known[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser that spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of consecutive slices of a text or binary column.

    ``offsets`` has one more entry than the slice has rows and starts at 0.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, ASCII letters lower-cased, and the word count of each text.

    ``separator`` tells for each byte value whether it lies between words.
    """
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~separator[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    first[text_starts] = inside[text_starts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    text_ends = text_starts[1:] - 1
    last[text_ends] = inside[text_ends]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    values = _BYTE_VALUES_FOLDED[data]
    values *= powers(_BASE, len(data))
    sums = np.cumsum(values, dtype=np.uint64)
    hashes = sums[ends] - sums[starts] + values[starts]
    hashes *= powers(_BASE_INVERSE, len(data))[starts]
    counts = np.diff(np.searchsorted(starts, offsets))
    return mix(hashes), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int,
                   distinct: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words per text, and their number per text.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words has none. If ``distinct``, the hashes of one text are sorted and none is repeated.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    made = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    text = np.repeat(np.arange(len(counts)), made)
    at = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made) + starts[text]
    hashes = np.zeros(len(at), np.uint64)
    left = ends[text] - at
    padded = np.append(words, np.zeros(width, np.uint64))
    for k in range(width):
        # Words past the end of a shorter text count as 0.
        hashes = hashes * np.uint64(_BASE) + np.where(left > k, padded[at + k], np.uint64(0))
    hashes = mix(hashes)
    if not distinct:
        return hashes, made
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[keep], np.bincount(text[keep], minlength=len(counts))


class UniversalHashes:
    """``count`` hash functions h -> (a*h + b) mod 2**64, of which the upper half is used."""

    def __init__(self, count: int, seed: int):
        rng = np.random.default_rng(seed)
        self.a = rng.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.b = rng.integers(0, 1 << 63, count, dtype=np.uint64)

    def minima(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The least value of each function over each text's hashes: uint32, texts x functions.

        Texts without hashes get the largest value throughout.
        """
        out = np.full((len(counts), len(self.a)), 0xFFFFFFFF, dtype=np.uint32)
        full = np.flatnonzero(counts)
        if len(full):
            starts = (np.cumsum(counts) - counts)[full]
            for k, (a, b) in enumerate(zip(self.a, self.b, strict=True)):
                permuted = ((hashes * a + b) >> np.uint64(32)).astype(np.uint32)
                out[full, k] = np.minimum.reduceat(permuted, starts)
        return out
