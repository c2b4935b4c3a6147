"""Texts as flat NumPy arrays: words, lines and their 64-bit hashes without a Python object per word.

Tasks receive Arrow batches, whose string columns already hold all texts end to end as UTF-8. The
helpers here find words and lines in that buffer with array operations and hash every one of them
at once. A word is a longest run of bytes other than space and U+0009 to U+000D; those delimiters
are ASCII, so the search never has to decode. Memory is linear in the longest text of a block.

Two different words get the same 64-bit hash with a chance of about n²/2^65 for n distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_LENGTH_FACTOR = np.uint64(0xD1342543DE82EF95)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Letters and digits; every character beyond ASCII counts as a letter.
IS_ALPHANUMERIC = np.arange(256) >= 0x80
IS_ALPHANUMERIC[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True

# Bytes that start a UTF-8 character; counting them counts code points.
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on every input bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_BYTE_VALUES = _BYTE_VALUES[LOWER]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of values[start:end] for every span; equal content gives equal hashes anywhere."""
    up, down = _powers(1 << max(20, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    spans = (total[ends] - total[starts]) * down[starts]
    return mix(spans + (ends - starts).astype(np.uint64) * _LENGTH_FACTOR)


def byte_values(data: np.ndarray, lower: bool) -> np.ndarray:
    """One 64-bit value per byte for ``span_hashes``; ``lower`` treats A-Z as a-z."""
    return (_LOWER_BYTE_VALUES if lower else _BYTE_VALUES)[data]


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts take about ``size`` bytes; a longer text is a slice of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(lengths, dtype=np.int64), 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + size, side="right")))
        yield batch.slice(start, end - start)
        start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each text starts, then the end; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True values that lie within one text."""
    opens = np.zeros(len(inside) + 1, bool)
    opens[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | opens[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | opens[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word, then the word count."""
    starts, ends = runs(~IS_SPACE[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``words``, for the longest runs of letters and digits: punctuation separates them too."""
    starts, ends = runs(IS_ALPHANUMERIC[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r"""Starts and ends of the \n-split lines, and the index of each text's first line, then the count.

    A text has one line more than it has \n characters, as with ``str.split``.
    """
    breaks = np.flatnonzero(data == 0x0A)
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    return starts, ends, first


def ranges(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each length, end to end."""
    lengths = np.asarray(lengths, np.int64)
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every span, end to end."""
    return np.repeat(starts, lengths) + ranges(lengths)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive entries of ``first``; an empty span sums to 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
