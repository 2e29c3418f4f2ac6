"""Texts of an Arrow column as numpy bytes, and what is computed on them at once.

Jobs over whole texts read each Arrow batch in slices of a few megabytes,
so their memory depends on the slice and the longest text, never on the
partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: first row, bounds (text i lies in ``bounds[i]:bounds[i + 1]``), UTF-8 bytes.

    NULL counts as empty.  A run ends before ``slice_bytes`` are passed,
    unless a single text is longer.
    """
    texts = column.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    buffers = texts.buffers()
    bounds = np.frombuffer(buffers[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + slice_bytes, "right")) - 1)
        yield first, bounds[first : last + 1] - bounds[first], data[bounds[first] : bounds[last]]
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes whose every bit depends on every bit of ``values`` (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    return tuple(
        np.cumprod(np.append(np.uint64(1), np.full(length, b, np.uint64)), dtype=np.uint64)
        for b in (base, pow(base, -1, 1 << 64))
    )


#: A random number for every byte value, so that hashes do not follow the order of letters.
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

_BYTES = np.arange(256)
#: Bytes that end a word: space and 0x09 to 0x0D.
SPACES = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: All ASCII bytes other than letters and digits.
PUNCTUATION_AND_SPACES = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def span_hashes(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """64-bit hashes of the spans ``data[start:end]``, equal for equal bytes; one array for each of ``ends``."""
    powers, inverse = _powers(1 << max(len(data), SLICE_BYTES).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * powers[: len(data)], dtype=np.uint64)])
    return [mixed((sums[end] - sums[starts]) * inverse[starts] + (end - starts).astype(np.uint64)) for end in ends]


def word_spans(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, ...]:
    """The bytes with A-Z in lower case, and the start and end of each word; no word crosses two texts."""
    low = _LOWER[data]
    inside = np.concatenate([[False], ~separators[low], [False]])
    edge = np.zeros(len(low) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return low, starts, ends


def rolling_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length the 64-bit hash of every stretch of that many bytes."""
    powers, inverse = _powers(1 << max(len(data), SLICE_BYTES).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * powers[: len(data)], dtype=np.uint64)])
    return [mixed((sums[n:] - sums[:-n]) * inverse[: len(sums) - n]) for n in lengths]
