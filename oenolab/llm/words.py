"""Words of many texts at once, as 64-bit hashes computed by numpy on the texts' UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes of words that end only at white space, and of words of letters and digits.
INK = np.array([x not in b" \t\n\x0b\x0c\r" for x in range(256)])
ALPHANUMERIC = np.array([x >= 128 or chr(x).isalnum() for x in range(256)])
#: Text bytes that are hashed at once; a longer text is worked on alone.
SLICE_BYTES = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over the whole number, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def byte_values(kept: np.ndarray) -> np.ndarray:
    """A random number for each kept byte, the same for both cases of A to Z, and 0 for all others."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD) | np.uint64(1)
    values[65:91] = values[97:123]
    return np.where(kept, values, np.uint64(0))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text ends. NULL has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0] : ends[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, ends[1:] - ends[0]


def word_hashes(texts: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts in a row, and the number of words up to the end of each text.

    ``values`` comes from ``byte_values``: bytes of value 0 part words, and no word spans two texts.
    """
    data, ends = text_bytes(texts)
    value = values[data]
    inside = value != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < len(data)]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.empty(0, dtype=np.uint64), np.zeros(len(ends), dtype=np.int64)
    length = np.diff(at, append=len(data))
    powers = np.cumprod(np.full(int(length.max()), _ODD, dtype=np.uint64))
    place = np.arange(at[0], len(data)) - np.repeat(at, length)
    return mixed(np.add.reduceat(value[at[0] :] * powers[place], at - at[0])), np.searchsorted(at, ends)
