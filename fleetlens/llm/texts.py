"""Vectorised tokenising and hashing of text columns inside Arrow batches.

Functions work on the raw UTF-8 bytes of an Arrow string column, so no Python
string is built per document. `blocks` cuts a batch into runs of whole documents
of about half a megabyte, which bounds the memory of a task whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 512 << 10

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

_bytes = np.arange(256, dtype=np.uint8)
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
#: Bytes of words cut at white space: all but space and the control characters 9 to 13.
NOT_SPACE = ~((_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13)))
#: Bytes of words of letters and digits: ASCII ones and every byte of a longer UTF-8 sequence.
ALPHANUMERIC = (
    ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 65) & (_bytes <= 90))
    | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)
)


_LOWER_CODES = _BYTE_CODES[LOWER]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the hash base and of its inverse."""
    powers, inverse = np.full(n, _BASE), np.full(n, _BASE_INVERSE)
    powers[0] = inverse[0] = 1
    return np.cumprod(powers, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


@dataclass
class Words:
    """Words of a run of documents: 64-bit hashes, byte bounds, for document `i` its
    words `first[i]` to `first[i + 1]`, and the running sums that hashes come from."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the first `size` bytes of each word, or of all of a shorter one."""
        return span_hashes(self.sums, self.starts, np.minimum(self.ends, self.starts + size))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    shift = _powers(1 << max(16, (len(sums) - 1).bit_length()))[1]
    return mix((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole documents as (first row, bytes, byte offsets); null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, n)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Hash the lower-cased words of each document. Words never cross documents."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64), np.zeros(1, np.uint64))
    inside = word_bytes[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | cut[:n]))
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LOWER_CODES[data] * _powers(1 << max(16, n.bit_length()))[0][:n], out=sums[1:])
    return Words(span_hashes(sums, starts, ends), starts, ends, np.searchsorted(starts, offsets), sums)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive values; shorter input gives none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += hashes[k : k + n]
    return mix(out)


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of `size` consecutive values."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        width += step
    return out
