"""Whole batches of texts as byte arrays: tokens and substring hashes without a Python loop per word.

Texts arrive in Arrow batches; ``text_blocks`` hands out runs of rows whose
bytes lie in one array, about a megabyte at a time (a longer text makes a
block of its own, whole).  ``PrefixHash`` then gives the hash of any
substring in constant time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with the bytes of their non-null string or binary ``column`` and the row offsets into them."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        rows = len(texts)
        if not rows:
            continue
        wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + rows + 1].astype(np.int64)
        content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        low = 0
        while low < rows:
            high = int(np.searchsorted(ends, ends[low] + block_bytes, "right")) - 1
            high = min(max(high, low + 1), rows)
            yield batch.slice(low, high - low), content[ends[low]:ends[high]], ends[low:high + 1] - ends[low]
            low = high


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit (splitmix64 finaliser)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


class PrefixHash:
    """Polynomial hashes of substrings, modulo 2^64, over randomised symbol values.

    The hash of ``[i, j)`` is ``(sum of value * base^position) / base^i``:
    one running sum serves every substring, and equal substrings hash alike
    wherever they stand.  Different ``seed`` values give independent hashes.
    """

    def __init__(self, seed: int):
        self.values = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed * 1000))
        self.base = int(mix(np.array([seed + 77], np.uint64))[0]) | 5
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, length: int) -> None:
        if len(self.powers) <= length:
            size = max(length + 1, 2 * len(self.powers), 1 << 16)
            for name, factor in (("powers", self.base), ("inverses", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def sums(self, content: np.ndarray, symbols_are_hashes: bool = False) -> np.ndarray:
        """Running sums over bytes, or over symbols that are 64-bit hashes already; one longer than the input."""
        self._grow(len(content))
        out = np.zeros(len(content) + 1, np.uint64)
        symbols = content if symbols_are_hashes else self.values[content]
        np.cumsum(symbols * self.powers[:len(content)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (sums[ends] - sums[starts]) * self.inverses[starts]

    def windows(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hashes of every substring of ``length`` symbols."""
        count = len(sums) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        return (sums[length:] - sums[:count]) * self.inverses[:count]


def words(content: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of non-separator bytes; no run crosses a row boundary.

    ``separators`` is a table of 256 booleans.
    """
    inside = np.zeros(len(content) + 2, bool)
    np.logical_not(separators[content], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(content))]
    crossed = cuts[inside[cuts] & inside[cuts + 1]]
    starts[crossed] = True
    ends[crossed] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def separator_table(keep: bytes = b"", drop: bytes = b"") -> np.ndarray:
    """ASCII letters, digits, ``keep`` and all bytes of non-ASCII characters are word bytes; the rest separate."""
    table = np.ones(256, bool)
    for byte in range(256):
        if byte >= 128 or chr(byte).isalnum() or byte in keep:
            table[byte] = byte in drop
    return table
