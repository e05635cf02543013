"""Words of many texts at once, as positions in their UTF-8 bytes and as hashes.

Texts arrive as Arrow batches.  Splitting, lower-casing and hashing work on the
bytes of a few megabytes of texts together, so no Python code runs per word.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on together; a longer text makes a chunk of its own.
CHUNK_BYTES = 2_000_000

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

_BYTE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORD_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def separator_table(separators: bytes = SPACES) -> np.ndarray:
    """A table over all bytes that is true for the bytes of words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def alphanumeric_table() -> np.ndarray:
    """True for digits, letters and every byte of a character beyond ASCII."""
    table = np.zeros(256, bool)
    table[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
    table[128:] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every bit (splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _powers(factor: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor modulo 2**64, and of its inverse."""
    both = []
    for base in (factor, pow(factor, -1, 2**64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return both[0], both[1]


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, factor: np.uint64) -> np.ndarray:
    """A hash of values[start:end] for each pair, equal for equal runs wherever they stand."""
    size = 1 << max(12, int(len(values)).bit_length())
    up, down = _powers(int(factor), size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a chunk of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text i
    are those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray, lower: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and len(raw) else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        self.data = data
        inside = table[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
        after = np.concatenate([inside[1:], [False]]) if len(data) else inside
        self.starts = np.flatnonzero(inside & ~(before & ~edge[:-1]))
        self.ends = np.flatnonzero(inside & ~(after & ~edge[1:])) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return _run_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, _BYTE_FACTOR)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def place_in_text(self) -> np.ndarray:
        return np.arange(len(self.starts)) - np.repeat(self.first[:-1], self.counts)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``width`` words within one text, and the runs' hashes."""
        room = np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))
        starts = np.flatnonzero(room >= width)
        return starts, _run_hashes(hashes, starts, starts + width, _WORD_FACTOR)

    def whole_text_hashes(self, hashes: np.ndarray) -> np.ndarray:
        """One hash for all words of each text."""
        return _run_hashes(hashes, self.first[:-1], self.first[1:], _WORD_FACTOR)

    def joined(self, kept: np.ndarray) -> pa.Array:
        """The kept words of each text, joined by single spaces."""
        starts, ends, owner = self.starts[kept], self.ends[kept], self.text_of_word()[kept]
        last = np.append(owner[1:] != owner[:-1], True)[: len(owner)]
        data = np.append(self.data, np.uint8(32))
        data[ends[~last]] = 32
        stays = np.zeros(len(data) + 1, np.int8)
        stays[starts] = 1
        stays[ends + ~last] -= 1
        stays = np.cumsum(stays, dtype=np.int8)[: len(data)].astype(bool)
        offsets = np.concatenate([[0], np.cumsum(stays)])[self.offsets].astype(np.int64)
        texts = pa.LargeStringArray.from_buffers(len(self.counts), pa.py_buffer(offsets), pa.py_buffer(data[stays]))
        return texts.cast(pa.string())


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``size`` bytes together."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)
    # The worker waits for its next task now, and needn't keep the memory.
    pa.default_memory_pool().release_unused()


def as_signed(hashes: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed integers that Spark holds."""
    return hashes.view(np.int64)
