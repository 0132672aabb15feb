"""Words of many texts at once, as numbers that are equal where the words are."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are handled at once; a longer text is handled alone.
BLOCK_BYTES = 1 << 19
_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_BYTES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SpanHash:
    """64-bit hashes of any spans of a sequence, from running sums of powers."""

    powers = inverse = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(self.powers) <= len(values):
            size = 2 * len(values)
            for name, base in (("powers", _BASE), ("inverse", pow(_BASE, -1, 2**64))):
                setattr(SpanHash, name, np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)]))
        self.sums = np.r_[np.uint64(0), np.cumsum(values * self.powers[: len(values)])]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self.sums[end] - self.sums[start]) * self.inverse[start])


class Words:
    """The words of some texts in a row: their hashes, bounds in ``data`` and text numbers.

    One of the bytes ``marks`` begins another word if it follows an ASCII letter.
    """

    def __init__(self, texts: list[bytes], marks: bytes = b""):
        joined = b"\n".join(texts)
        self.data = joined
        data = np.frombuffer(joined, np.uint8)
        edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[data], True]))
        if marks:
            cuts = np.flatnonzero(_LETTER[data[:-1]] & np.isin(np.arange(256), list(marks))[data[1:]]) + 1
            edges = np.sort(np.r_[edges, cuts, cuts], kind="stable")
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = SpanHash(_BYTES[data]).of(self.starts, self.ends)
        borders = np.cumsum([len(t) + 1 for t in texts])
        # Number of the first word of each text, and the end of the last one.
        self.first = np.r_[0, np.searchsorted(self.starts, borders)]
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def joined(self, text: int, kept: np.ndarray) -> bytes:
        """The words of one text that ``kept``, over all words, marks; one space between them."""
        low, high = self.first[text], self.first[text + 1]
        mask = kept[low:high]
        if mask.all():
            return b" ".join(self.data[self.starts[low] : self.ends[high - 1]].split()) if low < high else b""
        chosen = np.flatnonzero(mask) + low
        return b" ".join(self.data[a:b] for a, b in zip(self.starts[chosen].tolist(), self.ends[chosen].tolist()))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into parts of about ``BLOCK_BYTES``; each with its texts in UTF-8, null as empty."""
    for batch in batches:
        texts, start, size = batch.column(column).cast(pa.binary()), 0, 0
        for row, length in enumerate(pc.binary_length(texts).fill_null(0).to_pylist(), 1):
            size += length
            if size >= BLOCK_BYTES or row == batch.num_rows:
                yield batch.slice(start, row - start), [t or b"" for t in texts.slice(start, row - start).to_pylist()]
                start, size = row, 0
