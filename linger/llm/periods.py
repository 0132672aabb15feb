"""Periodic runs: stretches of words that repeat one phrase four times or more.

Texts are cut into blocks of 2, 4, 8 and more words. A block inside a run of a period no
longer than itself occurs again exactly one period on or back, so its nearest other
occurrences in the neighbouring windows give the period. They are found by pattern
matching inside the text: the suffix array keeps all occurrences of a block next to each
other, and a wavelet tree over it tells which of them comes next in the text. The
occurrences in a window stand in a progression whose step is the candidate period; the
run is then extended both ways as far as the words stay a period apart.

All texts of a part are searched together. Words of different texts count as different.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linger.llm.words import Words, blocks, scramble

# A run repeats its phrase so often, and has at least so many words.
MIN_REPEATS = 4
MIN_WORDS = 6

RUN_SCHEMA = "doc_id long, runs array<struct<start:long, length:long, period:long>>, kept binary"
_FIELDS = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]


class SuffixArray:
    """Suffixes in order, built by doubling.

    ``ranks[k]`` says for each place where the group of suffixes begins that share its
    first 2**k symbols. ``ends`` is where it ends. Doubling stops when all suffixes differ.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        self.ranks, self.ends = [], []
        rank, end = np.empty(size, np.int64), np.empty(size, np.int64)
        open_ = np.arange(size)  # Places in the order whose suffixes are not told apart yet.
        keys = symbols[self.order]
        while len(open_):
            new = np.ones(len(open_), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (open_[1:] != open_[:-1] + 1)
            first = np.flatnonzero(new)
            length = np.diff(np.r_[first, len(open_)])
            at = self.order[open_]
            rank, end = rank.copy(), end.copy()
            rank[at] = np.repeat(open_[first], length)
            end[at] = np.repeat(open_[first] + length, length)
            self.ranks.append(rank)
            self.ends.append(end)
            open_ = open_[np.repeat(length > 1, length)]
            # Within each group, order by what follows.
            at = self.order[open_]
            onward = at + (1 << (len(self.ranks) - 1))
            follows = np.where(onward < size, rank[np.minimum(onward, size - 1)], -1) + 1
            keys = rank[at] * (size + 1) + follows
            moved = np.argsort(keys, kind="stable")
            self.order[open_], keys = at[moved], keys[moved]

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols agree from places a and b on, or right before them."""
        shared = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            rank, step = self.ranks[k], 1 << k
            for _ in range(2 if k == len(self.ranks) - 1 else 1):
                x, y = (a - shared - step, b - shared - step) if back else (a + shared, b + shared)
                inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(rank))
                equal = rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)]
                shared += np.where(inside & equal, step, 0)
        return shared


class WaveletTree:
    """Answers which value of a range of the sequence is the n-th smallest, and how many are below a limit."""

    def __init__(self, values: np.ndarray):
        self.zeros: list[np.ndarray] = []
        for bit in range(max(1, int(len(values)).bit_length()) - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            self.zeros.append(np.r_[0, np.cumsum(~ones)])
            values = np.r_[values[~ones], values[ones]]

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each range are smaller than its limit."""
        count = np.zeros(len(low), np.int64)
        for level, zeros in enumerate(self.zeros):
            one = (limit >> (len(self.zeros) - 1 - level)) & 1 == 1
            a, b = zeros[low], zeros[high]
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The n-th smallest value of each range, counted from 0."""
        value = np.zeros(len(low), np.int64)
        for level, zeros in enumerate(self.zeros):
            a, b = zeros[low], zeros[high]
            one = n >= b - a
            value += np.where(one, 1 << (len(self.zeros) - 1 - level), 0)
            n = np.where(one, n - (b - a), n)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def _candidates(words: Words, suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which a block occurs again within its own length."""
    lengths = np.diff(words.first)
    found, tree = [], None
    for k in range(1, len(suffixes.ranks)):
        size = 1 << k
        # Blocks at multiples of their size in each text.
        count = lengths // size
        block = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(words.first[:-1], count) + block * size
        low, high = suffixes.ranks[k][at], suffixes.ends[k][at]
        again = high - low > 1
        at, low, high = at[again], low[again], high[again]
        if not len(at):
            continue
        tree = tree or WaveletTree(suffixes.order)
        earlier = tree.below(low, high, at)
        for n in (earlier - 1, earlier + 1):
            there = (n >= 0) & (n < high - low)
            place = at[there]
            step = np.abs(tree.nth(low[there], high[there], n[there]) - place)
            # A shorter period is found by smaller blocks, a longer one by larger blocks.
            near = (step <= size) & ((step > size // 2) | (size == 2))
            found.append((place[near], step[near]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(c) for c in zip(*found))


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs in order: first word, number of words and smallest period."""
    none = np.empty(0, np.int64)
    if not len(words.text):
        return none, none, none
    symbols = scramble(words.hashes + scramble(words.text.astype(np.uint64)))
    suffixes = SuffixArray(symbols)
    at, period = _candidates(words, suffixes)
    # The block stands at ``at``; its period holds from there on to the right, or from one period back.
    right = suffixes.common(at, at + period)
    left = suffixes.common(at, at + period, back=True)
    start, length = at - left, left + right + period
    long = (length >= MIN_WORDS) & (length >= MIN_REPEATS * period)
    runs = np.unique(np.stack([start, period, length])[:, long], axis=1)
    return runs[0], runs[2], runs[1]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in blocks(batches):
        words = Words(texts)
        start, length, period = find_runs(words)
        change = np.zeros(len(words.text) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.cumsum(change[:-1]) == 0
        text = words.text[start]
        runs = pa.StructArray.from_arrays([pa.array(c) for c in (start - words.first[text], length, period)], fields=_FIELDS)
        borders = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        runs = pa.ListArray.from_arrays(borders, runs)
        left = pa.array([words.joined(i, kept) for i in range(len(texts))], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, left], ["doc_id", "runs", "kept"])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, runs and kept, the text with each run cut to its phrase.

    A run is a longest stretch of words in which every word equals the one a period
    before it, of at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words. ``runs`` are
    in order of start, then period. A word goes if any run holds it behind the run's
    first period; the words left are joined by one space. A null text has no words.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_collapse, RUN_SCHEMA)
