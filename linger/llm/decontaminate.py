"""Finds passages of benchmark items inside documents by multi-pattern search.

Every ten consecutive words of an item are one search string. As the search moves
through a document it looks at the last two words of the current position: a shift
table says how many words can be skipped because no string has this pair nearer to
its end, and where a string may end, its hash selects the bucket that is compared word by
word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# Words of this many bytes of benchmark text are searched for in one pass; a larger
# benchmark takes further passes over the documents.
PASS_BYTES = 8 << 20
# Everything but digits, a-z and non-ASCII bytes parts words.
_BORDERS = bytes(c if c >= 128 or chr(c).isalnum() and not chr(c).isupper() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The text's words: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().lower().translate(_BORDERS).split()


class Windows:
    """Search table for all windows of one length, given as rows of word numbers and their items."""

    def __init__(self, words: np.ndarray, items: np.ndarray):
        self.size = words.shape[1]
        self.block = min(2, self.size)
        # Equal windows of one item are kept once; then all are sorted into buckets by hash.
        unique = np.unique(np.column_stack([words, items]), axis=0)
        hashes = self._hash(unique[:, :-1])
        order = np.argsort(hashes, kind="stable")
        self.buckets, self.words, self.items = hashes[order], unique[order, :-1], unique[order, -1]
        # Several slots for each window, so that few pairs of other words share one of its own.
        slots = 1 << int(4 * len(unique)).bit_length()
        self.shifts = np.full(slots, self.size - self.block + 1, np.uint8)
        for end in range(self.block, self.size + 1):
            # Ends come in ascending order: the smallest shift of a slot is written last.
            self.shifts[self._slot(self.words[:, end - self.block : end], slots)] = self.size - end

    @staticmethod
    def _hash(rows: np.ndarray) -> np.ndarray:
        found = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            found = (found ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            found ^= found >> np.uint64(32)
        return found

    def _slot(self, pairs: np.ndarray, slots: int) -> np.ndarray:
        return (self._hash(pairs) & np.uint64(slots - 1)).astype(np.int64)

    def find(self, text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each place in the text where a window occurs, with the items that have it."""
        if len(text) < self.size:
            return
        every = np.lib.stride_tricks.sliding_window_view
        steps = self.shifts[self._slot(every(text, self.block), len(self.shifts))].tolist()
        ends, end = [], self.size
        while end <= len(text):
            step = steps[end - self.block]
            if not step:
                ends.append(end)
            end += step or 1
        if not ends:
            return
        starts = np.array(ends) - self.size
        found = every(text, self.size)[starts]
        hashes = self._hash(found)
        low, high = (np.searchsorted(self.buckets, hashes, side) for side in ("left", "right"))
        for n in np.flatnonzero(low < high):
            bucket = slice(low[n], high[n])
            same = (self.words[bucket] == found[n]).all(axis=1)
            if same.any():
                yield int(starts[n]), self.items[bucket][same]


class PassageSearch:
    """Search tables for the windows of benchmark items, one per window length.

    Words are numbered, so that a window is a row of small numbers.
    """

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW_WORDS):
        self.items = [item_id for item_id, _ in items]
        # Number 0 is left for words that no item has.
        self.numbers: dict[bytes, int] = {}
        by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        for item, (_, text) in enumerate(items):
            words = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)], np.int32)
            if len(words):
                rows = np.lib.stride_tricks.sliding_window_view(words, min(window, len(words)))
                by_length[rows.shape[1]].append((rows, np.full(len(rows), item, np.int32)))
        self.tables = [Windows(*(np.concatenate(c) for c in zip(*parts))) for parts in by_length.values()]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (start, end) of all occurrences, and the items they come from."""
        text = np.array([self.numbers.get(w, 0) for w in words], np.int32)
        spans, items = [], set()
        for table in self.tables:
            for start, found in table.find(text):
                spans.append((start, start + table.size))
                items.update(self.items[i] for i in found.tolist())
        return spans, items


def union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as ranges that neither overlap nor touch, ascending."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def _passes(benchmark: DataFrame) -> Iterator[PassageSearch]:
    """Search tables for the whole benchmark, each of a bounded part of its items."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PASS_BYTES
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        yield PassageSearch([(r["id"], r["text"]) for r in chosen.collect()])


def find_passages(docs: DataFrame, benchmark: DataFrame, work: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, spans and items.

    spans are the word ranges [start, end] covered by benchmark windows, joined
    where they touch; items are the ids of the items with an occurring window,
    sorted as strings. Items of fewer than ten words are one window. Null texts
    have no words; an item without an id is named by the empty string.
    """
    schema = "doc_id long, text string, n_words long, spans array<array<long>>, items array<string>"
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("array<array<long>>").alias("spans"), F.lit(None).cast("array<string>").alias("items"),
    )
    for number, search in enumerate(_passes(benchmark)):
        if number:
            rows.write.parquet(f"{work}/pass-{number}")
            rows = docs.sparkSession.read.parquet(f"{work}/pass-{number}")
        rows = rows.mapInArrow(_searcher(search), schema)
    return rows.drop("text")


def _searcher(search: PassageSearch):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            for text, old_spans, old_items in zip(batch.column(1), batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                words = words_of(text.as_py())
                found, ids = search.find(words)
                counts.append(len(words))
                spans.append(union(found + [tuple(s) for s in old_spans or []]))
                items.append(sorted(ids.union(old_items or [])))
            columns = [
                batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, in which no benchmark window occurs."""
    at = docs.columns.index(text_column)

    def keeper(search: PassageSearch):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not search.find(words_of(t.as_py()))[0] for t in batch.column(at)], pa.bool_()))

        return run

    for search in _passes(benchmark):
        docs = docs.mapInArrow(keeper(search), docs.schema)
    return docs
