"""Removes passages that an earlier document has, found by recompressing the texts.

The words of all texts are renamed in rounds. The first round gives every run of one
repeated word a name, each later round every pair of neighbours whose left part falls
into one half of the names and whose right part into the other. A name is a hash of
what it stands for, so all tasks agree on it without a shared dictionary, and equal
strings of words get equal names except near their ends, where neighbours outside
may take part. What is sure to be named alike is called the inside of a window.

Each window of ``WINDOW`` words is listed under the longest symbol of its inside, its
anchor. Only anchors found in several documents can belong to repeats. Neighbouring
windows with one anchor form a unit. Units with equal words are decided together; where
an anchor has units with different words, their windows are compared one by one. Words
are compared by a hash of their own beside the anchor's name, 128 bits in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linger.llm.words import SpanHash, Words, blocks, scramble

# Words of a window: the shortest passage that is removed.
WINDOW = 13
# Rounds that name pairs. Each makes symbols longer and the inside of a window shorter.
PAIR_ROUNDS = 3
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

UNIT_SCHEMA = "anchor long, content long, doc long, low int, size int"
WINDOW_SCHEMA = "anchor long, words long, content long, doc long, place int"


class Symbols:
    """The texts as symbols: name, text number and first word of each."""

    def __init__(self, names: np.ndarray, text: np.ndarray, at: np.ndarray):
        self.names, self.text, self.at = names, text, at

    def named_runs(self) -> tuple[Symbols, np.ndarray]:
        """Every run of equal symbols as one; also the new place of each old symbol."""
        new = np.ones(len(self.names), bool)
        new[1:] = (self.names[1:] != self.names[:-1]) | (self.text[1:] != self.text[:-1])
        first = np.flatnonzero(new)
        length = np.diff(np.r_[first, len(new)]).astype(np.uint64)
        names = self.names[first]
        names = np.where(length > 1, scramble(names + length), names)
        return Symbols(names, self.text[first], self.at[first]), np.cumsum(new) - 1

    def right_half(self, round_: int) -> np.ndarray:
        """Which symbols can only be the right part of a pair in this round; others only the left."""
        return (self.names >> np.uint64(round_)) & np.uint64(1) == 1

    def named_pairs(self, round_: int, right: np.ndarray) -> tuple[Symbols, np.ndarray]:
        """Every pair of a left and a right symbol as one; also the new place of each old symbol."""
        second = np.zeros(len(right), bool)
        second[1:] = right[1:] & ~right[:-1] & (self.text[1:] == self.text[:-1])
        first = np.flatnonzero(~second)
        names = self.names[first]
        pairs = np.flatnonzero(second)
        place = np.cumsum(~second) - 1
        names[place[pairs]] = scramble(self.names[pairs - 1] * np.uint64(3) + self.names[pairs] + np.uint64(round_))
        return Symbols(names, self.text[first], self.at[first]), place


def _longest(symbols: Symbols, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The symbol with most words from ``low`` to before ``high``; by name where equal, the leftmost of the same."""
    length = np.minimum(np.diff(np.r_[symbols.at, symbols.at[-1:] + 1]), WINDOW).astype(np.uint64)
    rank = (length << np.uint64(59)) | (symbols.names >> np.uint64(5))
    best = low.copy()
    for step in range(1, int((high - low).max(initial=0))):
        at = np.minimum(low + step, high - 1)
        best = np.where(rank[at] > rank[best], at, best)
    return best


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of one text: its first word, its anchor's name and the word where the anchor starts.

    A window whose inside is used up by a round keeps the anchor from before it. One of
    at most two runs never has an inside; its own words are its anchor.
    """
    text = words.text
    start = np.flatnonzero(text[WINDOW - 1 :] == text[: len(text) - WINDOW + 1]) if len(text) >= WINDOW else np.empty(0, int)
    name, at = SpanHash(words.hashes).of(start, start + WINDOW), start.copy()
    if not len(start):
        return start, name, at
    symbols, place = Symbols(words.hashes, text, np.arange(len(text))).named_runs()
    # The first and last run may go on outside.
    low, high = place[start] + 1, place[start + WINDOW - 1]
    left = np.flatnonzero(low < high)
    low, high = low[left], high[left]
    for round_ in range(PAIR_ROUNDS + 1):
        last = round_ == PAIR_ROUNDS
        if not last:
            # A symbol at the edge is not sure if it could pair with one outside.
            right = symbols.right_half(round_)
            new_low, new_high = low + right[low], high - ~right[high - 1]
            ends = new_low >= new_high
        else:
            ends = np.ones(len(left), bool)
        if ends.any():
            chosen = _longest(symbols, low[ends], high[ends])
            name[left[ends]], at[left[ends]] = symbols.names[chosen], symbols.at[chosen]
        if last or ends.all():
            return start, name, at
        symbols, place = symbols.named_pairs(round_, right)
        left, low, high = left[~ends], place[new_low[~ends]], place[new_high[~ends] - 1] + 1
    return start, name, at


def _units(words: Words) -> tuple[np.ndarray, ...]:
    """Windows with one anchor, next to each other: anchor, first window and number of windows."""
    start, name, at = anchors(words)
    new = np.ones(len(start), bool)
    new[1:] = (at[1:] != at[:-1]) | (name[1:] != name[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    return name[first], start[first], np.diff(np.r_[first, len(start)]), at[first]


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in blocks(batches):
        words = Words(texts)
        name, low, _, _ = _units(words)
        doc = part.column("doc").to_numpy()[words.text[low]]
        yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(doc)], ["anchor", "doc"])


def _list_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in blocks(batches):
        words = Words(texts)
        name, low, size, at = _units(words)
        text = words.text[low]
        content = SpanHash(words.hashes).of(low, low + size + WINDOW - 1) + (at - low).astype(np.uint64)
        columns = (
            name.view(np.int64), content.view(np.int64), part.column("doc").to_numpy()[text],
            (low - words.first[text]).astype(np.int32), size.astype(np.int32),
        )
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "doc", "low", "size"])


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of chosen units; rows are doc, text and an array of units."""
    for part, texts in blocks(batches):
        words, units = Words(texts), part.column("units")
        unit = units.flatten()
        anchor, content, low, size = (unit.field(n).to_numpy() for n in ("anchor", "content", "low", "size"))
        text = np.repeat(np.arange(len(texts)), units.value_lengths().to_numpy())
        each = np.repeat(np.arange(len(low)), size)
        place = np.arange(len(each)) - np.repeat(np.cumsum(size) - size, size)
        start = (words.first[text] + low)[each] + place
        same = SpanHash(words.hashes).of(start, start + WINDOW).view(np.int64)
        columns = anchor[each], same, content[each], part.column("doc").to_numpy()[text[each]], place.astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "words", "content", "doc", "place"])


def repeated_spans(texts: DataFrame, work: str) -> DataFrame:
    """Spans of words that an earlier document has: doc and spans, an array of [start, end].

    ``texts`` has doc, the order of the documents, and text.
    """
    spark = texts.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        # Written before it is joined, so that Spark sees sizes and can split a frequent key.
        # No later step reads the shuffle files of this one, so they need not pile up.
        before = spark.conf.get(CLEAN_UP)
        spark.conf.set(CLEAN_UP, "true")
        try:
            frame.write.parquet(f"{work}/{name}")
        finally:
            spark.conf.set(CLEAN_UP, before)
        return spark.read.parquet(f"{work}/{name}")

    def delete(*names: str) -> None:
        """Free the space of tables that all later steps can do without."""
        context = spark.sparkContext
        for name in names:
            path = context._jvm.org.apache.hadoop.fs.Path(f"{work}/{name}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

    per_anchor = texts.mapInArrow(_list_anchors, "anchor long, doc long").groupBy("anchor")
    shared = stored(per_anchor.agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("anchor"), "anchors")
    units = stored(texts.mapInArrow(_list_units, UNIT_SCHEMA).join(shared, "anchor", "left_semi"), "units")
    delete("anchors")
    # The first document with the same words decides for all others.
    one = F.min(F.struct("doc", "low", "size")).alias("one")
    contents = stored(units.groupBy("anchor", "content").agg(one, F.max("doc").alias("last")), "contents")
    differing = contents.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    chosen = contents.join(differing, "anchor", "left_semi").select("anchor", "content", "one.*")
    by_doc = chosen.groupBy("doc").agg(F.collect_list(F.struct("anchor", "content", "low", "size")).alias("units"))
    windows = stored(texts.join(by_doc, "doc").select("doc", "text", "units").mapInArrow(_list_windows, WINDOW_SCHEMA), "windows")
    first = windows.groupBy("anchor", "words").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    later = windows.join(stored(first.drop("last"), "first"), ["anchor", "words"]).where("doc > first")
    places = later.groupBy("anchor", "content").agg(F.collect_set("place").alias("places"))
    decided = contents.join(places, ["anchor", "content"], "left").where("one.doc < last OR places IS NOT NULL")
    decided = stored(decided.select("anchor", "content", F.col("one.doc").alias("first"), "places"), "decided")
    delete("contents", "windows", "first")
    span = F.array(F.col("low"), F.col("low") + F.col("size") + F.lit(WINDOW - 1))
    single = F.transform("places", lambda p: F.array(F.col("low") + p, F.col("low") + p + WINDOW))
    spans = F.when(F.col("doc") > F.col("first"), F.array(span)).otherwise(single)
    found = units.join(decided, ["anchor", "content"]).select("doc", spans.alias("spans")).where("spans IS NOT NULL")
    return found.groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in blocks(batches):
        words, spans = Words(texts), part.column("spans")
        bounds = spans.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
        base = words.first[np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy())]
        change = np.zeros(len(words.text) + 1, np.int64)
        np.add.at(change, base + bounds[:, 0], 1)
        np.add.at(change, base + bounds[:, 1], -1)
        kept = np.cumsum(change[:-1]) == 0
        removed = np.r_[0, np.cumsum(~kept)][words.first]
        columns = pa.array(np.diff(words.first)), pa.array(np.diff(removed)), pa.array([words.joined(i, kept) for i in range(len(texts))], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept"])


def drop_repeats(docs: DataFrame, work: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept, the words left with one space between them.

    Every word covered by ``WINDOW`` words in a row that also start in a document with a
    smaller id is removed; repeats inside one document stay. Passages are judged on the
    texts as given. A null text has no words. An id stands for one text: rows that share
    it are copies and don't count as earlier than each other. Rows without an id come
    after all others, in an order that follows from their texts.
    """
    number = F.col(id_column).cast("long")
    unnamed = F.lit((1 << 63) - 1) - F.xxhash64(text_column).bitwiseAND(F.lit((1 << 61) - 1))
    rows = docs.select(number.alias("doc_id"), F.coalesce(number, unnamed).alias("doc"), F.col(text_column).alias("text"))
    spans = repeated_spans(rows.select("doc", "text"), work)
    return rows.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept binary"
    )
