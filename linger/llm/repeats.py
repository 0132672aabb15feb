"""Removes passages that occur more than once, found by a distributed suffix sort.

A string of 200 bytes is repeated if it starts at two places. Sorting the suffixes of
all places would show this, but most places can be ruled out first. Each start is
assigned an anchor, the 100-byte piece of its string with the smallest hash, so equal
strings have equal anchors at equal distances. Starts whose anchor occurs once are
unique. Neighbouring starts with one anchor form a unit, and where all units of an
anchor are the same text, all their starts are repeated.

Only where the units of an anchor differ are texts compared: tasks sort the suffixes
that begin at the anchors, and the reversed texts before them, and exchange them as
front-coded runs. Merging the runs gives the shared prefix lengths, and from these
follows exactly which starts have an equal elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linger.llm.decontaminate import union
from linger.llm.merge_sort import front_code, merge_runs

LENGTH = 200
ANCHOR = 100
# Starts of a text that are handled at once; bounds the memory for very long texts.
CHUNK_STARTS = 1 << 19
PLACE_BITS = np.uint64(20)
# Units that a task sorts into one run.
RUN_UNITS = 20_000

UNIT_SCHEMA = "anchor long, content long, doc long, low long, size int, before int"


class RollingHash:
    """Hashes of all substrings of a text, from running sums of powers modulo 2**64."""

    base = 0x9E3779B97F4A7C15
    table = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
    size = CHUNK_STARTS + 2 * LENGTH
    powers = np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(base, -1, 2**64), np.uint64)])

    def __init__(self, data: np.ndarray):
        self.sums = np.r_[np.uint64(0), np.cumsum(self.table[data] * self.powers[: len(data)])]

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.inverse[start]
        for _ in range(2):
            x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def units(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Units of one chunk: anchor hash, content hash, first start, number of starts, bytes before the anchor."""
    starts = len(data) - LENGTH + 1
    hashes = RollingHash(data)
    pieces = hashes.of(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, len(data) + 1))
    places = np.arange(len(pieces), dtype=np.uint64)
    # Least hash in each window of pieces, the leftmost of equals, by doubling.
    least, span, window = (pieces >> PLACE_BITS << PLACE_BITS) | places, 1, LENGTH - ANCHOR + 1
    while span < window:
        step = min(span, window - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    anchors = (least[:starts] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    low = np.r_[0, np.flatnonzero(np.diff(anchors)) + 1]
    high = np.r_[low[1:], starts]
    at = anchors[low]
    content = hashes.of(low, high - 1 + LENGTH) + (at - low).astype(np.uint64)
    return pieces[at].view(np.int64), content.view(np.int64), low, high - low, at - low


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Units of all texts; rows are doc and text."""
    names = [f.split()[0] for f in UNIT_SCHEMA.split(", ")]
    for batch in batches:
        found: list[tuple] = []
        for row, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            for begin in range(0, len(data) - LENGTH + 1, CHUNK_STARTS):
                anchor, content, low, size, before = units(data[begin : begin + CHUNK_STARTS + LENGTH - 1])
                found.append((anchor, content, np.full(len(low), doc), low + begin, size, before))
            if found and (row % 500 == 499 or row == batch.num_rows - 1):
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int32 if i > 3 else np.int64)) for i, c in enumerate(columns)], names)
                found = []


RUN_SCHEMA = (
    "part int, anchor array<long>, content array<long>, size array<int>, before array<int>, "
    "after_shared array<int>, after_rest array<binary>, left_place array<int>, left_shared array<int>, left_rest array<binary>"
)


def _sorted_runs(parts: int):
    """Sort the texts around the anchors; rows are text and an array of its units."""
    schema = to_arrow_schema(StructType.fromDDL(RUN_SCHEMA))

    def runs(rows: list[tuple]) -> Iterator[dict]:
        by_part: dict[int, list[tuple]] = {}
        for row in rows:
            by_part.setdefault(row[0] % parts, []).append(row)
        for part, own in by_part.items():
            own.sort(key=lambda r: r[4])
            lefts = sorted(range(len(own)), key=lambda i: own[i][5])
            after, left = front_code([r[4] for r in own]), front_code([own[i][5] for i in lefts])
            anchor, content, size, before = zip(*(r[:4] for r in own))
            yield dict(zip([f.split()[0] for f in RUN_SCHEMA.split(", ")], (part, anchor, content, size, before, *after, lefts, *left)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for text, own in zip(batch.column(0), batch.column(1)):
                data = text.as_py().encode()
                for u in own.as_py():
                    at = u["low"] + u["before"]
                    rows.append((u["anchor"], u["content"], u["size"], u["before"], data[at : u["low"] + u["size"] - 1 + LENGTH], data[u["low"] : at][::-1]))
                if len(rows) >= RUN_UNITS:
                    yield pa.RecordBatch.from_pylist(list(runs(rows)), schema)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(list(runs(rows)), schema)

    return run


def _classes(runs: list[tuple], offsets: np.ndarray, places: list | None, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of all strings of the runs, and what each shares with the one before."""
    order, shared = np.empty(total, np.int64), np.empty(total, np.int64)
    for n, (run, place, same) in enumerate(merge_runs(runs)):
        order[n], shared[n] = offsets[run] + (place if places is None else places[run][place]), same
    return order, shared


def _repeated_starts(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs of one part; the repeated starts of each unit as ranges (first, last)."""
    sizes = [len(a) for a in runs["anchor"]]
    offsets, total = np.r_[0, np.cumsum(sizes)], sum(sizes)
    after, after_shared = _classes(list(zip(runs["after_shared"], runs["after_rest"])), offsets, None, total)
    left, left_shared = _classes(list(zip(runs["left_shared"], runs["left_rest"])), offsets, list(runs["left_place"]), total)
    size, before = (np.concatenate(runs[c].to_list()).astype(np.int64) for c in ("size", "before"))
    marks: list[np.ndarray] = []
    for distance in range(int(before.max()) + 1):
        # Two starts this far before their anchors are equal if the texts agree as
        # far on the left and for the rest of the length on the right.
        same_after, same_left = np.empty(total, np.int64), np.empty(total, np.int64)
        same_after[after] = np.cumsum(after_shared < LENGTH - distance)
        same_left[left] = np.cumsum(left_shared < distance)
        present = np.flatnonzero((distance <= before) & (distance > before - size))
        _, group, count = np.unique(same_after[present] * (total + 1) + same_left[present], return_inverse=True, return_counts=True)
        found = present[count[group] > 1]
        marks.append(np.stack([found, before[found] - distance]))
    unit, start = np.concatenate(marks, axis=1)
    order = np.lexsort((start, unit))
    unit, start = unit[order], start[order]
    breaks = np.flatnonzero((np.diff(unit) != 0) | (np.diff(start) != 1)) + 1
    first, last = np.r_[0, breaks][: len(unit)], np.r_[breaks, len(unit)][: len(unit)] - 1
    anchor, content = (np.concatenate(runs[c].to_list()) for c in ("anchor", "content"))
    return pd.DataFrame({"anchor": anchor[unit[first]], "content": content[unit[first]], "first": start[first], "last": start[last]})


def repeated_spans(texts: DataFrame, work: str) -> DataFrame:
    """Byte spans of repeated strings: doc and spans, an array of [start, end]."""
    spark = texts.sparkSession
    cut = texts.mapInArrow(_cut, UNIT_SCHEMA)
    # Written first, so that the join deals out both sides anew and Spark can split
    # an anchor that very many texts share.
    cut.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor").write.parquet(f"{work}/anchors")
    cut.join(spark.read.parquet(f"{work}/anchors"), "anchor", "left_semi").write.parquet(f"{work}/units")
    found = spark.read.parquet(f"{work}/units")
    one = F.min(F.struct("doc", "low", "size", "before")).alias("one")
    found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), one).write.parquet(f"{work}/contents")
    contents = spark.read.parquet(f"{work}/contents")
    differing = contents.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    chosen = contents.join(differing, "anchor", "left_semi").select("anchor", "content", "one.*")
    by_doc = chosen.groupBy("doc").agg(F.collect_list(F.struct("anchor", "content", "low", "size", "before")).alias("units"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = texts.join(by_doc, "doc").select("text", "units").mapInArrow(_sorted_runs(parts), RUN_SCHEMA)
    partly = runs.groupBy("part").applyInPandas(_repeated_starts, "anchor long, content long, first long, last long")
    whole = contents.where("copies > 1").select("anchor", "content", F.lit(0).cast("long").alias("first"), (F.col("one.size") - 1).cast("long").alias("last"))
    partly = partly.join(contents.where("copies = 1"), ["anchor", "content"], "left_semi")
    whole.unionByName(partly).write.parquet(f"{work}/starts")
    spans = found.join(spark.read.parquet(f"{work}/starts"), ["anchor", "content"])
    span = F.array(F.col("low") + F.col("first"), F.col("low") + F.col("last") + LENGTH)
    return spans.groupBy("doc").agg(F.collect_list(span).alias("spans"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = (text.as_py() or "").encode()
            gone, kept, end = union([tuple(s) for s in spans.as_py() or []]), [], 0
            for start, stop in gone:
                kept.append(data[end:start])
                end = stop
            kept.append(data[end:])
            rows.append((len(data), sum(b - a for a, b in gone), len(gone), b"".join(kept)))
        columns = list(zip(*rows)) or [()] * 4
        arrays = [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, work: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept, the bytes left.

    Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere in
    the corpus, in the same document or another, is removed. Strings are judged on
    the texts as given. Null texts are empty. An id stands for one text: repeated
    rows are copies of each other; a null id is replaced by the text's hash.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("doc", F.coalesce("doc_id", F.xxhash64("text")))
    spans = repeated_spans(rows.select("doc", "text"), work)
    return rows.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
