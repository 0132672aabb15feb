"""Near-duplicate documents by SimHash fingerprints within a few bits.

Two fingerprints at most 2r bits apart have a value between them that is at most
r bits from each. Every distinct fingerprint is therefore listed under all values
within half the radius; fingerprints that meet under a value are linked. Copies
share a fingerprint and take part once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linger.llm.components import connected_components

HASH_SEED = 42
BITS = 64
# Shingle hashes whose bits are counted at once.
VOTE_BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's SimHash as a signed 64-bit number.

    A bit is set if it is set in over half of the hashes of all word shingles,
    repeats included. Fewer words than a shingle are one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams], "<u8")
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), VOTE_BLOCK):
        block = hashes[i : i + VOTE_BLOCK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: doc_id and its fingerprint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def ball(value: Column, radius: int) -> Column:
    """All values within ``radius`` bits of ``value``, as an array."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    return F.transform(F.lit(signed).cast("array<long>"), lambda mask: value.bitwiseXOR(mask))


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart.

    ``max_bits`` is even, so all fingerprints under one value are within reach of
    each other and linking each to the smallest there loses no connection. At most
    65 distinct fingerprints can meet under a value when ``max_bits`` is 2.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even")
    variants = prints.select("fingerprint", F.explode(ball(F.col("fingerprint"), max_bits // 2)).alias("variant"))
    lowest = F.min("fingerprint").over(Window.partitionBy("variant"))
    met = variants.select(F.col("fingerprint").alias("a"), lowest.alias("b")).where("a <> b").distinct()
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(docs: DataFrame, work: str, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id.

    component_id is the smallest doc_id reachable over links between fingerprints.
    A null or empty text has fingerprint 0 and is linked like any other. A null
    doc_id is kept, and is no component's id unless all its members' ids are null.
    """
    spark = docs.sparkSession
    fingerprints(docs, id_column, text_column, shingle_words).write.parquet(f"{work}/prints")
    rows = spark.read.parquet(f"{work}/prints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest_id"))
    roots = connected_components(link_fingerprints(distinct, max_bits), f"{work}/components")
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "lowest_id", F.coalesce("root", "fingerprint").alias("root")
    )
    # Minima are taken before the shuffle, so a large group's rows need not meet in one task.
    lowest = placed.groupBy("root").agg(F.min("lowest_id").alias("component_id"))
    return rows.join(placed.join(lowest, "root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
