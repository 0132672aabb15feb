"""Web pages as WARC archives, read back by verifying the chain of records.

A record's headers say how long it is, so they say where the next one starts.
The start of a record also has a fixed form, but a page may hold that form in
its own text. Reading therefore treats every such place as a candidate only:
each task lists its candidates with the place their headers point to, and only
candidates on the chain that begins at the start of the file are records. The
chain is followed by pointer jumping from split to split, then inside each split.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.llm.framing import scan_records, split_bases, write_records

VERSION = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
# Files are cut here to find record starts. No end of it is also its beginning, so two
# places can't share bytes: a payload that ends in a version line hides no start.
CUT = "\nWARC/1.1\r"
# A payload at least this long is stored once; other pages with it refer to it.
MIN_SHARED_BYTES = 1000
# Byte range used as the equality key when record pieces are put together.
BIN_BYTES = 1 << 20


def write_archive(pages: DataFrame, path: str, work: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page (page_id, url, html), payload the html in UTF-8.

    Of pages with equal payloads of at least ``MIN_SHARED_BYTES`` bytes the one with
    the largest page_id is a response and the others are revisits naming it. A null
    html is an empty payload, a null url leaves out the target header. ``work`` is
    a folder for the table of shared payloads.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size")
    )
    shared = (
        rows.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest", "size")
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    # Written first, so that its size is known when the join is planned.
    shared.write.parquet(f"{work}/shared")
    joined = rows.join(pages.sparkSession.read.parquet(f"{work}/shared"), ["digest", "size"], "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n")
    )
    block_size = F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    head = F.concat(
        F.lit(VERSION),
        F.when(revisit, "WARC-Type: revisit\r\n").otherwise("WARC-Type: response\r\n"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">\r\n")),
        F.lit(f"WARC-Date: {captured_at}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", ""), F.lit("\r\n")), F.lit("")),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_id"), F.lit(">\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), block_size, F.lit(RECORD_END),
    )
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(head.cast("binary"), http.cast("binary"), body)
    write_records(joined.select(record.alias("record")), "record", path, RECORD_END)


FIELDS = (
    "position long, next long, whole boolean, head_bytes long, page_id long, record_type string, "
    "refers_to long, payload_bytes long, stated_digest string, payload_digest string"
)


def _page(value: str | None) -> int | None:
    number = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _candidate(piece: bytes, position: int, first: bool) -> dict | None:
    """A candidate record from the bytes behind a cut; None if they are not a version line's end and a record's headers."""
    opening = VERSION if first else VERSION[len(CUT) - 1:]
    if not piece.startswith(opening.encode()):
        return None
    start = position + len(opening) - len(VERSION)
    # The next cut took a newline, which may be the one that ends the headers.
    head, end, block = (piece[len(opening):] + b"\n").partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
    size = headers.get("Content-Length", "")
    if not end or not (size.isascii() and size.isdigit()) or len(size) > 18:
        return None
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = http.decode("utf-8", "replace").rpartition("Content-Length: ")[2]
    payload_start = len(http) + 4
    revisit = headers.get("WARC-Type") == "revisit"
    whole = len(block) > int(size)
    digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    return {
        "position": start, "next": start + len(VERSION) + len(head) + 4 + int(size) + 4, "whole": whole or revisit,
        "head_bytes": len(VERSION) + len(head) + 4 + payload_start, "page_id": _page(headers.get("WARC-Record-ID")),
        "record_type": headers.get("WARC-Type"), "refers_to": _page(headers.get("WARC-Refers-To")),
        "payload_bytes": int(stated) if stated.isascii() and stated.isdigit() and len(stated) < 19 else None,
        "stated_digest": digest,
        "payload_digest": digest if revisit else hashlib.sha1(payload[: int(size) - payload_start]).hexdigest() if whole else None,
    }


def _exits(candidates: pd.DataFrame) -> pd.DataFrame:
    """For every candidate of a split, where its chain leaves the split."""
    leaves: dict[int, int] = {}
    for start, after in sorted(zip(candidates["start"], candidates["after"]), reverse=True):
        leaves[start] = leaves.get(after, after)
    return pd.DataFrame({"file": candidates["file"].iloc[0], "start": list(leaves), "leaves": list(leaves.values())})


def _on_chain(candidates: pd.DataFrame) -> pd.DataFrame:
    """The candidates of a split that its chain passes, from where it enters the split."""
    after, here, passed = dict(zip(candidates["start"], candidates["after"])), candidates["enter"].iloc[0], []
    while here in after:
        passed.append(here)
        here = after[here]
    return candidates.loc[candidates["start"].isin(passed), ["file", "start"]]


def follow_chains(candidates: DataFrame, work: str) -> DataFrame:
    """Of candidates (file, split, start, after), the records: file and start.

    Only places where a chain can cross into another split take part in the
    pointer jumping; each round doubles the distance, so its rounds grow with the
    logarithm of the splits of the largest file.
    """
    spark = candidates.sparkSession
    exits = candidates.groupBy("file", "split").applyInPandas(_exits, "file string, start long, leaves long")
    exits.write.parquet(f"{work}/exits")
    exits = spark.read.parquet(f"{work}/exits")
    entries = exits.select("file", F.col("leaves").alias("start")).distinct()
    jumps = exits.where("start = 0").unionByName(exits.where("start > 0").join(entries, ["file", "start"], "left_semi"))
    splits = candidates.groupBy("file").agg(F.count_distinct("split").alias("n")).agg(F.max("n")).first()[0] or 0
    reached = exits.where("start = 0").select("file", "start")
    for round_ in range(splits.bit_length()):
        onward = reached.join(jumps, ["file", "start"]).select("file", F.col("leaves").alias("start"))
        reached.unionByName(onward).distinct().write.parquet(f"{work}/reached-{round_}")
        further = jumps.select("file", F.col("start").alias("leaves"), F.col("leaves").alias("further"))
        jumps.join(further, ["file", "leaves"]).select("file", "start", F.col("further").alias("leaves")).write.parquet(f"{work}/jumps-{round_}")
        reached, jumps = (spark.read.parquet(f"{work}/{name}-{round_}") for name in ("reached", "jumps"))
    enters = candidates.join(reached, ["file", "start"], "left_semi").groupBy("file", "split").agg(F.min("start").alias("enter"))
    return candidates.join(enters, ["file", "split"]).groupBy("file", "split").applyInPandas(_on_chain, "file string, start long")


def read_archive(spark: SparkSession, path: str, work: str) -> DataFrame:
    """The verified records of all archives below ``path``, one row each.

    Columns: page_id, payload_bytes and payload_digest (of the full payload, for a
    revisit as its headers state them), record_type, refers_to, file, offset and
    intact (whether the digest is the one the headers state). An archive without
    records gives no rows; bytes behind a break in the chain are not returned.
    """
    scan_records(spark, path, CUT, _candidate, FIELDS).write.parquet(f"{work}/candidates")
    scan = spark.read.parquet(f"{work}/candidates")
    found = scan.where("position IS NOT NULL").join(split_bases(scan), ["file", "split"]).withColumns(
        {"start": F.col("base") + F.col("position"), "after": F.col("base") + F.col("next")}
    )
    chain = follow_chains(found.select("file", "split", "start", "after"), work)
    found.join(chain, ["file", "start"], "left_semi").write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    broken = records.where("NOT whole")
    if not broken.isEmpty():
        digests = _digest_in_pieces(spark, path, broken, f"{work}/pieces")
        records = records.join(digests, ["file", "start"], "left").withColumn(
            "payload_digest", F.coalesce("payload_digest", "joined_digest")
        )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file", F.col("start").alias("offset"),
        (F.col("payload_digest") == F.col("stated_digest")).alias("intact"),
    )


def _digest_in_pieces(spark: SparkSession, path: str, records: DataFrame, pieces_path: str) -> DataFrame:
    """Digests of payloads that hold a record start and were therefore cut into pieces."""
    def keep(piece: bytes, position: int, first: bool) -> dict:
        return {"position": position, "piece": piece}

    def bins(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / BIN_BYTES), F.floor(end / BIN_BYTES)))

    wanted = records.select("file", "start", "after", "head_bytes", bins(F.col("start"), F.col("after")).alias("bin"))
    # Stored, as another read may cut the files into other splits and move all positions.
    files = records.select("file").distinct()
    scan_records(spark, path, CUT, keep, "position long, piece binary").join(files, "file", "left_semi").write.parquet(pieces_path)
    scan = spark.read.parquet(pieces_path)
    placed = scan.where("position IS NOT NULL").join(split_bases(scan), ["file", "split"]).select("file", (F.col("base") + F.col("position")).alias("at"), "piece")
    # A record's first piece begins with its version line's last newline, at the file's start with the whole line.
    inside = (F.col("at") >= F.col("start")) & (F.col("at") < F.col("after"))
    parts = placed.withColumn("bin", F.floor(F.col("at") / BIN_BYTES)).join(wanted, ["file", "bin"]).where(inside)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "piece"))), lambda p: p["piece"].cast("string")), CUT)
    joined = parts.groupBy("file", "start", "after", "head_bytes").agg(text.cast("binary").alias("bytes"))
    skipped = F.when(F.col("start") == 0, F.col("head_bytes")).otherwise(F.col("head_bytes") - len(CUT) + 1)
    size = F.col("after") - F.col("start") - F.col("head_bytes") - len(RECORD_END)
    payload = F.substring("bytes", (skipped + 1).cast("int"), size.cast("int"))
    return joined.select("file", "start", F.sha1(payload).alias("joined_digest"))
