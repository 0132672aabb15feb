"""Token sequences as length-delimited binary records with an offset index.

A record is framed as: length of the body (unsigned 64-bit), masked checksum of
the length (unsigned 32-bit), body, masked checksum of the body. The body holds
a flag for a null id, the document id, and the token ids in the narrowest width
that fits the vocabulary. All numbers are little-endian. A fixed marker follows
every frame, so that readers can start anywhere in a file. Where a frame happens to
hold the marker's beginning, a zero byte is put behind it, so the marker itself stands
only between frames. The index has one
row per document with its file, offset and length, for reads in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linger.llm.framing import scan_records, split_bases, write_records
from linger.llm.tokens import word_encoder
from linger.llm.words import blocks

# Follows every frame. No end of it is also its beginning, so a frame's last bytes can't
# be taken for a part of it.
MARKER = "\x1e~token-record-end~\x1f"
_OPENING = MARKER[:-1].encode()


def masked(data: bytes) -> int:
    """CRC-32 rotated and shifted, so that checksums of data holding checksums stay sound."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    length = struct.pack("<Q", len(body))
    whole = length + struct.pack("<I", masked(length)) + body + struct.pack("<I", masked(body))
    return whole.replace(_OPENING, _OPENING + b"\0")


def unframe(data: bytes) -> bytes:
    """The body of one frame; raises ValueError if any byte of it was damaged."""
    data = data.replace(_OPENING + b"\0", _OPENING)
    length = data[:8]
    if len(data) < 16 or struct.unpack("<I", data[8:12])[0] != masked(length):
        raise ValueError("damaged record length")
    body = data[12:-4]
    if len(body) != struct.unpack("<Q", length)[0] or struct.unpack("<I", data[-4:])[0] != masked(body):
        raise ValueError("damaged record body")
    return body


def write_token_records(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text", order_column: str | None = None) -> None:
    """Encode every whole text, append ``end_id`` and write the records in order of id.

    With ``order_column`` they are written in its order, and by id where it is equal.
    A null or empty text becomes a sequence of the end id alone. Rows that share an
    id each get a record, in order of id next to each other; nulls come first.
    """
    order = F.col(order_column) if order_column else F.lit(None)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), order.alias("order"))
    texts = texts.sort(*["order"] * bool(order_column), "id").drop("order")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        wide = max(encoder.tokenizer.get_vocab_size(), end_id + 1) > 65536
        width = 4 if wide else 2
        for part, own in blocks(batches):
            frames = []
            for doc_id, ids in zip(part.column("id").to_pylist(), encoder.encode(own)):
                ids = np.append(ids, end_id).astype(f"<u{width}")
                frames.append(frame(struct.pack("<?qB", doc_id is None, doc_id or 0, width) + ids.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    write_records(texts.mapInArrow(run, "frame binary"), "frame", path, MARKER)


def _read(piece: bytes, position: int, first: bool) -> dict:
    body = unframe(piece)
    is_null, doc_id, width = struct.unpack("<?qB", body[:10])
    ids = np.frombuffer(body, f"<u{width}", offset=10)
    return {
        "id": None if is_null else doc_id, "position": position, "n_bytes": len(piece),
        "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.astype("<u4").tobytes()),
    }


def index_token_records(spark: SparkSession, path: str, index_path: str) -> DataFrame:
    """Read the files back, check every record and write the offset index.

    Returns the index: id, file, offset, n_bytes, start (tokens in all records
    before it), n_tokens and ids_crc32 (of the ids as unsigned 32-bit integers).
    """
    fields = "id long, position long, n_bytes long, n_tokens long, ids_crc32 long"
    scan_records(spark, path, MARKER, _read, fields).write.parquet(f"{index_path}/scan")
    scan = spark.read.parquet(f"{index_path}/scan")
    # Files are in order of the number in their name, which grows beyond its usual width.
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long")
    before = Window.orderBy(number, "file", "split").rowsBetween(Window.unboundedPreceding, -1)
    per_split = scan.groupBy("file", "split").agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n"))
    starts = per_split.select("file", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("tokens_before"))
    inside = Window.partitionBy("file", "split").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    index = (
        scan.where("position IS NOT NULL").join(split_bases(scan), ["file", "split"]).join(starts, ["file", "split"])
        .select(
            "id", "file", (F.col("base") + F.col("position")).alias("offset"), "n_bytes",
            (F.col("tokens_before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"),
            "n_tokens", "ids_crc32",
        )
    )
    index.write.parquet(f"{index_path}/offsets")
    return spark.read.parquet(f"{index_path}/offsets")
