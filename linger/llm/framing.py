"""Binary records written and read through Spark's own file writer and reader.

Spark's text source copies a string column's bytes unchanged and ends each row
with a chosen separator. A format whose records end with a known byte sequence
can therefore be written by it to any file system, with Spark's commit protocol
behind it, and read back in parallel from the middle of a file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def write_records(records: DataFrame, column: str, path: str, separator: str) -> None:
    """Write binary ``column``, one record per row, each followed by ``separator``."""
    records.select(F.col(column).cast("string").alias("value")).write.option("lineSep", separator).text(path)


def scan_records(
    spark: SparkSession, path: str, separator: str, parse: Callable[[bytes, int, bool], dict | None], fields: str
) -> DataFrame:
    """Cut the files below ``path`` at every ``separator`` and parse each piece.

    ``parse(piece, position, first)`` gets the bytes between two separators, their
    position counted from the first piece of the same file split, and whether they
    open the file. It returns the columns named in ``fields``, or None to leave
    the piece out. Each row also has ``file``, ``split`` (where the split begins)
    and ``split_bytes``, set on one row per split: the bytes its pieces cover.
    """
    pieces = spark.read.option("lineSep", separator).text(path).select(
        F.col("value").cast("binary").alias("piece"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
    )
    schema = f"file string, split long, split_bytes long, {fields}"
    names = [f.split()[0] for f in schema.split(", ")]
    gap = len(separator.encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, position, rows = None, 0, []
        for batch in batches:
            for piece, file, split in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, split) != here:
                    if here:
                        rows.append({"file": here[0], "split": here[1], "split_bytes": position})
                    here, position = (file, split), 0
                parsed = parse(piece, position, split == 0 and position == 0)
                if parsed is not None:
                    rows.append({"file": file, "split": split} | parsed)
                position += len(piece) + gap
            yield _batch(rows, names, arrow)
            rows = []
        if here:
            yield _batch([{"file": here[0], "split": here[1], "split_bytes": position}], names, arrow)

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return pieces.mapInArrow(run, schema)


def _batch(rows: list[dict], names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({n: [r.get(n) for r in rows] for n in names}, schema=schema)


def split_bases(scanned: DataFrame) -> DataFrame:
    """Where the pieces of each split start in their file: file, split, base."""
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    totals = scanned.where("split_bytes IS NOT NULL").groupBy("file", "split").agg(F.sum("split_bytes").alias("n"))
    return totals.select("file", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
