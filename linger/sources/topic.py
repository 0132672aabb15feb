"""The probe topic as a stream.

Live: the Kafka source, subscribed to the topic, from the earliest offset when
no position is known (or from explicit per-partition positions). Replay: a
folder or file of the archived log in parquet, read as a file stream with the
log's declared schema. Both give the same columns; ``batch_id`` is the arrival
batch, which for Kafka is the broker append time in units of the trigger
interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.settings import TOPIC
from linger.sources.tables import LOG_SCHEMA

TRIGGER_MS = 5_000


def read_topic_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = TOPIC,
    starting_offsets: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream ``topic`` from Kafka as text messages with the log's columns.

    ``starting_offsets`` is the text that :func:`linger.sources.offsets.starting_offsets`
    gives; it names every partition of the topic, as the source requires. It
    applies only when the query starts without a checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
    )
    reader = reader.option("startingOffsets", starting_offsets or "earliest")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("log_ts"),
        F.floor(F.unix_millis("timestamp") / F.lit(TRIGGER_MS)).cast("long").alias("batch_id"),
    )


def land_in_order(log: DataFrame, path: str, parts: int, file_rows: int = 500_000) -> int:
    """Write an archived log in so many parts, each with the next arrival batches.

    The file source reads files in order of their age, so the parts are written one after
    the other. Each has the same number of files, which is returned: a stream limited to it
    per trigger takes the log in micro-batches that follow each other like the messages did.
    A file has about ``file_rows`` rows, or more if the parts differ much in size.
    """
    shares = [n / parts for n in range(1, parts)]
    borders = log.agg(F.percentile_approx("batch_id", F.lit(shares), 10_000)).first()[0] or []
    borders = sorted(set(borders))
    ranges = []
    for low, high in zip([None, *borders], [*borders, None]):
        after = F.lit(True) if low is None else F.col("batch_id") > low
        until = F.lit(True) if high is None else F.col("batch_id") <= high
        ranges.append(after & until)
    sizes = log.agg(*(F.count_if(r) for r in ranges)).first()
    files = max(1, min((n for n in sizes if n), default=0) // file_rows)
    for part, size in zip(ranges, sizes):
        if size:
            rows = log.where(part)
            # Dealt in turn, so that no file stays empty.
            (rows.coalesce(1) if files == 1 else rows.repartition(files)).write.mode("append").parquet(path)
    return files


def read_topic_files(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the archived log at ``path``, a parquet file or a folder of them,
    with the declared schema, files in order of arrival.

    A micro-batch takes at most so many files, or so many bytes but at least one file."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The source takes a plain path for a folder; a pattern may also match a file.
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")
