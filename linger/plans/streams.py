"""Streaming jobs run over the archived log of one folder.

Each function streams the folder's ``probe_log`` table from its first row with
the live job's code, runs until the available data is consumed, and returns
what the job's sink holds. Checkpoints and sinks go to a new folder below the
session's checkpoint dir.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linger.plans import queries
from linger.settings import KEYS, RETENTION_MS, work_dir
from linger.sources.offsets import load_offsets
from linger.sources.store import VersionedStore
from linger.sources.tables import read_log, read_table, table_path
from linger.sources.topic import land_in_order, read_topic_files
from linger.streaming import exactly_once, jobs
from linger.streaming.archive import TopicArchive
from linger.streaming.closing import ClosingSink, Footfall, KeyVisits, Visits, all_results
from linger.streaming.dwell_state import COMPAT_SCHEMA, UPDATE_SCHEMA
from linger.streaming.exactly_once import start_exactly_once
from linger.streaming.kv_sinks import KV_SCHEMA, GainPublisher, PositionCommitter, TotalsPublisher, TotalsTable, seed
from linger.streaming.exactly_once import totals as exactly_once_totals

# Micro-batches in which jobs that are stopped and resumed take the log.
PARTS = 3


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_files(spark, table_path(data_dir, "probe_log"))


def _change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "dwell-feed")
    jobs.run_to_end(
        jobs.start_change_feed(_log_stream(spark, data_dir), f"{root}/feed", f"{root}/checkpoint", trigger=None)
    )
    return spark.read.schema(UPDATE_SCHEMA).parquet(f"{root}/feed")


def stream_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously corrected dwell total per key, as the stream leaves it."""
    return jobs.final_totals(_change_feed(spark, data_dir))


def stream_dwell_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dwell stream's change feed: per batch, the new totals of the keys it touched."""
    return _change_feed(spark, data_dir).select("batch_id", *KEYS, "dwell_ms", "too_late")


def _stopped_and_resumed(spark: SparkSession, data_dir: str, root: str, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Stream the log in several micro-batches; stop with messages left, start again, and run to the end."""
    files = land_in_order(read_log(spark, data_dir), f"{root}/log", PARTS)
    jobs.stop_after(start(read_topic_files(spark, f"{root}/log", max_files_per_trigger=files)), 1)
    jobs.run_to_end(start(read_topic_files(spark, f"{root}/log", max_files_per_trigger=files)))


def start_or_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the dwell stream with a checkpoint, stop it amid the log, and start it again
    from the same checkpoint; returns the totals table after the last run."""
    root = work_dir(spark, "dwell-resume")

    def start(log: DataFrame) -> StreamingQuery:
        return jobs.start_totals_board(log, f"{root}/store", f"{root}/checkpoint", trigger=None)

    _stopped_and_resumed(spark, data_dir, root, start)
    return jobs.current_totals(VersionedStore(spark, f"{root}/store"))


def resume_stream_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the dwell stream started from the stored state instead of from nothing.

    Keys that the log doesn't touch keep their stored total."""
    root = work_dir(spark, "dwell-from-state")
    stored = read_table(spark, data_dir, "dwell_state")
    jobs.run_to_end(
        jobs.start_change_feed(
            _log_stream(spark, data_dir), f"{root}/feed", f"{root}/checkpoint", trigger=None, initial=stored
        )
    )
    feed = spark.read.schema(UPDATE_SCHEMA).parquet(f"{root}/feed").drop("batch_id", "part")
    return jobs.final_totals(feed.unionByName(stored.select(*KEYS, "dwell_ms", "max_ts", F.lit(0).cast("long").alias("too_late"))))


def resume_published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key-value totals after a job that lost its checkpoint went on publishing them.

    Its state is rebuilt from the archive up to the stored positions. What the messages
    from there on add to a key's total is added to its published value."""
    root = work_dir(spark, "published")
    store, kept = (VersionedStore(spark, f"{root}/{name}") for name in ("store", "totals"))
    positions = load_offsets(read_table(spark, data_dir, "probe_offsets"))
    published = read_table(spark, data_dir, "dwell_kv")
    exactly_once.rebuild(store, read_log(spark, data_dir), positions)
    table = TotalsTable(kept)
    seed(kept, "totals", published)
    GainPublisher(store, table).start_from(published)

    def start(log: DataFrame) -> StreamingQuery:
        step = GainPublisher(store, table)
        return log.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()

    _stopped_and_resumed(spark, data_dir, root, start)
    return table.read()


def stream_shop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live per-shop dwell board as the stream leaves it."""
    root = work_dir(spark, "dwell-board")
    jobs.run_to_end(
        jobs.start_totals_board(_log_stream(spark, data_dir), f"{root}/store", f"{root}/checkpoint", trigger=None)
    )
    return VersionedStore(spark, f"{root}/store").read("board", jobs.BOARD_SCHEMA)


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming quarantine of undecodable messages."""
    root = work_dir(spark, "quarantine")
    jobs.run_to_end(
        jobs.start_quarantine(_log_stream(spark, data_dir), f"{root}/rejects", f"{root}/checkpoint", trigger=None)
    )
    return spark.read.schema(
        "partition int, offset bigint, batch_id bigint, value string, reason string"
    ).parquet(f"{root}/rejects")


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream from the earliest offset, every message once per read."""
    root = work_dir(spark, "topic")
    jobs.run_to_end(
        jobs.start_raw_copy(_log_stream(spark, data_dir), f"{root}/messages", f"{root}/checkpoint", trigger=None)
    )
    return spark.read.schema(
        "topic string, partition int, offset bigint, value string, batch_id bigint"
    ).parquet(f"{root}/messages")


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-by-day archive of the topic, landed by a stream that stops amid the log and resumes."""
    root = work_dir(spark, "archive")
    archive = TopicArchive(spark, f"{root}/messages")

    def start(log: DataFrame) -> StreamingQuery:
        return log.writeStream.foreachBatch(archive).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()

    _stopped_and_resumed(spark, data_dir, root, start)
    return archive.read(spark)


def exactly_once_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key dwell totals of the exactly-once job, run twice over the log
    (the second run finds every position consumed and changes nothing)."""
    root = work_dir(spark, "exactly-once")
    store = VersionedStore(spark, f"{root}/store")
    for _ in range(2):
        jobs.run_to_end(
            start_exactly_once(_log_stream(spark, data_dir), f"{root}/store", f"{root}/checkpoint", trigger=None)
        )
    return exactly_once_totals(store)


def live_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key totals of the exactly-once job started from the stored state and positions."""
    root = work_dir(spark, "live-dwell")
    store = VersionedStore(spark, f"{root}/store")
    positions = load_offsets(read_table(spark, data_dir, "probe_offsets"))
    exactly_once.start_from(store, read_table(spark, data_dir, "dwell_state"), positions)
    jobs.run_to_end(start_exactly_once(_log_stream(spark, data_dir), f"{root}/store", f"{root}/checkpoint", trigger=None))
    return exactly_once.state(store).select(*KEYS, "dwell_ms", "max_ts", "too_late")


def rebuild_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key state rebuilt from the archived log up to the stored positions, and
    published so that the exactly-once job can go on from there."""
    store = VersionedStore(spark, f"{work_dir(spark, 'rebuilt')}/store")
    exactly_once.rebuild(store, read_log(spark, data_dir), load_offsets(read_table(spark, data_dir, "probe_offsets")))
    # The job keeps one gap more of history than the retention.
    recent = F.filter("history", lambda t: t >= F.col("max_ts") - RETENTION_MS)
    return exactly_once.state(store).withColumn("history", recent)


def _closing(spark: SparkSession, data_dir: str, rule: Footfall | Visits) -> DataFrame:
    root = work_dir(spark, "closing")
    store = VersionedStore(spark, f"{root}/store")
    query = (
        _log_stream(spark, data_dir)
        .writeStream.foreachBatch(ClosingSink(store, rule))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    jobs.run_to_end(query)
    return all_results(store, rule)


def active_devices_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per shop in five-minute windows under a ten-minute watermark."""
    return _closing(spark, data_dir, Footfall())


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits under a four-hour watermark, those still open at the log's end included."""
    return _closing(spark, data_dir, Visits())


def stream_visits_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits under one watermark per key; ``closed`` tells those it has passed."""
    root = work_dir(spark, "key-visits")
    step = KeyVisits(VersionedStore(spark, f"{root}/store"))
    query = (
        _log_stream(spark, data_dir)
        .writeStream.foreachBatch(step)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    jobs.run_to_end(query)
    return step.results()


def stream_dwell_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key totals under the compatibility semantics, from the compat stream."""
    root = work_dir(spark, "dwell-compat")
    jobs.run_to_end(
        jobs.start_change_feed(
            _log_stream(spark, data_dir), f"{root}/feed", f"{root}/checkpoint", trigger=None, compat=True
        )
    )
    feed = spark.read.schema(COMPAT_SCHEMA).parquet(f"{root}/feed")
    return jobs.latest_per_key(feed, ["dwell_ms", "max_ts", "entries"])


def approx_shop_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices ever seen per shop, kept by a streaming sketch."""
    root = work_dir(spark, "shop-visitors")
    store = VersionedStore(spark, f"{root}/store")
    query = (
        jobs.shop_visitors_stream(_log_stream(spark, data_dir))
        .writeStream.outputMode("complete")
        .foreachBatch(jobs.TableSnapshot(store, "visitors"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    jobs.run_to_end(query)
    return store.read("visitors", "shop_id string, devices bigint")


def commit_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The position store after the plain consumer read the log from the stored
    positions and committed after each micro-batch; a second run over the same
    log changes nothing."""
    root = work_dir(spark, "positions")
    store = VersionedStore(spark, f"{root}/store")
    seed(store, "positions", read_table(spark, data_dir, "probe_offsets"))
    for _ in range(2):
        query = (
            _log_stream(spark, data_dir)
            .writeStream.foreachBatch(PositionCommitter(store))
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        jobs.run_to_end(query)
    return store.read("positions", KV_SCHEMA)


def upsert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key-value totals store after the dwell stream published over it."""
    root = work_dir(spark, "totals-kv")
    store = VersionedStore(spark, f"{root}/store")
    seed(store, "totals", read_table(spark, data_dir, "dwell_kv"))
    jobs.run_to_end(
        jobs.start_dwell(_log_stream(spark, data_dir), TotalsPublisher(store), f"{root}/checkpoint", trigger=None)
    )
    return TotalsTable(store).read()


def compat_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: the exact total (four-hour retention) beside the total under the
    compatibility semantics, and their difference (a side without the key
    counts 0), to size what the compatibility rules moved in published totals."""
    sightings = queries.pinned(spark, queries.distinct_from(spark, data_dir))
    exact = queries.stream_totals(sightings).select(*KEYS, F.col("dwell_ms").alias("exact_ms"))
    compat = stream_dwell_compat(spark, data_dir).select(*KEYS, F.col("dwell_ms").alias("compat_ms"))
    return exact.join(compat, list(KEYS), "full").select(
        *KEYS,
        "exact_ms",
        "compat_ms",
        (F.coalesce("compat_ms", F.lit(0)) - F.coalesce("exact_ms", F.lit(0))).alias("drift_ms"),
    )
