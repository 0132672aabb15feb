"""Streaming dwell jobs over the probe topic.

``start_dwell`` turns a log stream into the dwell change feed: after each
arrival batch, the new totals of the keys that batch brought new sightings.
The rest are sinks and starters around it: a parquet change feed, a keyed
totals table with a per-shop board refreshed after every micro-batch, and the
quarantine of undecodable messages.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linger.operators.ingest import parse_sightings, rejects, valid_sightings
from linger.settings import GAP_MS, KEYS, RETENTION_MS
from linger.sources.store import VersionedStore
from linger.streaming.dwell_state import CompatRule, DwellRule
from linger.streaming.keyed import KeyedStream
from linger.streaming.visit_state import VISIT_SCHEMA, KeyVisitProcessor, VisitProcessor

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
TOTALS_SCHEMA = "shop_id string, mac string, dwell_ms bigint, max_ts bigint, too_late bigint"
BOARD_SCHEMA = "shop_id string, keys bigint, dwell_ms bigint, too_late bigint"


def sighting_stream(log: DataFrame) -> DataFrame:
    """Valid sightings of a log stream: shop, device, event time and arrival batch."""
    return valid_sightings(parse_sightings(log)).select(*KEYS, "ts_ms", "batch_id")


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _state_store(spark: SparkSession, checkpoint: str) -> VersionedStore:
    return VersionedStore(spark, f"{checkpoint}/dwell")


def start_dwell(
    log: DataFrame,
    deliver: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None = "5 seconds",
    gap_ms: int = GAP_MS,
    retention_ms: int | None = RETENTION_MS,
    compat: bool = False,
    initial: DataFrame | None = None,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the dwell stream.

    ``deliver`` gets the change feed of each micro-batch (columns of ``UPDATE_SCHEMA``) and
    the micro-batch's number; after a failure it may get the same one again. A query without
    a checkpoint goes on from ``initial``: stored per-key state with history, dwell_ms and
    max_ts, one row per key. ``trigger=None`` processes what is available and stops.

    ``compat=True`` runs the compatibility semantics instead (columns of ``COMPAT_SCHEMA``);
    every decoded row is fed then, copies and times at or before the epoch included.
    """
    rule = (CompatRule if compat else DwellRule)(gap_ms, retention_ms)
    step = KeyedStream(_state_store(log.sparkSession, checkpoint), rule, deliver)
    if initial is not None:
        step.start_from(initial)
    return _trigger(log.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint), trigger).start()


def latest_per_key(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Each key's row of its latest batch in a change feed."""
    latest = F.max_by(F.struct(*columns), "batch_id")
    return feed.groupBy(*KEYS).agg(latest.alias("_l")).select(*KEYS, *[F.col(f"_l.{c}").alias(c) for c in columns])


def final_totals(updates: DataFrame) -> DataFrame:
    """Each key's current total from a change feed: totals, marks and counts only grow."""
    return updates.groupBy(*KEYS).agg(
        F.max("dwell_ms").alias("dwell_ms"),
        F.max("max_ts").alias("max_ts"),
        F.max("too_late").alias("too_late"),
    )


def shop_board(totals: DataFrame) -> DataFrame:
    """Per shop: keys, summed dwell and summed too-late counts."""
    return totals.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("dwell_ms").alias("dwell_ms"),
        F.sum("too_late").alias("too_late"),
    )


class FeedFiles:
    """Appends a change feed to parquet at ``path``, each micro-batch in a folder of its own,
    which a repeated delivery writes again."""

    def __init__(self, path: str, checkpoint: str) -> None:
        # Feeds of different checkpoints never share a folder.
        self.path = f"{path}/part={zlib.crc32(checkpoint.encode()):08x}"

    def __call__(self, updates: DataFrame, epoch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.path}-{epoch_id}")


def start_change_feed(
    log: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = "5 seconds",
    gap_ms: int = GAP_MS,
    retention_ms: int | None = RETENTION_MS,
    compat: bool = False,
    initial: DataFrame | None = None,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the dwell stream, appending its
    change feed to parquet at ``path``, every batch once. See :func:`start_dwell`."""
    return start_dwell(log, FeedFiles(path, checkpoint), checkpoint, trigger, gap_ms, retention_ms, compat, initial)


class TotalsBoard:
    """``foreachBatch`` sink keeping the keyed totals table and the shop board.

    Each micro-batch writes the store's next version, holding the totals it changed
    and the board. Totals
    are absolute and only grow, so merging a replayed micro-batch changes nothing,
    and a new checkpoint, whose micro-batches count from 0 again, goes on safely.
    """

    def __init__(self, store: VersionedStore) -> None:
        self.store = store

    def __call__(self, updates: DataFrame, epoch_id: int) -> None:
        store, version = self.store, self.store.next_version()
        new = final_totals(updates).persist()
        try:
            known = store.read_keyed("totals", TOTALS_SCHEMA, KEYS)
            changed = final_totals(known.join(new, list(KEYS), "left_semi").unionByName(new))
            totals = final_totals(known.unionByName(new))
            store.commit(version, {**store.changed(version, "totals", TOTALS_SCHEMA, KEYS, changed), "board": shop_board(totals)})
        finally:
            new.unpersist()


def start_totals_board(
    log: DataFrame,
    store_root: str,
    checkpoint: str,
    trigger: str | None = "5 seconds",
    gap_ms: int = GAP_MS,
    retention_ms: int | None = RETENTION_MS,
) -> StreamingQuery:
    """Start (or resume) the dwell stream publishing totals and the shop board
    to a versioned store after every micro-batch."""
    sink = TotalsBoard(VersionedStore(log.sparkSession, store_root))
    return start_dwell(log, sink, checkpoint, trigger, gap_ms, retention_ms)


def current_totals(store: VersionedStore) -> DataFrame:
    """The keyed totals table that ``TotalsBoard`` keeps."""
    return store.read_keyed("totals", TOTALS_SCHEMA, KEYS)


def start_quarantine(log: DataFrame, path: str, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Append every undecodable message with its reason to parquet at ``path``.

    Bad rows never fail a batch.
    """
    bad = rejects(parse_sightings(log)).select(
        "partition", "offset", "batch_id", "value", F.col("reject_reason").alias("reason")
    )
    writer = (
        bad.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def start_raw_copy(log: DataFrame, path: str, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Append the topic's messages unparsed to parquet at ``path``."""
    rows = log.select("topic", "partition", "offset", "value", "batch_id")
    writer = (
        rows.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now run to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stop_after(query: StreamingQuery, batches: int) -> None:
    """Stop a running query once it has finished so many micro-batches of this run.

    The stop may hit the next micro-batch on its way; the checkpoint then repeats it.
    """
    while query.isActive and sum(p["numInputRows"] > 0 for p in query.recentProgress) < batches:
        query.awaitTermination(0.1)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    query.stop()


def _event_time(log: DataFrame) -> DataFrame:
    return sighting_stream(log).withColumn("event_time", F.timestamp_millis("ts_ms"))


def active_devices_stream(log: DataFrame, window: str = "5 minutes", delay: str = "10 minutes") -> DataFrame:
    """Distinct devices per shop in event-time windows under a global watermark.

    One stateful aggregation keeps, per (shop, window), the set of devices seen
    in it: at most the devices inside one shop during one window. A window's
    count is appended and its state dropped at the end of the micro-batch whose
    watermark passes the window's end; rows arriving for it later are dropped.
    """
    return (
        _event_time(log)
        .withWatermark("event_time", delay)
        .groupBy("shop_id", F.window("event_time", window).alias("w"))
        .agg(F.size(F.collect_set("mac")).cast("long").alias("devices"))
        .select("shop_id", F.col("w.start").alias("window_start"), "devices")
    )


def shop_visitors_stream(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices ever seen per shop; a bounded sketch per shop."""
    return sighting_stream(log).groupBy("shop_id").agg(F.approx_count_distinct("mac", rsd).alias("devices"))


class TableSnapshot:
    """``foreachBatch`` sink publishing a complete-mode result as a new version
    of a store after every micro-batch."""

    def __init__(self, store: VersionedStore, name: str) -> None:
        self.store = store
        self.name = name

    def __call__(self, frame: DataFrame, epoch_id: int) -> None:
        self.store.commit(self.store.next_version(), {self.name: frame})


def stream_state(spark, checkpoint: str) -> DataFrame:
    """The dwell stream's per-key state as of its last committed micro-batch: mark, too-late
    count, the closed part of the total, the open visits and the total."""
    schema = f"shop_id string, mac string, {DwellRule.state}"
    open_ms = F.aggregate(
        F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return _state_store(spark, checkpoint).read_keyed("state", schema, KEYS).select(
        *KEYS,
        "max_ts",
        "too_late",
        (F.col("dwell_ms") - open_ms).alias("closed_ms"),
        F.size("starts").alias("open_visits"),
        "dwell_ms",
    )


def visit_stream(log: DataFrame, delay: str = "4 hours", gap_ms: int = GAP_MS) -> DataFrame:
    """Visits under the stream's event-time watermark, each appended once the
    watermark shows it can no longer grow (columns of ``VISIT_SCHEMA``)."""
    log.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return (
        _event_time(log)
        .withWatermark("event_time", delay)
        .groupBy(*KEYS)
        .transformWithStateInPandas(VisitProcessor(gap_ms), VISIT_SCHEMA, "Append", "EventTime")
    )


def key_visit_stream(log: DataFrame, gap_ms: int = GAP_MS, retention_ms: int = RETENTION_MS) -> DataFrame:
    """Visits under one watermark per key, each appended once when its key's own
    newest sighting shows it can no longer grow (columns of ``VISIT_SCHEMA``)."""
    log.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return (
        sighting_stream(log)
        .groupBy(*KEYS)
        .transformWithStateInPandas(KeyVisitProcessor(gap_ms, retention_ms), VISIT_SCHEMA, "Append", "None")
    )


def open_visits(spark, checkpoint: str) -> DataFrame:
    """Visits that a visit stream still keeps open (columns of ``VISIT_SCHEMA``)."""
    state = spark.read.format("statestore").option("stateVarName", "open").load(checkpoint)
    visit = F.arrays_zip("value.starts", "value.ends", "value.counts")
    return state.select("key.shop_id", "key.mac", F.inline(visit).alias("start_ts", "end_ts", "sightings")).select(
        *KEYS, "start_ts", "end_ts", (F.col("end_ts") - F.col("start_ts")).alias("duration_ms"), "sightings"
    )
