"""Topic to per-key dwell totals, with every message counted once across stops,
restarts, replays and a lost checkpoint.

Each micro-batch runs as one ``foreachBatch`` step against a versioned store
holding these tables that are always published together:

* ``offsets``: next offset to read per partition;
* ``state``: per-key history, total, mark and too-late count, kept as changes: a
  version holds only the keys that its sightings touched;
* ``touched``: the keys with a valid sighting in that version's messages;
* ``seen``: the sightings taken in by that version (an append-only log),
  sorted by UTC hour: a repeat has the same time as its original, so a
  micro-batch filters on the hours its own sightings fall in and parquet
  statistics skip the rest;
* ``rejects``: the messages that version quarantined, with their reason.

A step reads the latest committed version, drops rows below the stored
positions (so a replayed micro-batch, or a restart from an older checkpoint or
none at all, reprocesses nothing), decodes and quarantines, reduces the rest
to sightings never seen before with their first arrival batch, folds them into
the state, moves the positions, and commits everything as the next version.
Rejected rows advance positions too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linger.operators.ingest import parse_sightings, rejects, valid_sightings
from linger.operators.sessions import distinct_sightings
from linger.operators.state import ADVANCING_STATE_SCHEMA, advance_state
from linger.settings import GAP_MS, KEYS, RETENTION_MS, TOPIC
from linger.sources import offsets
from linger.sources.store import VersionedStore
from linger.sources.topic import read_topic_kafka

OFFSETS_SCHEMA = "partition int, next_offset bigint"
SEEN_SCHEMA = "shop_id string, mac string, ts_ms bigint, hour bigint"
REJECTS_SCHEMA = "partition int, offset bigint, batch_id bigint, value string, reason string"
_HOUR_MS = 3_600_000


def decoded(log: DataFrame) -> DataFrame:
    """The log's decoded messages, of which only rejected ones keep their text: it is most of a row's size."""
    text = F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")
    return parse_sightings(log).select("partition", "offset", "batch_id", *KEYS, "ts_ms", "reject_reason", text)


def with_hour(sightings: DataFrame) -> DataFrame:
    """Sightings with the UTC hour of their time, by which the ``seen`` log is sorted."""
    return sightings.withColumn("hour", F.floor(F.col("ts_ms") / F.lit(_HOUR_MS)).cast("long"))


def unseen(store: VersionedStore, candidates: DataFrame) -> DataFrame:
    """Those of the distinct sightings (with their hour) that no version of the store has taken in."""
    if not store.paths("seen"):
        return candidates
    # The hours this micro-batch touches: a short list, bounded by the
    # time span of one batch of arrivals.
    hours = [r["hour"] for r in candidates.select("hour").distinct().collect()]
    seen = store.read_all("seen", SEEN_SCHEMA).where(F.col("hour").isin(hours))
    return candidates.join(seen, [*KEYS, "ts_ms", "hour"], "left_anti")


class ExactlyOnceDwell:
    """The ``foreachBatch`` step of the exactly-once dwell job."""

    def __init__(self, store: VersionedStore, gap_ms: int = GAP_MS, retention_ms: int = RETENTION_MS) -> None:
        self.store = store
        self.gap_ms = gap_ms
        self.retention_ms = retention_ms

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        store = self.store
        version = (store.latest() or 0) + 1
        positions = store.read("offsets", OFFSETS_SCHEMA)
        # One row per topic partition: bounded by the topic's configuration.
        fresh = (
            batch.join(F.broadcast(positions), "partition", "left")
            .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
            .drop("next_offset")
        )
        parsed = decoded(fresh).persist()
        cached = [parsed]
        try:
            new_rejects = rejects(parsed).select(
                "partition", "offset", "batch_id", "value", F.col("reject_reason").alias("reason")
            )
            candidates = with_hour(distinct_sightings(valid_sightings(parsed)))
            # Used by the state fold and written as this version's seen delta.
            new = unseen(store, candidates).persist()
            cached.append(new)

            # All keys heard, also those that brought nothing new.
            touched = candidates.select(*KEYS).distinct().persist()
            cached.append(touched)

            def hold(frame: DataFrame) -> DataFrame:
                cached.append(frame.persist())
                return frame

            known = hold(store.read_keyed("state", ADVANCING_STATE_SCHEMA, KEYS, only=touched))
            state = hold(advance_state(known, new, KEYS, self.gap_ms, self.retention_ms))
            ends = parsed.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
            moved = positions.unionByName(ends).groupBy("partition").agg(
                F.max("next_offset").alias("next_offset")
            )
            store.commit(
                version,
                {
                    **store.changed(version, "state", ADVANCING_STATE_SCHEMA, KEYS, state),
                    "touched": touched,
                    "seen": new.select(*KEYS, "ts_ms", "hour").sortWithinPartitions("hour"),
                    "rejects": new_rejects,
                    "offsets": moved,
                },
                logs=("seen", "rejects"),
            )
        finally:
            for frame in cached:
                frame.unpersist()


def start_exactly_once(
    log: DataFrame,
    store_root: str,
    checkpoint: str,
    trigger: str | None = "5 seconds",
    gap_ms: int = GAP_MS,
    retention_ms: int = RETENTION_MS,
) -> StreamingQuery:
    """Start (or resume) the exactly-once dwell job over a log stream."""
    step = ExactlyOnceDwell(VersionedStore(log.sparkSession, store_root), gap_ms, retention_ms)
    writer = log.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def start_from(store: VersionedStore, state: DataFrame, stored_positions: DataFrame) -> None:
    """Publish stored per-key state and positions as what the job goes on from."""
    store.commit(
        store.next_version(),
        {
            "state": state.select(*KEYS, "history", "dwell_ms", "max_ts", F.lit(0).cast("long").alias("too_late")),
            "offsets": stored_positions.select("partition", "next_offset"),
        },
    )


def rebuild(store: VersionedStore, log: DataFrame, stored_positions: DataFrame) -> None:
    """Publish the state as the archived ``log`` gives it up to the stored positions.

    For a job that lost its store: it then goes on from those positions. A partition
    without a position counts as not read.
    """
    ends = F.broadcast(stored_positions.select("partition", "next_offset"))
    consumed = log.join(ends, "partition").where("offset < next_offset").select(log.columns)
    ExactlyOnceDwell(store)(consumed, 0)


def state(store: VersionedStore) -> DataFrame:
    """The committed per-key state (columns of ``ADVANCING_STATE_SCHEMA``)."""
    return store.read_keyed("state", ADVANCING_STATE_SCHEMA, KEYS)


def totals(store: VersionedStore) -> DataFrame:
    """The committed per-key totals: ``(shop_id, mac, dwell_ms, too_late)``."""
    return state(store).select(*KEYS, "dwell_ms", "too_late")


def quarantine(store: VersionedStore) -> DataFrame:
    """Every message quarantined by a committed version."""
    return store.read_all("rejects", REJECTS_SCHEMA)


def positions(store: VersionedStore) -> DataFrame:
    """The committed next offset per partition."""
    return store.read("offsets", OFFSETS_SCHEMA)


def starting_offsets(store: VersionedStore, partitions: DataFrame, topic: str = TOPIC) -> str:
    """Where a topic reader resumes when the job's checkpoint is lost.

    ``partitions`` lists all partitions of the topic; one short text comes back.
    """
    return offsets.starting_offsets(partitions, positions(store), topic).first()["starting_offsets"]


def start_live_dwell(
    spark: SparkSession,
    bootstrap_servers: str,
    partitions: int,
    store_root: str,
    checkpoint: str,
    topic: str = TOPIC,
    trigger: str | None = "5 seconds",
) -> StreamingQuery:
    """Start (or resume) the exactly-once dwell job on a Kafka topic of so many partitions.

    With its checkpoint the job goes on where it stopped. Without one it reads on
    from the positions committed with the totals, or from the topic's start.
    """
    numbers = spark.range(partitions).select(F.col("id").cast("int").alias("partition"))
    resume_at = starting_offsets(VersionedStore(spark, store_root), numbers, topic)
    log = read_topic_kafka(spark, bootstrap_servers, topic, resume_at)
    return start_exactly_once(log, store_root, checkpoint, trigger)
