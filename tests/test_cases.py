"""Hand-traced cases through the batch derivation, the live stream and the
exactly-once job; all three must give the same totals."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from linger.operators import ingest, lateness, sessions
from linger.plans.queries import stream_totals
from linger.settings import RETENTION_MS, work_dir
from linger.sources.store import VersionedStore
from linger.sources.tables import LOG_SCHEMA
from linger.sources.topic import read_topic_files
from linger.streaming import exactly_once, jobs
from linger.streaming.dwell_state import COMPAT_SCHEMA, UPDATE_SCHEMA
from tests.cases import CASES, case_log_rows


ARROW_SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("key", pa.string()),
        ("value", pa.string()),
        ("log_ts", pa.timestamp("us", tz="UTC")),
        ("batch_id", pa.int64()),
    ]
)


def _log(spark):
    return spark.createDataFrame(case_log_rows(), LOG_SCHEMA)


def _expected(column):
    want = {name: (v[column] * 1000) for name, v in CASES.items()}
    want["d6"] = 0
    return want


def _by_shop(rows):
    return {r["shop_id"]: r["dwell_ms"] for r in rows}


def test_batch_totals_with_and_without_retention(spark):
    distinct = sessions.distinct_sightings(ingest.valid_sightings(ingest.parse_sightings(_log(spark))))
    assert _by_shop(stream_totals(distinct, RETENTION_MS).collect()) == _expected(1)
    assert _by_shop(stream_totals(distinct, None).collect()) == _expected(2)


def test_credits_add_up_per_batch(spark):
    distinct = sessions.distinct_sightings(ingest.valid_sightings(ingest.parse_sightings(_log(spark))))
    feed = lateness.running_totals(distinct, retention_ms=None).collect()
    last = {}
    for r in sorted(feed, key=lambda r: r["batch_id"]):
        assert r["dwell_ms"] >= last.get(r["shop_id"], 0)
        last[r["shop_id"]] = r["dwell_ms"]
    assert last == _expected(2)


def _staged(spark, tmp_path, chunks):
    """Write the case log as files that arrive one after another."""
    folder = str(tmp_path / "log")
    os.makedirs(folder)
    log = _log(spark)
    bounds = [(0, 0), (1, 1), (2, 99)][:chunks] if chunks == 3 else [(0, 99)]
    for i, (lo, hi) in enumerate(bounds):
        part = log.where((log.batch_id >= lo) & (log.batch_id <= hi)).toArrow()
        pq.write_table(part.cast(ARROW_SCHEMA), os.path.join(folder, f"part-{i:04d}.parquet"))
        yield folder


def test_live_stream_across_restarts(spark, tmp_path):
    root = work_dir(spark, "case-stream")
    for retention, column in ((RETENTION_MS, 1), (None, 2)):
        out = f"{root}/feed-{column}"
        for folder in _staged(spark, tmp_path / str(column), 3):
            stream = read_topic_files(spark, folder)
            jobs.run_to_end(jobs.start_change_feed(stream, out, f"{out}-ck", trigger=None, retention_ms=retention))
        feed = spark.read.schema(UPDATE_SCHEMA).parquet(out)
        assert _by_shop(jobs.final_totals(feed).collect()) == _expected(column)
        assert _by_shop(jobs.stream_state(spark, f"{out}-ck").collect()) == _expected(column)


def test_exactly_once_survives_lost_checkpoint(spark, tmp_path):
    root = work_dir(spark, "case-exactly-once")
    store = VersionedStore(spark, f"{root}/store")
    for i, folder in enumerate(_staged(spark, tmp_path, 3)):
        stream = read_topic_files(spark, folder)
        # The checkpoint is lost after the second arrival: a new one starts
        # from the first file again, and stored positions skip what was done.
        ck = f"{root}/ck-a" if i < 2 else f"{root}/ck-b"
        jobs.run_to_end(exactly_once.start_exactly_once(stream, f"{root}/store", ck, trigger=None))
    assert _by_shop(exactly_once.totals(store).collect()) == _expected(1)
    pos = {r["partition"]: r["next_offset"] for r in exactly_once.positions(store).collect()}
    assert pos[1] == 2


COMPAT = {"d1": 0, "d2": 600, "d3": 127, "d4": 67, "d5": 60, "d6": 1}


def test_compat_stream_numbers(spark, tmp_path):
    root = work_dir(spark, "case-compat")
    out = f"{root}/feed"
    for folder in _staged(spark, tmp_path, 3):
        jobs.run_to_end(
            jobs.start_change_feed(read_topic_files(spark, folder), out, f"{out}-ck", trigger=None, compat=True)
        )
    feed = spark.read.schema(COMPAT_SCHEMA).parquet(out)
    got = _by_shop(jobs.latest_per_key(feed, ["dwell_ms"]).collect())
    want = {name: v[1] * 1000 for name, v in CASES.items()}
    want.update({k: v * 1000 for k, v in COMPAT.items()})
    assert got == want


def test_compat_late_credit_quirks(spark):
    distinct = sessions.distinct_sightings(ingest.valid_sightings(ingest.parse_sightings(_log(spark))))
    classified = lateness.classify_arrivals(distinct, retention_ms=None)
    credits = {
        r["shop_id"]: r["credit_ms"]
        for r in lateness.late_compensation_compat(classified).collect()
        if r["shop_id"] in ("d1", "d2", "c8", "c11")
    }
    # A late gap of exactly the limit earns nothing; splitting a counted gap of
    # exactly the limit credits both sides again.
    assert credits == {"d1": 0, "d2": 300000, "c8": 60000, "c11": 480000}


def test_compat_drift_is_small_and_keyed(spark):
    from linger.plans import streams
    from tests.conftest import data_dir

    rows = streams.compat_drift(spark, data_dir("sf0.01")).collect()
    keys = [(r["shop_id"], r["mac"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r["drift_ms"] == (r["compat_ms"] or 0) - (r["exact_ms"] or 0) for r in rows)
    total = sum(r["exact_ms"] or 0 for r in rows)
    assert sum(abs(r["drift_ms"]) for r in rows) < 0.05 * total


def test_board_with_processing_time_trigger(spark, tmp_path):
    root = work_dir(spark, "case-board")
    folder = next(_staged(spark, tmp_path, 1))
    query = jobs.start_totals_board(read_topic_files(spark, folder), f"{root}/store", f"{root}/ck", trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    store = VersionedStore(spark, f"{root}/store")
    assert _by_shop(jobs.current_totals(store).collect()) == _expected(1)
    board = {r["shop_id"]: (r["keys"], r["dwell_ms"]) for r in store.read("board", jobs.BOARD_SCHEMA).collect()}
    assert board == {shop: (1, ms) for shop, ms in _expected(1).items()}
