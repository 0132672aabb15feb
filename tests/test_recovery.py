"""Keyed sinks after a crash: a replayed micro-batch, and a lost checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from linger.plans import queries, streams
from linger.settings import work_dir
from linger.sources.store import VersionedStore
from linger.sources.tables import LOG_SCHEMA, read_table
from linger.sources.topic import land_in_order, read_topic_files
from linger.streaming import exactly_once, jobs
from tests.conftest import data_dir
from tests.test_cases import _by_shop, _expected, _log, _staged


@pytest.mark.parametrize("crash", ["commit lost", "checkpoint lost"])
def test_board_goes_on_after_a_crash(spark, tmp_path, crash):
    root = work_dir(spark, "crash")
    checkpoint = f"{root}/before"
    for number, folder in enumerate(_staged(spark, tmp_path, 3)):
        if number == 2 and crash == "checkpoint lost":
            checkpoint = f"{root}/after"
        elif number == 2:
            # The sink committed its last micro-batch and the checkpoint did not.
            last = max((f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()), key=int)
            shutil.copytree(checkpoint, f"{root}/after", ignore=lambda d, names: [n for n in names if d.endswith("/commits") and last in n])
            checkpoint = f"{root}/after"
        jobs.run_to_end(jobs.start_totals_board(read_topic_files(spark, folder), f"{root}/store", checkpoint, trigger=None))
    totals = jobs.current_totals(VersionedStore(spark, f"{root}/store"))
    assert _by_shop(totals.collect()) == _expected(1)


def test_log_as_a_folder_streams_like_a_file(spark, tmp_path):
    log = read_table(spark, data_dir("sf0.001"), "probe_log")
    log.repartition(3).write.parquet(str(tmp_path / "probe_log.parquet"))
    one, many = (streams.read_topic(spark, d).orderBy("partition", "offset", "batch_id") for d in (data_dir("sf0.001"), str(tmp_path)))
    assert one.collect() == many.collect() and many.count() == log.count()


def test_live_job_resumes_from_its_positions(spark, tmp_path, monkeypatch):
    """Archived messages stand in for the Kafka topic; each run starts without the last one's checkpoint."""
    root, asked = work_dir(spark, "live"), []
    for number, folder in enumerate(_staged(spark, tmp_path, 3)):
        def read(spark, servers, topic, starting_offsets, folder=folder):
            asked.append(json.loads(starting_offsets)[topic])
            return read_topic_files(spark, folder)

        monkeypatch.setattr(exactly_once, "read_topic_kafka", read)
        jobs.run_to_end(exactly_once.start_live_dwell(spark, "broker", 40, f"{root}/store", f"{root}/checkpoint-{number}", trigger=None))
        store = VersionedStore(spark, f"{root}/store")
        ends = {str(r["partition"]): r["next_offset"] for r in exactly_once.positions(store).collect()}
        asked.append({str(p): ends.get(str(p), -2) for p in range(40)})
    assert set(asked[0].values()) == {-2} and asked[2] == asked[1] != asked[0] and asked[4] == asked[3]
    assert _by_shop(exactly_once.totals(store).collect()) == _expected(1)


def test_job_goes_on_from_a_rebuilt_state(spark, tmp_path):
    log, root = _log(spark), work_dir(spark, "rebuilt")
    store = VersionedStore(spark, f"{root}/store")
    ends = log.where("batch_id = 0").groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    exactly_once.rebuild(store, log, ends)
    assert exactly_once.positions(store).orderBy("partition").collect() == ends.orderBy("partition").collect()
    for folder in _staged(spark, tmp_path, 1):
        jobs.run_to_end(exactly_once.start_exactly_once(read_topic_files(spark, folder), f"{root}/store", f"{root}/checkpoint", trigger=None))
    assert _by_shop(exactly_once.totals(store).collect()) == _expected(1)


def test_store_removes_replaced_tables_and_keeps_logs(spark):
    store = VersionedStore(spark, work_dir(spark, "store"), keep=2)
    for n in range(1, 5):
        store.commit(n, {"state": spark.range(n), "log": spark.range(1)}, logs=("log",))
    assert [os.path.exists(store.table_path(n, "state")) for n in range(1, 5)] == [False, False, True, True]
    assert store.read("state", "id long").count() == 4 and store.read_all("log", "id long").count() == 4


def test_commits_hold_only_the_keys_they_touch(spark, tmp_path):
    root = work_dir(spark, "small")
    store = VersionedStore(spark, f"{root}/store", whole_every=4)
    step = exactly_once.ExactlyOnceDwell(store)
    log = _log(spark)
    # A first batch of many keys, then batches of one device each.
    value = F.concat(F.lit('{"id":"x","mac":"m'), F.col("id"), F.lit('","time":"2026/03/05 10:00:07"}'))
    row = [F.lit("wifi-probe").alias("topic"), F.lit(99).alias("partition"), F.col("id").alias("offset"), F.lit(None).cast("string").alias("key"),
           value.alias("value"), F.current_timestamp().alias("log_ts"), F.col("id").alias("batch_id")]
    messages = spark.range(57).select(*row).select(log.columns)
    for low, high in [(0, 50), *((n, n + 1) for n in range(50, 57))]:
        step(messages.where(f"offset >= {low} AND offset < {high}"), low)
    rows = {}
    for v in store.versions():
        for name in ("state", "state-changes"):
            if os.path.exists(store.table_path(v, name)):
                rows[v] = (name, spark.read.parquet(store.table_path(v, name)).count())
    assert rows == {
        1: ("state", 50), 2: ("state-changes", 1), 3: ("state-changes", 1), 4: ("state-changes", 1),
        5: ("state", 54), 6: ("state-changes", 1), 7: ("state-changes", 1), 8: ("state-changes", 1),
    }
    assert exactly_once.totals(store).count() == 57


def test_stop_amid_the_log_and_resume(spark, tmp_path):
    root, folder = work_dir(spark, "stop"), str(tmp_path / "log")
    land_in_order(_log(spark), folder, 3)

    def start():
        log = read_topic_files(spark, folder, max_bytes_per_trigger=1)
        return jobs.start_totals_board(log, f"{root}/store", f"{root}/checkpoint", trigger=None)

    jobs.stop_after(start(), 1)
    done = len([n for n in os.listdir(f"{root}/checkpoint/commits") if n.isdigit()])
    jobs.run_to_end(start())
    batches = len([n for n in os.listdir(f"{root}/checkpoint/commits") if n.isdigit()])
    assert 1 <= done < batches
    assert _by_shop(jobs.current_totals(VersionedStore(spark, f"{root}/store")).collect()) == _expected(1)


def test_log_lands_in_several_files_per_part(spark):
    root = work_dir(spark, "landed")
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{data_dir('sf0.001')}/probe_log.parquet")
    files = land_in_order(log, f"{root}/log", 3, file_rows=200)
    landed = spark.read.parquet(f"{root}/log").groupBy(F.input_file_name()).agg(F.min("batch_id"), F.max("batch_id"), F.count("*"))
    spans = {(r[1], r[2]) for r in landed.collect()}
    assert files > 1 and landed.count() == 3 * files
    assert sum(r[3] for r in landed.collect()) == log.count()
    assert len(spans) >= 3


def test_only_rejected_messages_keep_their_text(spark):
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{data_dir('sf0.001')}/probe_log.parquet").where("value IS NOT NULL")
    rows = exactly_once.decoded(log).groupBy(F.col("reject_reason").isNull().alias("accepted")).agg(F.count("value"), F.count("*"))
    counts = {r["accepted"]: (r[1], r[2]) for r in rows.collect()}
    assert counts[True][0] == 0 and counts[False][0] == counts[False][1] > 0
