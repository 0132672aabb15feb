"""The global-watermark streams, fed one arrival batch per micro-batch, give
what the batch derivations compute. The sightings are made up for the test."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linger.operators import ingest, lateness, sessions
from linger.settings import work_dir
from linger.sources.tables import LOG_SCHEMA
from linger.sources.topic import read_topic_files
from linger.streaming import jobs
from tests.cases import BASE, message
from tests.test_cases import ARROW_SCHEMA

import datetime as dt

# (batch, shop, device, seconds after BASE); batch 3 brings rows far behind.
SIGHTINGS = [
    (0, "s1", "aa:00:00:00:00:01", 0),
    (0, "s1", "aa:00:00:00:00:02", 30),
    (0, "s2", "aa:00:00:00:00:01", 400),
    (1, "s1", "aa:00:00:00:00:01", 200),
    (1, "s1", "aa:00:00:00:00:03", 2000),
    (2, "s2", "aa:00:00:00:00:02", 2100),
    (2, "s1", "aa:00:00:00:00:01", 2200),
    (3, "s1", "aa:00:00:00:00:04", 100),
    (3, "s1", "aa:00:00:00:00:05", 1900),
    (3, "s2", "aa:00:00:00:00:05", 2100),
    (4, "s1", "aa:00:00:00:00:01", 20000),
    (5, "s1", "aa:00:00:00:00:02", 2300),
    (5, "s1", "aa:00:00:00:00:02", 5000),
    (5, "s1", "aa:00:00:00:00:01", 20200),
    (6, "s2", "aa:00:00:00:00:03", 40000),
]


def _rows():
    rows = []
    for offset, (b, shop, mac, t) in enumerate(SIGHTINGS):
        log_ts = dt.datetime.fromtimestamp(BASE + 50000 + b * 5, dt.timezone.utc)
        rows.append(("wifi-probe", 0, offset, None, message(shop, mac, BASE + t), log_ts, b))
    return rows


def _files(spark, folder):
    os.makedirs(folder)
    log = spark.createDataFrame(_rows(), LOG_SCHEMA)
    for b in sorted({s[0] for s in SIGHTINGS}):
        path = os.path.join(folder, f"batch-{b:04d}.parquet")
        pq.write_table(log.where(F.col("batch_id") == b).toArrow().cast(ARROW_SCHEMA), path)
        os.utime(path, (1_700_000_000 + b, 1_700_000_000 + b))
    return log


def _run(spark, frame, mode, root):
    query = (
        frame.writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/ck")
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )
    jobs.run_to_end(query)
    return spark.read.parquet(f"{root}/out")


def _rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_one_watermark_per_key(spark, tmp_path):
    log = _files(spark, str(tmp_path / "log"))
    root = work_dir(spark, "key-visits")
    stream = read_topic_files(spark, str(tmp_path / "log"), max_files_per_trigger=1)
    closed = _run(spark, jobs.key_visit_stream(stream), "append", root)
    arrivals = lateness.classify_arrivals(sessions.distinct_sightings(ingest.valid_sightings(ingest.parse_sightings(log))))
    want = sessions.visits(arrivals.where("arrival <> 'too_late'"))
    assert _rows_of(closed.unionByName(jobs.open_visits(spark, f"{root}/ck")), want.columns) == _rows_of(want, want.columns)
    # Only the first device went on for over four hours in the first shop.
    assert {(r["shop_id"], r["mac"]) for r in closed.collect()} == {("s1", "aa:00:00:00:00:01")}
