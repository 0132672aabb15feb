"""Physical plans: batch jobs stay in the JVM and scans read only what they use."""

from __future__ import annotations

import inspect

import pytest

from linger.plans import queries
from tests.conftest import data_dir

BATCH_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_jobs(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_flagship_reads_only_the_message(spark):
    plan = _plan(queries.dwell_time(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<value:string>" in line for line in scans)
    # Decoded once: one JSON decode in the whole plan.
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_log_decoded_once(spark, name):
    df = getattr(queries, name)(spark, data_dir("sf0.001"))
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert final.count("from_json(") <= 1
