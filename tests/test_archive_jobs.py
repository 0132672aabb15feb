"""The topic's archive, the nightly figures, erasure and the limits report on small made-up logs."""

from __future__ import annotations

import datetime as dt

from linger.operators import erasure, limits, reports
from linger.operators.nightly import NightlyDwell
from tests.cases import BASE

DAY = dt.date(2026, 3, 5)


def at(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(BASE + seconds, dt.timezone.utc)


def message(offset: int, value: str | None, seconds: int = 0, batch: int = 0, partition: int = 0):
    return ("wifi-probe", partition, offset, None, value, at(seconds), batch)


def test_nightly_figures_are_corrected_and_runs_repeatable(spark, tmp_path):
    job = NightlyDwell(spark, str(tmp_path / "job"))
    ms = BASE * 1000

    def sightings(*rows):
        return spark.createDataFrame([(shop, mac, ms + t * 1000) for shop, mac, t in rows], "shop_id string, mac string, ts_ms bigint")

    nights = [
        sightings(("a", "m", 0), ("a", "m", 0), ("a", "m", 400), ("b", "m", 10)),
        # 200 joins the two sightings of the night before; the next day starts anew at midnight.
        sightings(("a", "m", 200), ("a", "m", 0), ("a", "n", 86_390), ("a", "n", 86_410)),
        sightings(),
    ]
    want = {
        (0, "a", 0, 2, 1, 0, None), (0, "b", 0, 1, 1, 0, None),
        (1, "a", 0, 2, 2, 400_000, 0), (1, "a", 1, 1, 1, 0, None),
    }
    for runs in ((0, 1, 2), (1,), (0,)):
        for n in runs:
            job.run(DAY + dt.timedelta(days=n), nights[n])
        got = [
            ((r.run_day - DAY).days, r.shop_id, (r.day - DAY).days, r.new_sightings, r.visitors, r.dwell_ms, r.previous_ms)
            for r in job.results().collect()
        ]
        assert len(got) == len(want) and set(got) == want


def test_limits_of_a_small_log_and_of_none(spark):
    schema = "shop_id string, mac string, ts_ms bigint, mark_ms bigint"
    hour = 3_600_000
    # Behind its mark by two hours, the middle sighting counts only from four hours on.
    rows = [("a", "m", hour - 60_000, 0), ("a", "m", hour, 3 * hour), ("a", "m", hour + 60_000, 0)]
    got = {(r.gap_ms, r.retention_ms): tuple(r)[2:] for r in limits.tune_limits(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 25
    assert got[60_000, hour] == (1, 2, 0) and got[120_000, hour] == (1, 1, 120_000)
    assert got[60_000, 4 * hour] == got[1_800_000, None] == (0, 1, 120_000)
    nothing = limits.tune_limits(spark.createDataFrame([], schema)).collect()
    assert len(nothing) == 25 and all(tuple(r)[2:] == (0, 0, 0) for r in nothing)


def test_time_counted_in_two_shops(spark):
    hour = 3_600_000
    visits = spark.createDataFrame(
        [
            ("b", "m", hour - 500, hour + 500), ("a", "m", hour - 100, hour + 900), ("c", "m", hour + 500, hour + 600),
            ("b", "n", 0, 100), ("a", "n", 100, 200), ("c", "n", 50, 50), ("a", "o", 0, 10), ("b", "o", 5, 10),
        ],
        "shop_id string, mac string, start_ts bigint, end_ts bigint",
    )
    assert {tuple(r) for r in reports.double_counted_dwell(visits).collect()} == {("a", "b", 2, 605), ("a", "c", 1, 100)}


def test_addresses_are_searched_for_once_per_text(spark):
    # Addresses made up for the test.
    table = spark.createDataFrame([("x AA-bb:cc-dd:ee-01 aa:bb:cc:dd:ee:01:02",), ("none",), (None,)], "value string")
    devices = spark.createDataFrame([("bb:cc:dd:ee:01:02",)], "mac string")
    assert table.select(erasure.named_addresses("value")).first()[0] == ["aa:bb:cc:dd:ee:01", "bb:cc:dd:ee:01:02"]
    kept, counts = erasure.erase(table, "value", devices)
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert kept.orderBy("value").collect() == [(None,), ("none",)]
    assert counts.collect() == [("bb:cc:dd:ee:01:02", 1)]
