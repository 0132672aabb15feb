"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import os

from linger.plans import queries
from tests.conftest import data_dir, duck

FOLDER = data_dir("sf0.01")
VALID = open(os.path.join(os.path.dirname(queries.__file__), "sql", "parsed_log.sql")).read()


def _exact(sql):
    return duck(FOLDER).execute(VALID + "\n" + sql).fetchall()


def _within_rank(values, v, q, err=0.01):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return lo - err * n <= target <= hi + err * n


def test_visit_length_quantiles(spark):
    got = {r["shop_id"]: r for r in queries.visit_length_quantiles(spark, FOLDER).collect()}
    durations = {}
    for shop, d in _exact("SELECT shop_id, duration_ms FROM visits"):
        durations.setdefault(shop, []).append(d)
    assert set(got) == set(durations)
    for shop, ds in durations.items():
        assert got[shop]["visits"] == len(ds)
        assert _within_rank(ds, got[shop]["p50_ms"], 0.5)
        assert _within_rank(ds, got[shop]["p90_ms"], 0.9)


def test_arrival_delay_profile(spark):
    got = {r["partition"]: r for r in queries.arrival_delay_profile(spark, FOLDER).collect()}
    delays = {}
    for p, d in _exact('SELECT "partition", epoch_us(log_ts) // 1000 - ts_ms FROM valid'):
        delays.setdefault(p, []).append(d)
    assert set(got) == set(delays)
    for p, ds in delays.items():
        assert got[p]["rows"] == len(ds) and got[p]["max_ms"] == max(ds)
        for col, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert _within_rank(ds, got[p][col], q)


def test_approx_daily_visitors(spark):
    got = {(r["shop_id"], r["day"]): r for r in queries.approx_daily_visitors(spark, FOLDER).collect()}
    exact = {
        (s, d): (n, rows)
        for s, d, n, rows in _exact(
            "SELECT shop_id, CAST(make_timestamp((ts_ms // 86400000) * 86400000 * 1000) AS DATE), "
            "count(DISTINCT mac), count(*) FROM valid GROUP BY 1, 2"
        )
    }
    assert set(got) == set(exact)
    close = 0
    for k, (n, rows) in exact.items():
        assert got[k]["sightings"] == rows
        err = abs(got[k]["devices"] - n) / n
        assert err <= 0.10
        close += err <= 0.05
    assert close >= 0.95 * len(exact)


def test_approx_top_devices(spark):
    got = {r["mac"]: r["est_rows"] for r in queries.approx_top_devices(spark, FOLDER).collect()}
    counts = dict(_exact("SELECT mac, count(*) FROM valid GROUP BY mac"))
    n = sum(counts.values())
    for mac, c in counts.items():
        if c >= 0.01 * n:
            assert mac in got
        if c < 0.005 * n:
            assert mac not in got
    for mac, est in got.items():
        assert abs(est - counts[mac]) <= 0.001 * n


def test_shop_visitors_stream(spark):
    from linger.plans import streams

    got = {r["shop_id"]: r["devices"] for r in streams.approx_shop_visitors_stream(spark, FOLDER).collect()}
    exact = dict(_exact("SELECT shop_id, count(DISTINCT mac) FROM valid GROUP BY shop_id"))
    assert set(got) == set(exact)
    errors = [abs(got[s] - n) / n for s, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
