"""Decoding edge cases: reject reasons, field handling and time forms.

The messages are made up for the test; the last ones are deliberately broken.
"""

from __future__ import annotations

import datetime as dt

import pytest

from linger.functions.timeparse import event_time_ms
from linger.operators import ingest
from linger.sources.tables import LOG_SCHEMA

T0 = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)

MESSAGES = [
    ('{"mmac":"ap","id":"s1","time":"2026/03/05 10:00:07","mac":"aa"}', None, "s1", 1772704807000),
    ('{"mmac":"ap","id":1281,"time":"3/5/2026 10:00:07","mac":"aa","rssi":-40}', None, "1281", 1772704807000),
    ('{"mmac" : "ap" , "id" : "s1" , "time" : "Thu Mar 5 10:00:07 2026" , "mac" : "AA-BB"}', None, "s1", 1772704807000),
    ('{"id":"s1","time":"Thu Mar 05 10:00:07 GMT 2026","mac":"aa"}', None, "s1", 1772704807000),
    ('{"id":"s1","time":"Thu, 05 Mar 2026 10:00:07 GMT","mac":"aa"}', None, "s1", 1772704807000),
    ('{"id":"s1","time":"05 Mar 2026 18:00:07 +0800","mac":"aa"}', None, "s1", 1772704807000),
    ('{"id":"s1","time":"1970/01/01 00:00:00","mac":"aa"}', None, "s1", 0),
    ('{"Id":"s1","time":"2026/03/05 10:00:07","mac":"aa"}', "missing_key", None, None),
    ('{"id":"","time":"2026/03/05 10:00:07","mac":"aa"}', "missing_key", "", None),
    ('{"id":"s1","time":"2026/02/30 10:00:00","mac":"aa"}', "bad_time", "s1", None),
    ('{"id":"s1","time":"2026/13/01 09:00:00","mac":"aa"}', "bad_time", "s1", None),
    ('{"id":"s1","time":"N/A","mac":"aa"}', "bad_time", "s1", None),
    ('{"id":"s1","mac":"aa"}', "bad_time", "s1", None),
    ('{"mmac":"ap","id":"s1","ti', "bad_json", None, None),
    ("", "bad_json", None, None),
    (None, "bad_json", None, None),
    ("[1,2]", "bad_json", None, None),
    ('{"id":"s1","time":"2026/03/05 10:00:07","mac":"aa"} junk', "bad_json", None, None),
    ('{"id":"s1","mac":"aa"}{"id":"s2","mac":"bb"}', "bad_json", None, None),
    ('{"id":"s1","mac":"aa"},{"id":"s2","mac":"bb"}', "bad_json", None, None),
    ('{"id":"s1","time":"2026/03/05 10:00:07","mac":"aa"}] junk {}', "bad_json", None, None),
    ('{"id":"s1","mac":"aa"}][{"id":"s2","mac":"bb"}', "bad_json", None, None),
    ('{"id":"s1","mac":"aa"},{"_end":"x"}', "bad_json", None, None),
    ('{"id":"s1","mac":"aa"},null', "bad_json", None, None),
    ("null", "bad_json", None, None),
    ("", "bad_json", None, None),
    ('7', "bad_json", None, None),
    (' {"id":"s1","time":"2026/03/05 10:00:07","mac":"aa","_end":"x"}\n', None, "s1", 1772704807000),
    ("{'id':'s1','time':'2026/03/05 10:00:07','mac':'aa'}", "bad_json", None, None),
    ('{"id":"s1","time":20260305,"mac":"aa"}', "bad_time", "s1", None),
]


@pytest.fixture
def log(spark):
    rows = [("wifi-probe", 0, i, None, m[0], T0, 0) for i, m in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_reasons_and_fields(spark, log):
    got = {r["offset"]: r for r in ingest.parse_sightings(log).collect()}
    for i, (_, reason, shop, ts) in enumerate(MESSAGES):
        assert got[i]["reject_reason"] == reason, MESSAGES[i][0]
        assert got[i]["shop_id"] == shop
        assert got[i]["ts_ms"] == ts
    assert got[2]["mac"] == "AA-BB"


def test_fail_mode_raises(spark, log):
    with pytest.raises(Exception, match="rejected message"):
        ingest.parse_sightings(log, on_error="fail").collect()


def test_time_forms_do_not_depend_on_session_zone(spark):
    texts = spark.createDataFrame([(m[0],) for m in MESSAGES if m[0]], "v string")
    before = texts.select(event_time_ms(ingest.decode_body("v")["time"])).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        after = texts.select(event_time_ms(ingest.decode_body("v")["time"])).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_only_times_sent_as_strings_are_listed(spark, log):
    texts = {r["time_text"] for r in ingest.parse_event_time(log).collect()}
    assert "20260305" not in texts and {"N/A", "2026/02/30 10:00:00"} <= texts
