"""The dwell streams' pass over sorted rows. The sightings are made up for the test."""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import functions as F

from linger.settings import work_dir
from linger.sources.store import VersionedStore
from linger.streaming import keyed
from linger.streaming.dwell_state import CompatRule, DwellRule, fold_keys
from linger.streaming.keyed import KeyedStream
from tests.test_cases import _log

INT, TIMES = pa.int64(), pa.list_(pa.int64())
COMPAT = pa.schema(
    [("shop_id", pa.string()), ("mac", pa.string()), ("batch_id", INT), ("dwell_ms", INT)]
    + [("max_ts", INT), ("entries", INT), ("inserts", INT), ("history", TIMES)]
)


def test_time_grows_with_rows_not_with_keys_or_batches():
    rows = [("s1", "aa", b, 5000 * b + 1000) for b in range(100_000)] + [("s1", f"k{k:06d}", 0, 1000) for k in range(100_000)]
    columns = [pa.array(c) for c in zip(*rows)] + [pa.nulls(len(rows), f.type) for f in list(COMPAT)[3:]]
    batch = pa.RecordBatch.from_arrays(columns, names=["shop_id", "mac", "batch_id", "ts_ms", *COMPAT.names[3:]])
    begin = time.process_time()
    out = pa.Table.from_batches(fold_keys(CompatRule(), COMPAT)(iter([batch])))
    assert time.process_time() - begin < 20
    assert out.num_rows == len(rows)
    assert out["dwell_ms"][99_999].as_py() == 99_999 * 5000
    assert sum(h is not None for h in out["history"].to_pylist()) == 100_001


def test_repeated_micro_batch_is_only_delivered_again(spark):
    for rule in (DwellRule(), CompatRule()):
        store = VersionedStore(spark, f"{work_dir(spark, 'keyed')}/dwell")
        got = []
        step = KeyedStream(store, rule, lambda updates, epoch: got.append(sorted(updates.collect())))
        for epoch, part in enumerate(("batch_id = 0", "batch_id > 0", "batch_id > 0")):
            step(_log(spark).where(F.expr(part)), min(epoch, 1))
        assert got[1] == got[2] and got[0] != got[1]
        assert store.versions() == [1, 2]


def test_result_does_not_depend_on_where_rows_are_cut():
    rows = [("s1", mac, b, 60_000 * b + 1000 * n) for mac in ("aa", "bb") for b in range(1, 30) for n in range(3)]
    columns = [pa.array(c) for c in zip(*rows)] + [pa.nulls(len(rows), f.type) for f in list(COMPAT)[3:]]
    batch = pa.RecordBatch.from_arrays(columns, names=["shop_id", "mac", "batch_id", "ts_ms", *COMPAT.names[3:]])
    results = []
    for size in (1, 2, 7, len(rows)):
        parts = [batch.slice(at, size) for at in range(0, len(rows), size)]
        results.append([row for done in fold_keys(CompatRule(), COMPAT)(iter(parts)) for row in done.to_pylist()])
    assert len(results[0]) == 58
    assert all(r == results[0] for r in results)


def test_sightings_reach_the_pass_without_null_lists(spark, monkeypatch):
    def strict(rule, schema):
        fold = fold_keys(rule, schema)

        def run(batches):
            for batch in batches:
                nulls = [c.null_count for c in batch.columns if str(c.type).startswith("list")]
                if not nulls or any(nulls):
                    raise ValueError(f"null lists: {nulls}")
                yield from fold(iter([batch]))

        return run

    monkeypatch.setattr(keyed, "fold_keys", strict)
    for rule in (DwellRule(), CompatRule()):
        step = KeyedStream(VersionedStore(spark, f"{work_dir(spark, 'lists')}/dwell"), rule, lambda updates, epoch: None)
        step(_log(spark).where("batch_id = 0"), 0)
        step(_log(spark).where("batch_id > 0"), 1)


def test_an_empty_store_costs_no_join(spark):
    store = VersionedStore(spark, f"{work_dir(spark, 'empty')}/dwell")
    schema = "shop_id string, mac string, ts_ms bigint"
    rows = spark.range(100).selectExpr("'s1' AS shop_id", "string(id) AS mac", "id AS ts_ms")
    keyed_rows = store.read_keyed("state", schema, ["shop_id", "mac"], only=rows.select("shop_id", "mac"))
    for frame in (rows.join(store.read_all("seen", schema), ["shop_id", "mac", "ts_ms"], "left_anti"), rows.unionByName(keyed_rows)):
        assert "Join" not in frame._jdf.queryExecution().optimizedPlan().toString()
        assert frame.count() == 100
