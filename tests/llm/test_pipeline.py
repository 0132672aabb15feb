"""Stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import corpus_pipeline
from linger.llm import mixing, simhash
from linger.settings import work_dir
from tests.llm.corpus import prose

SCHEMA = "doc_id long, text string, source string"


def _stored(spark, rows):
    path = f"{work_dir(spark, 't')}/docs"
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(6)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a, "x"), (None, a, "x"), (None, b, "x"), (None, b, "x"), (7, c, "x"), (None, c, "x"), (7, d, "x")]
    kept = corpus_pipeline.drop_near_copies(spark, _stored(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted([(a, 1), (b, None), (c, 7), (d, 7)])


def test_tokens_follow_the_order_of_the_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 50)
    rng = random.Random(8)
    rows = [(i, prose(rng, 10), "abc"[i // 200]) for i in range(600)]
    path = f"{work_dir(spark, 't')}/mix"
    corpus_pipeline.mix_sources(spark, _stored(spark, rows), "").write.parquet(path)
    mix = spark.read.parquet(path)
    order = [r["doc_id"] for r in mix.orderBy("place").collect()]
    assert [r["id"] for r in corpus_pipeline.write_tokens(spark, mix, "").orderBy("start").collect()] == order
    # Every stretch holds the sources in about the shares of the whole, and no copy follows its original.
    sources = ["abc"[i // 200] for i in order]
    for start in range(0, len(order) - 150, 50):
        for source in "abc":
            assert abs(sources[start : start + 150].count(source) / 150 - sources.count(source) / len(order)) < 0.1
    assert all(x != y for x, y in zip(order, order[1:]))


def test_the_mix_takes_documents_whole(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 300 + i), "abc"[i % 3]) for i in range(12)]
    text = {i: t for i, t, _ in rows}
    size, taken = {s: sum(300 + i for i, _, x in rows if x == s) for s in "abc"}, dict.fromkeys("abc", 0)
    for r in corpus_pipeline.mix_sources(spark, _stored(spark, rows), "").collect():
        assert r["text"] == text[r["doc_id"]]
        taken[r["source"]] += 300 + r["doc_id"]
    targets = mixing.source_targets(spark.createDataFrame(list(size.items()), "source string, size long")).collect()
    assert all(abs(taken[t["source"]] - t["target"]) <= 312 / 2 + 1 for t in targets)


def test_near_copies_do_not_depend_on_how_files_are_read(spark, monkeypatch):
    rng = random.Random(7)
    copies = [prose(rng, 60) for _ in range(40)]
    docs = _stored(spark, [(i, copies[i % 40], "x") for i in range(400)])
    group = simhash.near_duplicates

    def group_then_change(*args, **named):
        groups = group(*args, **named)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        return groups

    monkeypatch.setattr(simhash, "near_duplicates", group_then_change)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r["doc_id"] for r in kept) == list(range(40))


def test_stages_keep_no_copy_of_stored_texts(spark, monkeypatch):
    rng = random.Random(9)
    docs = _stored(spark, [(i, prose(rng, 3000), "abc"[i % 3]) for i in range(60)])
    size = sum(f.stat().st_size for f in Path(docs.inputFiles()[0].removeprefix("file:")).parent.glob("*.parquet"))
    folders = []
    monkeypatch.setattr(corpus_pipeline, "work_dir", lambda *args: folders.append(work_dir(*args)) or folders[-1])
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        assert stage(spark, docs, "").count() >= 60
        assert sum(f.stat().st_size for f in Path(folders[-1]).rglob("*.parquet")) < size / 2


def test_every_stage_takes_an_empty_table(spark):
    docs = _stored(spark, [])
    for _, stage in corpus_pipeline.STAGES[:2] + corpus_pipeline.STAGES[3:]:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
