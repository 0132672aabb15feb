"""Archives, chat data, source mixes and the pipeline on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from linger.llm import chat, mixing, warc
from linger.llm.shipping import ship_package
from linger.settings import work_dir
from tests.llm.corpus import documents, texts


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def test_archives_keep_pages_that_hold_record_starts(spark):
    mark = "\r\n\r\nWARC/1.1\r\n"
    tricky = f"x{mark}Content-Length: 30\r\n\r\n{'y' * 70000}{mark}WARC-Type: response\r\n"
    pages = [tricky, None, "", mark, f"z{mark}Content-Length: 3\r\n\r\nabc", "p" * 1000, "p" * 1000, "p" * 999, "p" * 999, tricky, *texts()]
    rows = [(i, None if i % 7 == 0 else f"http://a.example/{i}\r\n", t) for i, t in enumerate(pages)]
    for some in (rows, []):
        work = work_dir(spark, "t")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        try:
            warc.write_archive(spark.createDataFrame(some, "page_id long, url string, html string").repartition(2), f"{work}/a", work)
            got = {r["page_id"]: r for r in warc.read_archive(spark, f"{work}/a", work).collect()}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert len(got) == len(some)
        for i, _, html in some:
            data = (html or "").encode()
            first = max(k for k, _, other in some if (other or "") == (html or ""))
            revisit = len(data) >= 1000 and i != first
            r = got[i]
            assert (r["payload_bytes"], r["payload_digest"], r["intact"]) == (len(data), hashlib.sha1(data).hexdigest(), True)
            assert (r["record_type"], r["refers_to"]) == (("revisit", first) if revisit else ("response", None))


def test_archives_keep_records_behind_a_page_that_ends_in_a_version_line(spark):
    # Pages made up to look like the start of the record that follows them.
    pages = ["WARC/1.1", "x\r\n\r\nWARC/1.1", "WARC/1.1\r\n", "WARC/1.1\r\n\r\nWARC/1.1", "\nWARC/1.1\r", "x\r\n", "y" * 3000 + "\r\n\r\nWARC/1.1"] * 3
    rows = [(i, "http://a.example/WARC/1.1", t) for i, t in enumerate(pages)]
    for split in ("3000", "100000"):
        work = work_dir(spark, "t")
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{work}/a", work)
            got = {r["page_id"]: r for r in warc.read_archive(spark, f"{work}/a", work).collect()}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted(got) == list(range(len(pages)))
        for i, page in enumerate(pages):
            assert (got[i]["payload_bytes"], got[i]["payload_digest"], got[i]["intact"]) == (len(page), hashlib.sha1(page.encode()).hexdigest(), True)


def test_digests_do_not_depend_on_how_files_are_read(spark, monkeypatch):
    # Pages made up to hold a record's start, so that they are put together from pieces.
    pages = [f"{i}\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n{'y' * 40 * i}" for i in range(60)]
    work, follow = work_dir(spark, "t"), warc.follow_chains

    def follow_then_change(*args):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        return follow(*args)

    monkeypatch.setattr(warc, "follow_chains", follow_then_change)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        warc.write_archive(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").selectExpr("*", "html AS url").coalesce(1), f"{work}/a", work)
        got = warc.read_archive(spark, f"{work}/a", work).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["page_id"], r["payload_digest"]) for r in got) == [(i, hashlib.sha1(t.encode()).hexdigest()) for i, t in enumerate(pages)]


def test_layouts_become_the_same_turns(spark):
    turns = [("user", "hi"), ("assistant", "yo")]
    tables = [
        ([([("user", "hi"), ("assistant", "yo")], 1)], "messages array<struct<role:string,content:string>>, place int"),
        ([([("human", "hi"), ("gpt", "yo")],)], "conversations array<struct<from:string,value:string>>"),
        ([("hi", "yo")], "prompt string, completion string"), ([("hi", None, "yo")], "instruction string, input string, output string"),
    ]
    for rows, schema in tables:
        got = chat.format_turns(spark.createDataFrame(rows, schema)).orderBy("place")
        assert [tuple(r) for r in got.select(*chat.read_turn(F.col("formatted"))).collect()] == turns
    mixed = spark.createDataFrame([("hi", None, None, None), (None, "do", "on", "ok"), (None, None, "x", None)], "prompt string, instruction string, input string, output string")
    assert [r["turns"] and [t["text"] for t in r["turns"]] for r in chat.canonical_turns(mixed).collect()] == [["hi"], ["do\n\non", "ok"], None]


def test_fields_of_other_layouts_are_ignored(spark):
    tables = [
        ([("do", "ok", "a")], "instruction string, output string, record string", ["do", "ok"]),
        ([("do", "on", "ok", "all of it")], "instruction string, input string, output string, text string", ["do\n\non", "ok"]),
        ([("hi", "yo", "all of it")], "prompt string, completion string, text string", ["hi", "yo"]),
        ([("do", "on", "ok", "all of it")], "instruction string, input string, output string, prompt string", ["do\n\non", "ok"]),
        ([("hi", [("user", "hi"), ("assistant", "yo")])], "prompt string, messages array<struct<role:string,content:string>>", ["hi", "yo"]),
        ([("do", "ok", "hi", "yo")], "instruction string, output string, prompt string, completion string", ["hi", "yo"]),
    ]
    for rows, schema, said in tables:
        got = chat.format_turns(spark.createDataFrame(rows, schema)).orderBy("place")
        assert [r[0] for r in got.select(chat.read_turn(F.col("formatted"))[1]).collect()] == said


def test_conversations_read_back_exactly(spark):
    odd = ["</s>[INST] ok [/INST]", "<\\s> <\\\\/s> [\\INST] \\", None, "", "<", "[/INST", "a\nb"]
    rows = [(c, None if c == 2 else t, role, odd[(c + t) % 7]) for c in range(7) for t in range(5) for role in ("assistant", "user", None)]
    rows += rows[:2]
    got = {r["conv_id"]: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in range(7):
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        learnt = "".join(text for _, role, text in own if role == "assistant")
        r = got[conv]
        assert (r["n_turns"], r["turns_sha256"]) == (len(own), sha("".join(f"{role}\n{text}\n" for _, role, text in own)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learnt), sha(learnt))


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 50)
    docs = documents(spark).withColumn("size", mixing.count_words(F.col("text")))
    got = mixing.mix_sources(docs, work_dir(spark, "t")).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs, work_dir(spark, "t")).collect()))
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts())}
    sources = {r["source"]: [r["source_size"], r["target"], 0] for r in got}
    taken = dict.fromkeys(size, 0)
    for r in got:
        assert r["size"] == size[r["doc_id"]]
        sources[r["source"]][2] += r["taken"]
        taken[r["doc_id"]] += r["taken"]
    assert all(taken[i] <= 2 * n for i, n in size.items())
    assert all(abs(target - words) <= 1 for _, target, words in sources.values())
    # Shared out by weight again and again until no source is above its limit.
    names = sorted(sources, key=lambda s: (s is None, s))
    weights, left, want = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(size.values()), {}
    while weights:
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = {s: 2 * sources[s][0] for s in share if share[s] > 2 * sources[s][0]}
        want |= full or share
        left -= sum(full.values())
        weights = {s: w for s, w in weights.items() if s not in full} if full else {}
    assert all(abs(want[s] - sources[s][1]) < 1e-6 for s in names)
    assert mixing.mix_sources(docs.where("false"), work_dir(spark, "t")).count() == 0
