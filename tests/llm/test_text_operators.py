"""Operators on documents against plain versions, with odd texts and empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer, models

from linger.llm import decontaminate, jobs, pieces, quality, repeats, secrets, simhash, token_records, tokens
from linger.llm.merge_sort import common_prefix, front_code, merge_runs
from linger.llm.shipping import ship_package
from linger.settings import work_dir
from tests.llm.corpus import documents, prose, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def test_merge_gives_order_and_shared_prefixes():
    rng = random.Random(3)
    for _ in range(200):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 8))) for _ in range(rng.randint(0, 7))) for _ in range(rng.randint(0, 6))]
        merged = [(runs[run][place], shared) for run, place, shared in merge_runs([front_code(r) for r in runs])]
        ordered = sorted(sum(runs, []))
        assert [m[0] for m in merged] == ordered
        assert [m[1] for m in merged[1:]] == [common_prefix(a, b) for a, b in zip(ordered, ordered[1:])]


def _without_repeats(rows):
    starts = Counter()
    data = {i: (t or "").encode() for i, t in rows}
    for i, _ in rows:
        starts.update(data[i][k : k + 200] for k in range(len(data[i]) - 199))
    out = {}
    for i, text in data.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if starts[text[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        out[i] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(text, gone) if not g))
    return out


def test_repeated_passages_are_removed_exactly(spark):
    rows = list(enumerate(texts()))
    for some in (rows, rows + rows[:3], []):
        got = repeats.remove_repeats(documents(spark, some), work_dir(spark, "t")).collect()
        want = _without_repeats(some)
        assert len(got) == len(some)
        for r in got:
            assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[r["doc_id"]]


def test_words_that_differ_in_case_or_a_mark_are_encoded_once():
    definition = jobs.tokenizer_json()
    whole, encoder = Tokenizer.from_str(definition), tokens.WordEncoder(definition)
    encoder.encode([b"Harbour harbour, HARBOUR. harbour"])
    assert len(encoder.hashes) == 3
    # Made up: marks that merge with small letters only, special tokens, and the separator between joined words.
    held = ["H\u0331. h\u0331", "<|ENDOFTEXT|>.a <|endoftext|>.", "a\x01b \x01", "it's.'s 'S,'ll", "\u03a3.A\u03a3.b", "I\u0307!?x.,", ""]
    for texts in (held, *([text] for text in held)):
        for text, ids in zip(texts, encoder.encode([text.encode() for text in texts]), strict=True):
            assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_records_round_trip(spark):
    definition = jobs.tokenizer_json()
    whole, work = Tokenizer.from_str(definition), work_dir(spark, "t")
    # A text made up so that its ids, as bytes, begin like the marker between records.
    like_marker = "sotu outback growthhacking acres chel swarovski suspicibellymoriblogger and more"
    held = [like_marker, *texts(), like_marker, "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|>", like_marker]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        token_records.write_token_records(documents(spark, list(enumerate(held))), f"{work}/r", definition, 1)
        got = token_records.index_token_records(spark, f"{work}/r", f"{work}/i").orderBy("id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    start = 0
    for r, text in zip(got, held, strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        with open(r["file"].removeprefix("file:"), "rb") as file:
            file.seek(r["offset"])
            body = token_records.unframe(file.read(r["n_bytes"]))
        assert np.array_equal(np.frombuffer(body, "<u2", offset=10), ids)
        start += len(ids)
    marker = token_records.MARKER.encode()
    for body in (marker, marker[:-1], marker[:-1] + b"\0" + marker, b"x" + marker[:-1] * 2, marker[1:] + marker[:1]):
        framed = token_records.frame(body)
        assert token_records.unframe(framed) == body and (framed + marker).index(marker) == len(framed)
    damaged = bytearray(token_records.frame(b"some ids"))
    damaged[14] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(bytes(damaged))


def test_secrets_with_positions_and_links(spark):
    # Credentials made up for the test.
    key, name = "aB3" + "xY7z" * 9 + "Q", "AKIA" + "Q7" * 9
    rows = [
        (1, f'é😀 TOKEN = "abc" secret=token:abcdef {name}'), (2, f"{name} uses {key} at https://x.example/a"), (3, f"{key} alone"),
        (4, None), (5, "0123456789abcdef" * 3 + " passwd:" + "z" * 6), (6, f"{name}{' ' * 400}{key}"), (7, "login=bob"), (8, "login=bob pass password=hunter22"),
    ]
    got = {r["doc_id"]: r for r in secrets.find_secrets(documents(spark, rows)).collect()}
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24),
    }
    for i, text in rows:
        want = sorted((m.start(), rank, kind, m.end()) for rank, (kind, (p, g, least)) in enumerate(patterns.items())
                      for m in re.finditer(p, text or "") if len(m[g]) >= least)
        assert [(s["start"], s["rank"], s["kind"], s["end"]) for s in got[i]["spans"] if s["strong"]] == want
    weak = {i: [s["kind"] for s in r["spans"] if not s["strong"]] for i, r in got.items()}
    assert weak == {1: [], 2: ["key", "endpoint"], 3: [], 4: [], 5: [], 6: [], 7: [], 8: ["login"]}
    assert secrets.find_secrets(documents(spark, [])).count() == 0


def test_secrets_link_across_the_gap_between_parts(spark):
    # Credentials made up for the test.
    token, far = "token=" + "zY" * 500, " " * 299
    rows = [
        (1, f"{token} login=bob"), (2, f"login=bob {token}"), (3, f"{token}{far} login=bob"), (4, f"{token}{far}  login=bob"),
        (5, f"https://x.example/{'q' * 900} login=bob password=hunter22"), (6, f"{token} x=1 login=bob https://x.example/a"),
    ]
    got = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in secrets.find_secrets(documents(spark, rows)).collect()}
    assert got == {
        1: ["assign", "login"], 2: ["login", "assign"], 3: ["assign", "login"], 4: ["assign"],
        5: ["endpoint", "login", "assign"], 6: ["assign", "login", "endpoint"],
    }


def test_quality_statistics_and_verdict(spark):
    rng = random.Random(5)
    rows = [*enumerate(texts()), (900, prose(rng, 80)), (901, " ".join(w + "***" for w in prose(rng, 80).split())), (902, prose(rng, 80).upper())]
    got = {r["doc_id"]: r for r in quality.judge(documents(spark, rows)).collect()}
    for i, text in rows:
        words, text = WORD.findall(text or ""), text or ""
        grams = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for j in range(len(words) - 2) if grams[tuple(words[j : j + 3])] > 1 for k in range(j, j + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])
    assert [got[i]["kept"] for i in (900, 901, 902)] == [True, False, False]
    kept = quality.keep_prose(documents(spark, rows))
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["kept"]}
    assert quality.judge(documents(spark, [])).count() == 0


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_are_grouped_like_all_pairs(spark):
    rng = random.Random(2)
    long = prose(rng, 900).split()
    rows = list(enumerate(texts())) + [(500 + i, " ".join(long[:i] + ["x"] + long[i:])) for i in range(30)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, rows), work_dir(spark, "t")).collect()}
    prints = {i: _simhash(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
            changed |= low < group[a]
            group[a] = min(low, group[a])
    for i in prints:
        assert (got[i]["fingerprint"] % 2**64, got[i]["component_id"]) == (prints[i], group[i])
    assert simhash.near_duplicates(documents(spark, []), work_dir(spark, "t")).count() == 0


def test_benchmark_passages_in_one_or_more_passes(spark, monkeypatch):
    rng = random.Random(9)
    items = [(i, prose(rng, n)) for i, n in enumerate([30, 12, 10, 9, 3, 1])] + [(7, None), (8, "..."), (None, prose(rng, 11))]
    words = [t.split() for _, t in items[:6]]
    rows = list(enumerate(texts()))[-20:] + [
        (700, "X, " + "; ".join(words[0][5:17]).upper()), (701, " ".join(words[1] + words[1])), (702, " ".join(words[2][:9])),
        (703, " ".join(["q"] + words[3] + words[4])), (704, items[8][1]), (705, " ".join(words[5])),
    ]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (1 << 20, 150):
        monkeypatch.setattr(decontaminate, "PASS_BYTES", limit)
        got = {r["doc_id"]: r for r in decontaminate.find_passages(documents(spark, rows), benchmark, work_dir(spark, "t")).collect()}
        for i, text in rows:
            own, hit, found = split(text), set(), set()
            for item, passage in items:
                full = split(passage)
                size = min(10, len(full))
                for k in range(len(full) - size + 1 if full else 0):
                    for at in range(len(own) - size + 1):
                        if own[at : at + size] == full[k : k + size]:
                            hit |= set(range(at, at + size))
                            found.add("" if item is None else str(item))
            assert (got[i]["n_words"], sum(b - a for a, b in got[i]["spans"]), got[i]["items"]) == (len(own), len(hit), sorted(found))
        clean = decontaminate.drop_contaminated(documents(spark, rows), benchmark)
        assert {r["doc_id"] for r in clean.collect()} == {i for i, r in got.items() if not r["spans"]}


def test_piece_counts_match_greedy_splitting(spark):
    rng = random.Random(4)
    for prefix in ("", "##"):
        vocabulary = ["[UNK]", *"abc", *{"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(30)}]
        vocabulary += [prefix + v for v in vocabulary[2:]] if prefix else []
        plain = models.WordPiece({v: i for i, v in enumerate(dict.fromkeys(vocabulary))}, unk_token="[UNK]", continuing_subword_prefix=prefix, max_input_chars_per_word=100)
        counter = pieces.PieceCounter(vocabulary[1:], inner_prefix=prefix)
        for _ in range(500):
            word = "".join(rng.choices("abcd", weights=(9, 9, 9, 1), k=rng.randint(1, 12)))
            assert counter.count(word) == len(plain.tokenize(word)), word
    got = {r["doc_id"]: r for r in pieces.count_pieces(documents(spark), jobs.tokenizer_json()).collect()}
    whole = Tokenizer.from_str(jobs.tokenizer_json())
    for i, text in enumerate(texts()):
        words = whole.pre_tokenizer.pre_tokenize_str(whole.normalizer.normalize_str(text or ""))
        assert got[i]["n_words"] == len(words) <= got[i]["n_pieces"] + (not words)


def test_search_tables_find_what_a_plain_scan_finds():
    rng = random.Random(3)
    for _ in range(200):
        # Few words, so that windows repeat, overlap and share their hash slots.
        items = [(str(i), " ".join(rng.choices("abc", k=rng.randint(0, 7)))) for i in range(4)]
        words = decontaminate.words_of(" ".join(rng.choices("abcd", k=rng.randint(0, 30))))
        spans, ids = set(), set()
        for item, text in items:
            own = decontaminate.words_of(text)
            size = min(4, len(own))
            windows = [own[k : k + size] for k in range(len(own) - size + 1)] if own else []
            places = {(at, at + size) for at in range(len(words) - size + 1) if words[at : at + size] in windows}
            spans |= places
            ids |= {item} if places else set()
        found = decontaminate.PassageSearch(items, 4).find(words)
        assert set(found[0]) == spans and found[1] == ids
