"""Periodic runs against a search of all periods, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from linger.llm import periods
from linger.llm.shipping import ship_package
from linger.llm.words import Words
from tests.llm.corpus import documents, prose, texts


def _plain(words):
    """Every run by trying every period, the smallest first."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(6, 4 * q):
                # A multiple of a smaller period covers the same stretch.
                found.setdefault((i, length), q)
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def _odd_texts():
    rng = random.Random(21)
    out = texts()
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 4)):
            phrase = rng.choices("abc", k=rng.randint(1, 9))
            parts += phrase * rng.randint(1, 9) + phrase[: rng.randint(0, len(phrase))] + rng.choices("abcd", k=rng.randint(0, 5))
        out.append(" ".join(parts))
    return [*out, "a " * 5000, " ".join(prose(rng, 700).split() * 5), "a b " * 3, "a b " * 4, "a " * 5, "a " * 6]


def test_all_runs_are_found_and_collapsed(spark):
    ship_package(spark)
    rows = list(enumerate(_odd_texts()))
    for some in (rows + rows[:20], [(None, "a " * 9), *rows[:3]], []):
        got = {}
        for r in periods.collapse_runs(documents(spark, some) if some and some[0][0] is not None else spark.createDataFrame(some, "doc_id long, text string")).collect():
            got[r["doc_id"]] = r
        assert len(got) == len({i for i, _ in some})
        for i, text in some:
            words = (text or "").encode().split()
            runs = _plain(words)
            gone = {k for start, q, length in runs for k in range(start + q, start + length)}
            assert [(r["start"], r["period"], r["length"]) for r in got[i]["runs"]] == runs, text[:200]
            assert bytes(got[i]["kept"]) == b" ".join(w for k, w in enumerate(words) if k not in gone)


def test_wavelet_tree_counts_and_selects():
    rng = np.random.default_rng(5)
    for size in (1, 2, 7, 64, 300):
        values = rng.permutation(size)
        tree = periods.WaveletTree(values)
        low = rng.integers(0, size, 50)
        high = rng.integers(low + 1, size + 1)
        n, limit = rng.integers(0, high - low), rng.integers(0, size + 1, 50)
        assert [sorted(values[a:b])[i] for a, b, i in zip(low, high, n)] == tree.nth(low, high, n).tolist()
        assert [(values[a:b] < x).sum() for a, b, x in zip(low, high, limit)] == tree.below(low, high, limit).tolist()


def test_suffixes_are_in_order():
    rng = random.Random(6)
    for _ in range(30):
        words = Words([" ".join(rng.choices("ab", k=rng.randint(1, 60))).encode()])
        order = periods.SuffixArray(words.hashes).order.tolist()
        symbols = words.hashes.tolist()
        assert order == sorted(range(len(symbols)), key=lambda i: symbols[i:])
