"""Passages of earlier documents against a plain search, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from linger.llm import recompression, words
from linger.llm.shipping import ship_package
from linger.settings import work_dir
from tests.llm.corpus import documents, prose, texts


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def _rows():
    """Shared passages of all lengths around the limit, copies, runs and short periods."""
    rng = random.Random(12)
    base = prose(rng, 400).split()
    cut = [" ".join(prose(rng, rng.randint(0, 6)).split() + base[at : at + n] + prose(rng, rng.randint(0, 6)).split())
           for n in (11, 12, 13, 14, 15, 20, 40, 90) for at in (rng.randint(0, 300), 7, 8)]
    few = [" ".join(rng.choices("ab", (9, 1), k=rng.randint(5, 60))) for _ in range(25)]
    runs = ["x " * n for n in (12, 13, 14, 40)] + ["y " * 6 + "x " * 20, "x " * 5 + "y " * 8, "x y " * 9, "y x " * 30]
    return [*enumerate(texts() + cut + few + runs)]


def _plain(rows):
    """Kept words per document by comparing every window with those of smaller ids."""
    first, out = {}, {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i, own in split.items():
        for k in range(len(own) - 12):
            first[tuple(own[k : k + 13])] = min(i, first.get(tuple(own[k : k + 13]), i))
    for i, own in split.items():
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(k, k + 13)}
        out[i] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    return out


def test_passages_of_earlier_documents_are_removed_exactly(spark):
    rows = _rows()
    rng = random.Random(1)
    ids = rng.sample(range(-500, 5000), len(rows))
    rows = [(i, t) for i, (_, t) in zip(ids, rows)]
    for some in (rows, rows + rows[:9], []):
        got = recompression.drop_repeats(documents(spark, some), work_dir(spark, "t")).collect()
        want = _plain(some)
        assert len(got) == len(some)
        for r in got:
            assert (r["n_words"], r["n_removed"], bytes(r["kept"]).decode()) == want[r["doc_id"]]


def test_rows_without_an_id_come_last(spark):
    passage = prose(random.Random(3), 30)
    rows = [(None, passage + " a"), (None, passage + " b"), (None, passage + " b"), (9, passage)]
    got = recompression.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"), work_dir(spark, "t")).collect()
    assert [r["n_removed"] for r in got if r["doc_id"] == 9] == [0]
    assert all(r["n_removed"] >= 30 for r in got if r["doc_id"] is None)


def test_equal_windows_have_equal_anchors():
    rng = random.Random(4)
    for _ in range(60):
        passage = " ".join(rng.choices("abcdefg", k=40))
        sides = [" ".join(rng.choices("abcdefg", k=rng.randint(1, 9))) for _ in range(4)]
        both = words.Words([f"{sides[0]} {passage} {sides[1]}".encode(), f"{sides[2]} {passage} {sides[3]}".encode()])
        start, name, at = recompression.anchors(both)
        here, there = (np.searchsorted(start, both.first[i] + len(sides[2 * i].split())) for i in (0, 1))
        for k in range(28):
            assert (name[here + k], at[here + k] - start[here + k]) == (name[there + k], at[there + k] - start[there + k])
