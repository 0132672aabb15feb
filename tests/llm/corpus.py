"""Small documents made up for the tests, odd ones among them, and plain versions of the operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, start long, spans string, slot string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(words))


def texts(seed: int = 1) -> list[str | None]:
    """Plain, copied, overlapping, empty, null, very short, repetitive and long texts."""
    rng = random.Random(seed)
    plain = [prose(rng, rng.randint(1, 150)) for _ in range(40)]
    shared = prose(rng, 60)
    near = [f"{prose(rng, 5)} {shared[rng.randint(0, 40):]}\n{prose(rng, 5)}" for _ in range(12)]
    return plain + plain[:6] + near + [None, "", " \n\t", "a", "é" * 300, "ab " * 200, "Ab\x0bC\x85d e", prose(rng, 9000)]


def documents(spark, rows=None):
    """A table whose other columns carry names that operators use for their own."""
    rows = list(enumerate(texts())) if rows is None else rows
    return spark.createDataFrame([(i, t, f"s{i % 4}" if i % 5 else None, i, "x", "y") for i, t in rows], SCHEMA).repartition(3)
