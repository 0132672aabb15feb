"""Rejects documents that are not prose, by a cascade of rules ordered by their worth.

All rules must pass, so the order changes the cost but never the verdict. Each
rule's running time and rejections are measured on a sample; the rule that rejects
most per second goes first, and a rejected document meets no further rule.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documents on which the cost and the rejections of each rule are measured.
SAMPLE_DOCUMENTS = 1000
SYMBOLS = "#*$%&|<>"


class TextFacts:
    """Statistics of one text, each worked out when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(self.text.count(c) for c in " \t\n\r\x0b\x0c")

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.text.count(c) for c in SYMBOLS)

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [x for x in self.text.split("\n") if x.strip(" \t\r\x0b\x0c")]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a three-word window that the text has more than once."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        covered = end = 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
        return covered


# Rules that reject a document. The first two hold for any use of the corpus.
BASE_RULES: dict[str, Callable[[TextFacts], bool]] = {
    "too few words": lambda f: len(f.words) < 50,
    "repeats itself": lambda f: 100 * f.n_repeat_words > 50 * len(f.words),
}
RULES = BASE_RULES | {
    "symbols": lambda f: 5 * f.n_symbols > len(f.words),
    "repeated lines": lambda f: f.n_dup_lines > 3 and 2 * f.n_dup_lines > len(f.lines),
    "mostly capitals": lambda f: 2 * sum(map(bytes.isupper, f.words)) > len(f.words),
    "odd word length": lambda f: not 2 * len(f.words) <= f.word_chars <= 25 * len(f.words),
}


def rule_order(docs: DataFrame, text_column: str = "text") -> list[str]:
    """Names of all rules, the one with most rejections per second first."""
    # Each row draws a number; only numbers travel to find the limit of the sample.
    draw = F.rand(0).alias("draw")
    limit = docs.select(draw).orderBy("draw").limit(SAMPLE_DOCUMENTS).agg(F.max("draw")).first()[0] or 0.0
    sample = docs.select(text_column, draw).where(F.col("draw") <= limit).select(text_column)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seconds, rejected = dict.fromkeys(RULES, 0.0), dict.fromkeys(RULES, 0)
            for text in batch.column(0).to_pylist():
                for name, rejects in RULES.items():
                    facts, began = TextFacts(text), time.perf_counter()
                    rejected[name] += rejects(facts)
                    seconds[name] += time.perf_counter() - began
            yield pa.RecordBatch.from_pydict({"rule": list(RULES), "seconds": list(seconds.values()), "rejected": list(rejected.values())})

    measured = sample.mapInArrow(measure, "rule string, seconds double, rejected long").groupBy("rule").agg(F.sum("rejected") / F.sum("seconds"))
    worth = {rule: value or 0.0 for rule, value in measured.collect()}
    return sorted(RULES, key=lambda rule: -worth.get(rule, 0.0))


def _kept(facts: TextFacts, order: list[str]) -> bool:
    return not any(RULES[name](facts) for name in order)


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its statistics and the cascade's verdict.

    Columns: doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words, base_failed (a base
    rule rejects it) and kept (no rule rejects it). A null text has no words.
    """
    order = rule_order(docs, text_column)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                f = TextFacts(text.as_py())
                kept = _kept(f, order)
                failed = not kept and any(rejects(f) for rejects in BASE_RULES.values())
                rows.append((len(f.words), f.word_chars, f.n_symbols, f.n_dup_lines, f.n_repeat_words, failed, kept))
            columns = list(zip(*rows)) or [()] * 7
            arrays = [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(c, pa.bool_()) for c in columns[5:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", *counts, "base_failed", "kept"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in counts) + ", base_failed boolean, kept boolean"
    return rows.mapInArrow(run, schema)


def keep_prose(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, that no rule rejects."""
    order, at = rule_order(docs, text_column), docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([_kept(TextFacts(t.as_py()), order) for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
