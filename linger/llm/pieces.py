"""Counts word pieces without building them.

Greedy word-piece splitting takes the longest vocabulary entry at each point of a
word. Walking the word through a trie of the vocabulary, a failure link says where
to go on when no longer entry fits, and how many pieces are finished by then. Each
character is read once, and only counts are kept.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct words whose counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


class PieceCounter:
    """Automaton over a vocabulary whose word-final entries end in ``word_end``.

    With ``inner_prefix`` set, entries that start with it fit only inside a word
    and all others only at its start.
    """

    def __init__(self, vocabulary: list[str], word_end: str = "", inner_prefix: str = ""):
        self.word_end = word_end
        self.next: list[dict[str, int]] = [{}]
        self.inner = 0
        if inner_prefix:
            self.next.append({})
            self.inner = 1
        complete = set()
        for entry in vocabulary:
            node = 0
            if inner_prefix and entry.startswith(inner_prefix):
                node, entry = self.inner, entry[len(inner_prefix):]
            for symbol in self._symbols(entry):
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                node = self.next[node][symbol]
            complete.add(node)
        # fail: where to go on when no child fits, None if the word can't be split;
        # done: pieces finished by going there.
        self.fail: list[int | None] = [None] * len(self.next)
        self.done = [0] * len(self.next)
        queue = deque(dict.fromkeys((0, self.inner)))
        while queue:
            parent = queue.popleft()
            for symbol, node in self.next[parent].items():
                queue.append(node)
                if node in complete:
                    self.fail[node], self.done[node] = self.inner, 1
                    continue
                back, done = self.fail[parent], self.done[parent]
                while back is not None and symbol not in self.next[back]:
                    back, done = self.fail[back], done + self.done[back]
                if back is not None:
                    self.fail[node], self.done[node] = self.next[back][symbol], done

    def _symbols(self, entry: str) -> list[str]:
        """Characters, the word's end as one symbol of its own."""
        if self.word_end and entry.endswith(self.word_end):
            return [*entry[: -len(self.word_end)], self.word_end]
        return list(entry)

    def count(self, word: str) -> int:
        """Pieces of one word; 1, the unknown piece, if the vocabulary can't cover it."""
        node, pieces = 0, 0
        for symbol in [*word, self.word_end] if self.word_end else word:
            while symbol not in self.next[node]:
                if self.fail[node] is None:
                    return 1
                pieces += self.done[node]
                node = self.fail[node]
            node = self.next[node][symbol]
        while node != self.inner:
            if self.fail[node] is None:
                return 1
            pieces += self.done[node]
            node = self.fail[node]
        return pieces


class TextCounter:
    """Words and pieces of texts, normalised and cut into words as a tokenizer file says."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        model = json.loads(tokenizer_json)["model"]
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.pieces = PieceCounter(list(model["vocab"]), model.get("end_of_word_suffix") or "", model.get("continuing_subword_prefix") or "")
        self.known: dict[bytes, tuple[int, int]] = {}

    def _measure(self, chunk: bytes) -> tuple[int, int]:
        tidy = self.tokenizer.normalizer.normalize_str(chunk.decode())
        words = [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(tidy)]
        return len(words), sum(map(self.pieces.count, words))

    def count(self, text: str | None) -> tuple[int, int]:
        words = pieces = 0
        known = self.known
        for chunk in (text or "").encode().split():
            found = known.get(chunk)
            if found is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                found = known[chunk] = self._measure(chunk)
            words += found[0]
            pieces += found[1]
        return words, pieces


@lru_cache(maxsize=2)
def text_counter(tokenizer_json: str) -> TextCounter:
    """The worker's counter, kept from task to task."""
    return TextCounter(tokenizer_json)


def count_pieces(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words and n_pieces of its whole text; null texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = text_counter(tokenizer_json)
        for batch in batches:
            counts = [counter.count(t.as_py()) for t in batch.column(1)]
            columns = [batch.column(0), *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_pieces"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_pieces long")
