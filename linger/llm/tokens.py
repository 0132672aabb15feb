"""Token ids of whole texts, with each distinct word sent to the tokenizer once."""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np

from linger.llm.words import Words

# Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_200_000
# Stands behind each new word where many are encoded as one text.
_SEPARATOR = "\x01"
_JOINED_WORDS = 50
# Lead bytes of the combining marks, which may merge with a letter before them.
_COMBINING = (b"\xcc", b"\xcd")


class WordEncoder:
    """Encodes texts with a tokenizer that treats white space only as a border.

    For such a tokenizer the ids of a text are those of its white-space separated
    words in turn, so a frequent word needs to be encoded once. The special tokens'
    own strings, when a text contains them, get the same ids as in a whole text.
    Words are told apart by 64-bit hashes.

    Where the tokenizer lower-cases texts, and where it always cuts between a letter and
    a punctuation mark, words that differ only in this are encoded once.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        letters = string.ascii_letters
        self.lowers = normalizer is not None and normalizer.normalize_str(letters) == letters.lower()
        self.marks = b"".join(m.encode() for m in ".,:;!?" if cutter and len(cutter.pre_tokenize_str(f"a{m}")) == 2)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.separator = self.tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        # Hashes of all known words in order, each with its number; the ids of word n are
        # those from borders[n] to borders[n + 1].
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.borders = np.empty(1 << 16, "<u4"), np.zeros(1 << 16, np.int64)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text in UTF-8, as little-endian unsigned 32-bit integers."""
        words = self._words(texts)
        distinct, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        new = self._unknown(distinct)
        if new.any():
            self._learn(words, distinct[new], first[new])
        number = self.numbers[np.searchsorted(self.hashes, distinct)][word]
        start, size = self.borders[number], self.borders[number + 1] - self.borders[number]
        ends = np.r_[0, np.cumsum(size)]
        ids = self.ids[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
        return np.split(ids, ends[words.first[1:-1]])

    def _words(self, texts: list[bytes]) -> Words:
        lowered = [t.lower() for t in texts]
        # Special tokens are found before a text is lower-cased, and marks merged with their letters.
        if any(s in t for t in lowered for s in self.special):
            return Words(texts)
        plain = self.lowers and not any(c in t for t in texts for c in _COMBINING)
        return Words(lowered if plain else texts, self.marks)

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.ones(len(hashes), bool)
        at = np.searchsorted(self.hashes, hashes)
        return self.hashes[np.minimum(at, len(self.hashes) - 1)] != hashes

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        if len(self.separator) == 1:
            # One call for many words costs less than one for each.
            groups = (words[i : i + _JOINED_WORDS] for i in range(0, len(words), _JOINED_WORDS))
            texts = [f" {_SEPARATOR} ".join([*group, ""]) for group in groups]
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, "<u4") for e in found])
            ends = np.flatnonzero(ids == self.separator[0])
            # More of them if a word holds the separator itself.
            if len(ends) == len(words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], "<u4"), np.array([len(ids) for ids in found])

    def _learn(self, words: Words, hashes: np.ndarray, places: np.ndarray) -> None:
        """Encode words, given by their hashes in order and places where they stand."""
        texts = [words.data[a:b].decode() for a, b in zip(words.starts[places].tolist(), words.ends[places].tolist())]
        ids, sizes = self._encode(texts)
        known = len(self.hashes)
        ends = self.borders[known] + np.cumsum(sizes)
        self.ids = _with(self.ids, self.borders[known], ids)
        self.borders = _with(self.borders, known + 1, ends)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.numbers = np.insert(self.numbers, at, np.arange(known, known + len(hashes)))


def _with(array: np.ndarray, place: int, values: np.ndarray) -> np.ndarray:
    """``array`` with ``values`` from ``place`` on, made longer if need be."""
    if place + len(values) > len(array):
        array = np.r_[array, np.zeros(place + len(values), array.dtype)]
    array[place : place + len(values)] = values
    return array


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    return WordEncoder(tokenizer_json)
