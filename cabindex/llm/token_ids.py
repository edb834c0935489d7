"""Token ids of texts, with each different word encoded once per worker.

Encoding a word takes far longer than looking it up, and most words of a corpus
repeat. Where a tokenizer drops white space, the ids of a text are those of its
words one after another, so words are encoded once and remembered.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from cabindex.llm.words import Words, hash_words, split_words

# Words, and stems of words, that a worker remembers. When there are more it starts anew.
REMEMBERED_WORDS = 2_500_000
REMEMBERED_STEMS = 100_000

# A word's ids are those of its letters and then those of these marks at its end.
# An apostrophe may begin a contraction and "<" a special token, so neither counts.
END_MARKS = "!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"

_encoders: dict[str, TextEncoder] = {}


def gathered(pool: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The slices ``pool[start : start + length]``, one after another."""
    before = np.cumsum(length) - length
    return pool[np.repeat(start - before, length) + np.arange(int(length.sum()))]


def _different(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different values in order, where one of each is, and which of them each value is."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(values)]
    of = np.empty(len(values), np.int64)
    of[order] = np.cumsum(new) - 1
    return ordered[new], order[new], of


class TextEncoder:
    """Encodes texts without special tokens; ids are unsigned numbers of ``dtype``.

    Words are known by a 64-bit hash: among a million remembered words, a new one
    is taken for another with a chance of about 1 in 10**13.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        self._tokenizer = Tokenizer.from_str(model)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        if suffix:
            self._ends_word[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        apart = self._ids(["ab", "Cd", ".", "éf"])
        self._by_word = np.array_equal(np.concatenate(apart), self._ids(["ab \n\tCd.  éf "])[0])

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._start = self._length = np.zeros(0, np.int32)
        self._pool = np.zeros(0, self.dtype)
        self._stems: dict[str, np.ndarray] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype) for x in found]

    def _ids_of_stems(self, stems: list[str]) -> list[np.ndarray]:
        """The ids of words of letters only. Where the vocabulary marks word ends, many go in one call."""
        lines = self._ids([" ".join(stems[i : i + 64]) for i in range(0, len(stems), 64)])
        ids = np.concatenate([np.zeros(0, self.dtype), *lines])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return np.split(ids, ends[:-1]) if len(ends) == len(stems) > 0 else self._ids(stems)

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the UTF-8 texts one after another, and where each text begins and ends in them.

        A missing text has no ids.
        """
        if not self._by_word:
            ids = self._ids([(t or b"").decode() for t in texts])
            return np.concatenate([np.zeros(0, self.dtype), *ids]), np.cumsum([0, *map(len, ids)])
        words = split_words(texts)
        different, example, of = _different(hash_words(words))
        at = self._known(different)
        if (new := np.flatnonzero(at < 0)).size:
            if len(self._hashes) + len(new) > REMEMBERED_WORDS:
                self._forget()
                new = np.arange(len(different))
            self._remember(different[new], words, example[new])
            at = self._known(different)
        length = self._length[at][of]
        ids = gathered(self._pool, self._start[at][of], length)
        return ids, np.append(0, np.cumsum(length))[words.first]

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        """Where remembered words are in the tables; -1 for others."""
        at = np.searchsorted(self._hashes, hashes)
        at[at == len(self._hashes)] = 0
        if not len(self._hashes):
            return np.full(len(hashes), -1)
        return np.where(self._hashes[at] == hashes, at, -1)

    def _remember(self, hashes: np.ndarray, words: Words, chosen: np.ndarray) -> None:
        text = words.buffer.tobytes()
        parts, stems = [], set()
        for a, b in zip(words.start[chosen].tolist(), words.end[chosen].tolist(), strict=True):
            word = text[a:b].decode()
            stem = word.rstrip(END_MARKS)
            if stem.isalpha() and (stem.isascii() or stem.islower()):
                parts.append((stem.lower(), word[len(stem) :]))
                stems.add(stem.lower())
            else:
                parts.append((word, ""))
        if len(self._stems) > REMEMBERED_STEMS:
            self._stems = {}
        stems -= self._stems.keys()
        others = {part for pair in parts for part in pair} - self._stems.keys() - stems
        self._stems.update(zip(stems, self._ids_of_stems(list(stems)), strict=True))
        self._stems.update(zip(others, self._ids(list(others)), strict=True))
        ids = [self._stems[part] for pair in parts for part in pair]
        length = np.fromiter(map(len, ids), np.int64, len(ids)).reshape(-1, 2).sum(axis=1)
        start = len(self._pool) + np.cumsum(length) - length
        self._pool = np.concatenate([self._pool, *ids])
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._start = np.insert(self._start, at, start)
        self._length = np.insert(self._length, at, length)


def text_encoder(model: str) -> TextEncoder:
    """This worker's encoder for the content of a tokenizer file; tasks that follow each other share it."""
    if model not in _encoders:
        _encoders[model] = TextEncoder(model)
    return _encoders[model]
