"""Repetition inside texts, from a suffix array over words with longest common prefixes.

The suffixes of all texts of a batch are sorted together by prefix doubling; each round
sorts only suffixes that are still tied. Suffixes of different texts never tie. Next to
each other in that order are the suffixes with the longest common prefixes, and those
are the maximal repeated runs of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cabindex.llm.words import Words, hash_words, split_words, text_groups

SYMBOLS = b"#*$%&|<>"

# A text fails if it has fewer words, or a larger share of words in repeated runs of three.
LEAST_WORDS = 50
MOST_REPEATED_WORDS = 0.5
# A run of words counts as copied within its text from this length on. A text fails if such runs
# cover more than this share of its words and some more, or if the longest has more words than allowed.
# Those some more let a short text repeat its title, which can be a third of it.
COPIED_WORDS = 8
MOST_COPIED = 0.2
FREE_COPIED_WORDS = 40
LONGEST_COPY = 100

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_copied_words", "longest_repeat")


def repeated_lengths(words: Words) -> np.ndarray:
    """For each word, the length of the longest run from it on that its text has at another place too."""
    n = len(words)
    lengths = np.zeros(n, np.int64)
    if not n:
        return lengths
    of = words.text_of()
    codes = np.unique(hash_words(words), return_inverse=True)[1] + of * (n + 1)
    order = np.argsort(codes)
    new = np.append(True, codes[order[1:]] != codes[order[:-1]])
    rank = np.empty(n + 1, np.int32)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    rank[n] = -1
    levels, span = [rank], 1
    tied = order[~(new & np.append(new[1:], True))]
    while len(tied):
        after = np.minimum(tied + span, n)
        following = np.where(of[np.minimum(after, n - 1)] == of[tied], rank[after].astype(np.int64) + 1, 0)
        keys = rank[tied].astype(np.int64) * (n + 1) + following
        sort = np.argsort(keys, kind="stable")
        tied, keys = tied[sort], keys[sort]
        # The tied suffixes of one rank fill the places from that rank on.
        old = rank[tied]
        place = old + np.arange(len(tied)) - np.searchsorted(old, old)
        order[place] = tied
        new = np.append(True, keys[1:] != keys[:-1])
        rank = rank.copy()
        rank[tied] = place[np.flatnonzero(new)[np.cumsum(new) - 1]]
        levels.append(rank)
        span *= 2
        tied = tied[~(new & np.append(new[1:], True))]
    # Common prefixes of neighbours in the order, longest steps first.
    same = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    a, b = order[same], order[same + 1]
    common = np.zeros(len(same), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        equal = levels[level][np.minimum(a + common, n)] == levels[level][np.minimum(b + common, n)]
        common += np.where(equal, 1 << level, 0)
    np.maximum.at(lengths, a, common)
    np.maximum.at(lengths, b, common)
    return lengths


def _per_text(values: np.ndarray, words: Words) -> np.ndarray:
    """The sum over each text's words."""
    return np.diff(np.append(0, np.cumsum(values))[words.first])


def _covered(begin: np.ndarray, length: np.ndarray | int, n: int) -> np.ndarray:
    edges = np.bincount(begin, minlength=n + 1) - np.bincount(begin + length, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def _repeated_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def measures(texts: list[bytes | None], copied_words: int) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for each text."""
    words = split_words(texts)
    n = len(words)
    lengths = repeated_lengths(words)
    three, copied = np.flatnonzero(lengths >= 3), np.flatnonzero(lengths >= copied_words)
    letters = np.append(0, np.cumsum((words.buffer & 0xC0) != 0x80))
    symbols = np.append(0, np.cumsum(np.isin(words.buffer, np.frombuffer(SYMBOLS, np.uint8))))
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.text_of(), lengths)
    return [
        np.diff(words.first),
        _per_text(letters[words.end] - letters[words.start], words),
        _per_text(symbols[words.end] - symbols[words.start], words),
        np.fromiter(map(_repeated_lines, texts), np.int64, len(texts)),
        _per_text(_covered(three, 3, n), words),
        _per_text(_covered(copied, lengths[copied], n), words),
        longest,
    ]


def repetition(text: Column, copied_words: int = COPIED_WORDS) -> Column:
    """Struct column of word counts and repetition within a text; all are 0 for null and empty texts.

    ``n_words, word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that are equal to an earlier line), ``n_repeat_words`` (words in runs of
    three that the text has twice), ``n_copied_words`` (words in repeated runs of at least
    ``copied_words``) and ``longest_repeat`` (words of the longest repeated run).
    """

    @arrow_udf(", ".join(f"{m} bigint" for m in MEASURES))
    def run(column: pa.Array) -> pa.Array:
        parts = [measures(texts, copied_words) for _, texts in text_groups(column)]
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*parts, strict=True)]
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(MEASURES))

    return run(text)


def too_short_or_repetitive(measured: Column) -> Column:
    """Whether a text has too few words, or too many of them in repeated runs of three."""
    repeats = 100 * measured["n_repeat_words"] > int(100 * MOST_REPEATED_WORDS) * measured["n_words"]
    return (measured["n_words"] < LEAST_WORDS) | repeats


def passes(measured: Column, most_copied: float = MOST_COPIED, longest: int = LONGEST_COPY) -> Column:
    """Whether a text passes the basic rules and the limits on long repeats."""
    share = measured["n_copied_words"] <= FREE_COPIED_WORDS + most_copied * measured["n_words"]
    return ~too_short_or_repetitive(measured) & share & (measured["longest_repeat"] <= longest)


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents whose ``text`` passes, unchanged."""
    rows = documents.select(F.struct("*").alias("row"), repetition(F.col("text")).alias("measured"))
    return rows.where(passes(F.col("measured"))).select("row.*")
