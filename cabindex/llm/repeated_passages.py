"""Removal of long passages that an earlier document already has, over a compacted de Bruijn graph.

The edges of the graph are windows of ``window`` consecutive words. Storing each would
take many times the input, so paths are compacted as they are made: a run of windows
that share the same smallest k-mer, their anchor, is one path, held as a hash of its
words with its place in the document. Equal windows have equal anchors, so:

- an anchor through which only one path runs does not branch, and every later
  document on it repeats the whole path;
- where different paths meet in an anchor, each path is followed once, in the first
  document that has it, and only there are single windows compared.

Paths are equal if both 64-bit hashes, of the anchor and of all words, are equal;
windows likewise have two independent hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cabindex.llm.staging import staged
from cabindex.llm.words import AS_WRITTEN, RunHashes, hash_slices, hash_words, split_words, text_groups

ANCHOR_WORDS = 12


def _smallest_in(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def paths(texts: list[bytes | None], window: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """All paths of the texts: number of the text, anchor, hash of the words, first word and number of windows."""
    words = split_words(texts)
    if len(words) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    runs, of = RunHashes(hash_words(words)), words.text_of()
    anchors = runs(np.arange(len(words) - anchor_words + 1), anchor_words)
    anchors = _smallest_in(anchors, window - anchor_words + 1)
    inside = np.flatnonzero(of[: len(anchors)] == of[window - 1 :])
    if not len(inside):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    new = (np.diff(inside) > 1) | (anchors[inside[1:]] != anchors[inside[:-1]]) | (np.diff(of[inside]) > 0)
    first = np.append(0, np.flatnonzero(new) + 1)
    count = np.diff(np.append(first, len(inside)))
    begin = inside[first]
    text = of[begin]
    return text, anchors[begin], runs(begin, count + window - 1), begin - words.first[text], count


def _path_rows(window: int, anchor_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_groups(batch.column("text")):
                text, anchor, content, first, count = paths(texts, window, anchor_words)
                at = pa.array(begin + text)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(at),
                        batch.column("text_key").take(at),
                        pa.array(anchor.view(np.int64)),
                        pa.array(content.view(np.int64)),
                        pa.array(first.astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                    ],
                    ["doc_id", "text_key", "anchor", "content", "first", "windows"],
                )

    return run


def _window_rows(window: int):
    """A row for each window of the listed paths of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("paths")
            for begin, texts in text_groups(batch.column("text")):
                words = split_words(texts)
                own = listed.slice(begin, len(texts))
                text = np.repeat(np.arange(len(texts)), np.diff(np.asarray(own.offsets)))
                path = own.flatten()
                count = np.asarray(path.field("windows")).astype(np.int64)
                start = words.first[text] + np.asarray(path.field("first"))
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
                row = np.repeat(text, count)
                taken = pa.array(begin + row)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(taken),
                        batch.column("text_key").take(taken),
                        pa.array(RunHashes(hash_words(words))(at, window).view(np.int64)),
                        pa.array(hash_slices(words.buffer, words.start[at], words.end[at + window - 1]).view(np.int64)),
                        pa.array((at - words.first[row]).astype(np.int32)),
                    ],
                    ["doc_id", "text_key", "anchor", "content", "first"],
                )

    return run


def _cut(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the removed words; what stands between the words that stay is kept."""
    space = np.frombuffer(b" " + text.translate(AS_WRITTEN) + b" ", np.uint8) == 0x20
    turns = np.flatnonzero(space[1:] != space[:-1])
    start, end = turns[::2], turns[1::2]
    turn = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8))).reshape(-1, 2)
    kept, at = [], 0
    for a, b in turn.tolist():
        if b < len(start):
            kept.append(text[at : start[a]])
            at = start[b]
        else:
            kept.append(text[at : end[a - 1]] if a else b"")
            at = len(text)
    return b"".join([*kept, text[at:]])


def _without_spans(text: Column, spans: Column) -> Column:
    """The text without the words in ``spans`` (null if it is unchanged), and the numbers of words and of removed ones."""
    kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    @arrow_udf("text string, n_words bigint, n_removed bigint")
    def run(column: pa.Array, listed: pa.Array) -> pa.Array:
        out = []
        for begin, texts in text_groups(column):
            count = np.diff(split_words(texts).first).tolist()
            for i, (text, n) in enumerate(zip(texts, count, strict=True)):
                own = listed[begin + i].values
                if own is None:
                    out.append((None, n, 0))
                    continue
                edges = np.zeros(n + 1, np.int64)
                np.add.at(edges, np.asarray(own.field("first")), 1)
                np.add.at(edges, np.asarray(own.field("first")) + np.asarray(own.field("words")), -1)
                removed = np.cumsum(edges[:-1]) > 0
                out.append((_cut(text, removed).decode(), n, int(removed.sum())))
        return pa.array([dict(zip(("text", "n_words", "n_removed"), x, strict=True)) for x in out], kind)

    return run(text, spans)


def repeated_spans(documents: DataFrame, window: int = 50, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Runs of words of which every window also occurs in a document with a smaller id.

    Returns ``id_or_0, text_key, spans``, one row for each different document with such runs.
    """
    rows = documents.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text"
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    keys = f"doc_id {id_type}, text_key long, anchor long, content long, first int"
    found = rows.mapInArrow(_path_rows(window, anchor_words), f"{keys}, windows int")
    repeated = staged(
        found.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            (F.min("content") != F.max("content")).alias("branches"),
        )
        .where("first_id < last_id")
        .drop("last_id"),
        "repeated-anchors",
    )
    on_repeated = staged(found.join(repeated, "anchor"), "repeated-paths")
    words = (F.col("windows") + window - 1).alias("words")
    straight = on_repeated.where("not branches and doc_id > first_id").select("doc_id", "text_key", "first", words)
    branching = on_repeated.where("branches").drop("first_id")
    firsts = branching.groupBy("anchor", "content").agg(F.min("doc_id").alias("first_id")).hint("rebalance")
    branching = staged(branching.join(firsts, ["anchor", "content"]), "branching-paths")
    known = branching.where("doc_id > first_id").select("doc_id", "text_key", "first", words)

    followed = (
        branching.where("doc_id = first_id")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("first", "windows")).alias("paths"))
    )
    windows = staged(rows.join(followed, ["doc_id", "text_key"]).mapInArrow(_window_rows(window), keys), "windows")
    firsts = (
        windows.groupBy("anchor", "content")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
        .hint("rebalance")
    )
    single = windows.join(firsts, ["anchor", "content"]).where("doc_id > first_id")
    single = single.select("doc_id", "text_key", "first", F.lit(window).alias("words"))
    return staged(
        straight.union(known)
        .union(single)
        .groupBy(F.col("doc_id").alias("id_or_0"), "text_key")
        .agg(F.collect_set(F.struct("first", "words")).alias("spans")),
        "repeated-spans",
    )


def without_repeated_passages(documents: DataFrame, window: int = 50, name: str = "passages") -> DataFrame:
    """Remove from each text the words of windows that also occur in a document with a smaller id.

    ``documents`` has ``doc_id`` and ``text``; all windows are judged on the texts as they
    come. ``text`` is replaced, other columns stay, and the new column ``name`` holds
    ``n_words`` (before) and ``n_removed``. Documents of fewer than ``window`` words, null
    texts and documents without an id are left as they are, and so are repeated rows of
    one id, unless another document comes before them. A text may end up empty.
    """
    key = ["id_or_0", "text_key"]
    rows = documents.select(
        F.struct("*").alias("row"),
        F.coalesce("doc_id", F.lit(0)).alias("id_or_0"),
        F.xxhash64("doc_id", "text").alias("text_key"),
    )
    rows = rows.join(repeated_spans(documents, window), key, "left")
    rows = rows.withColumn("cut", _without_spans(F.col("row.text"), F.col("spans")))
    columns = [
        F.coalesce("cut.text", "row.text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns
    ]
    return rows.select(*columns, F.struct("cut.n_words", "cut.n_removed").alias(name))
