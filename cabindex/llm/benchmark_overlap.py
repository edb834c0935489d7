"""Words of documents that also occur in benchmark texts, by a broadcast set of word windows.

A window is ``window`` consecutive words of a benchmark item; a shorter item is one
window. Documents are scanned once: a window's hash is looked up first, and a hit
counts only if the words themselves are equal.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from cabindex.llm.staging import staged
from cabindex.llm.words import LETTERS_AND_DIGITS, RunHashes, hash_words, split_words, text_groups

# Words of benchmark items that are broadcast at a time (some 100 MB); a larger benchmark takes several scans.
BROADCAST_WORDS = 500_000

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField(
            "spans",
            T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("words", T.IntegerType())])),
        ),
    ]
)


class WindowSet:
    """Windows of benchmark items, by their words and by hash."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        self.hashes: dict[int, np.ndarray] = {}
        words = split_words([text for _, text in items], LETTERS_AND_DIGITS)
        text, runs = words.buffer.tobytes(), RunHashes(hash_words(words))
        begins = defaultdict(list)
        for (item, _), a, b in zip(items, words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            size = min(window, b - a)
            for i in range(a, b - size + 1) if size else ():
                self.items[text[words.start[i] : words.end[i + size - 1]]].add(item)
                begins[size].append(i)
        for size, at in begins.items():
            self.hashes[size] = np.unique(runs(np.array(at), size))


def _scan(texts: list[bytes | None], windows: WindowSet) -> list[dict]:
    words = split_words(texts, LETTERS_AND_DIGITS)
    text, of, runs = words.buffer.tobytes(), words.text_of(), RunHashes(hash_words(words))
    edges = np.zeros(len(words) + 1, np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    for size, hashes in windows.hashes.items():
        begin = np.arange(len(words) - size + 1)
        found = runs(begin, size)
        # Most windows fail in a small table of the hashes' upper bits and need no search.
        upper = np.zeros(1 << 18, bool)
        upper[hashes >> np.uint64(46)] = True
        begin = begin[upper[found >> np.uint64(46)]]
        at = np.minimum(np.searchsorted(hashes, found[begin]), len(hashes) - 1)
        begin = begin[hashes[at] == found[begin]]
        begin = begin[of[begin] == of[begin + size - 1]]
        for i in begin.tolist():
            if own := windows.items.get(text[words.start[i] : words.end[i + size - 1]]):
                items[int(of[i])] |= own
                edges[i] += 1
                edges[i + size] -= 1
    hit = np.append(np.cumsum(edges[:-1]) > 0, False)
    out = []
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        row = {"n_words": b - a, "n_hit": 0, "items": [], "spans": []}
        if i in items:
            turn = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8))).reshape(-1, 2)
            row["n_hit"] = int(hit[a:b].sum())
            row["items"] = sorted(items[i])
            row["spans"] = [{"first": x, "words": y - x} for x, y in turn.tolist()]
        out.append(row)
    return out


def _merged(row: dict, before: dict) -> dict:
    """What two scans of one text found together."""
    hit = np.zeros(row["n_words"], bool)
    for span in row["spans"] + before["spans"]:
        hit[span["first"] : span["first"] + span["words"]] = True
    turn = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)
    return {
        "n_words": row["n_words"],
        "n_hit": int(hit.sum()),
        "items": sorted({*row["items"], *before["items"]}),
        "spans": [{"first": x, "words": y - x} for x, y in turn.tolist()],
    }


def _scanner(windows: Broadcast):
    kind = to_arrow_type(FOUND)

    @arrow_udf(FOUND)
    def scan(column: pa.Array, before: pa.Array) -> pa.Array:
        found = [row for _, texts in text_groups(column) for row in _scan(texts, windows.value)]
        if before.null_count < len(before):
            found = [_merged(a, b) for a, b in zip(found, before.to_pylist(), strict=True)]
        return pa.array(found, kind)

    return scan


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 13, name: str = "overlap") -> DataFrame:
    """Add a column that says which words of each text occur in the benchmark.

    ``documents`` has a column ``text``, ``benchmark`` has ``item_id, text``. The new
    column ``name`` holds ``n_words``, ``n_hit`` (words inside any shared window),
    ``items`` (ids, as sorted strings, of items with such a window) and ``spans`` (runs
    of hit words). Words are lower-cased (A-Z) runs of letters, digits and characters
    beyond ASCII. Null texts have no words; items without words or without an id match
    nothing.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")
    )
    words = items.agg(F.sum(F.size(F.split(F.col("text").cast("string"), "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]+")))).first()[0]
    blocks = (words or 0) // BROADCAST_WORDS + 1
    rows = documents
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(WindowSet([(r.item, bytes(r.text)) for r in own], window))
        before = F.col(f"`{name}`") if block else F.lit(None).cast(FOUND)
        rows = rows.withColumn(name, _scanner(windows)(F.col("text"), before))
        if block + 1 < blocks:
            rows = staged(rows, "overlap")
    return rows


def is_contaminated(overlap) -> F.Column:
    """Whether at least a twentieth of a text's words, and one at least, occur in the benchmark."""
    return (overlap["n_hit"] > 0) & (20 * overlap["n_hit"] >= overlap["n_words"])


def without_benchmark_texts(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    rows = benchmark_overlap(documents.select("text", F.struct("*").alias("row")), benchmark, window)
    return rows.where(~is_contaminated(F.col("overlap"))).select("row.*")
