"""Queries that apply the text operators to the tables of a data folder.

Each takes the session and the folder and covers every row of its table. Results carry
checksums in place of texts and token ids, so that two runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabindex.llm import (
    benchmark_overlap,
    byte_shards,
    curve_packing,
    exact_duplicates,
    licence_lookup,
    page_text,
    repeated_passages,
    repetition,
    simhash_groups,
    token_files,
    whitening,
)
from cabindex.session import work_dir

TOKENIZER = "word_bpe_49k.json"
SHARDS = 8
# The ids that end a document in the token files and in the packed sequences.
FILE_END, SEQUENCE_END = 2, 1


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether it passes the quality rules."""
    rows = table(spark, data_dir, "documents").select("doc_id", repetition.repetition(F.col("text")).alias("m"))
    measured = F.col("m")
    return rows.select(
        "doc_id",
        "m.n_words",
        "m.word_chars",
        "m.n_symbols",
        "m.n_dup_lines",
        "m.n_repeat_words",
        "m.n_copied_words",
        "m.longest_repeat",
        repetition.too_short_or_repetitive(measured).alias("base_failed"),
        repetition.passes(measured).alias("kept"),
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences and notices in every document."""
    return licence_lookup.licences(table(spark, data_dir, "documents"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every document in token files written from all documents."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_path(), FILE_END)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups.near_duplicate_groups(table(spark, data_dir, "documents"), 3, 3).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every piece of the documents, packed into sequences of 2048 tokens."""
    pieces = curve_packing.packed_sequences(table(spark, data_dir, "documents"), tokenizer_path(), SEQUENCE_END)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages")
    text = page_text.main_text_column(F.col("html"), page_text.learned_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that occur in benchmark items, and whether that contaminates it."""
    rows = benchmark_overlap.benchmark_overlap(
        table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark")
    )
    found = F.col("overlap")
    return rows.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        benchmark_overlap.is_contaminated(found).alias("contaminated"),
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, in eight contiguous shards of nearly equal size."""
    shards = byte_shards.balanced_shards(table(spark, data_dir, "documents"), SHARDS)
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one has them, and a digest of the rest."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    rows = repeated_passages.without_repeated_passages(documents)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\x09-\\x0D]+", " "))
    return rows.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in the 32 directions in which they vary most."""
    return whitening.whitened(table(spark, data_dir, "embeddings"), 32)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it stays."""
    return exact_duplicates.exact_duplicates(table(spark, data_dir, "documents"))
