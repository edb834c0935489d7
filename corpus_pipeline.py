"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the data
folder, and returns documents with the same columns; the last one returns sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabindex.llm.benchmark_overlap import without_benchmark_texts
from cabindex.llm.curve_packing import packed_sequences
from cabindex.llm.queries import SEQUENCE_END, tokenizer_path
from cabindex.llm.repeated_passages import without_repeated_passages
from cabindex.llm.repetition import good_documents
from cabindex.llm.simhash_groups import without_near_duplicates
from cabindex.llm.staging import staged


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with SimHash fingerprints at most 3 bits apart."""
    return without_near_duplicates(docs, shingle_words=3, max_bits=3)


def repeated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has; ``n_chars`` follows the text."""
    rows = without_repeated_passages(docs, name="removed_passages")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(F.col("removed_passages.n_removed") > 0, length).otherwise(F.col("n_chars")))
    return rows.select(*docs.columns)


def benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a twentieth of their words or more with benchmark items."""
    return without_benchmark_texts(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack similar documents next to each other into sequences of 2048 tokens."""
    return packed_sequences(docs, tokenizer_path(), SEQUENCE_END)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_texts),
    ("benchmark decontamination", benchmark_texts),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder. Each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
