"""The corpus pipeline: from raw documents to encoded training texts.

``run`` sends the ``documents`` table through ``STAGES``.  Every stage reads
what the stage before it kept and is written as Parquet in the shared
checkpoint folder, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobshore.llm import (decontamination, line_dedup, near_duplicates, quality_rules, queries,
                          sentencepiece_codec)
from jobshore.session import work_dir

# The quality rules ask as many words of every text.
LEAST_WORDS = 20


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are very short, mostly repetition or more likely bad than good."""
    return quality_rules.label_quality(docs).filter(quality_rules.is_kept()).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has, and counts the characters anew.

    Documents that are cut down to less than ``LEAST_WORDS`` words go: they are
    what is left of copies.  Null texts and documents without cuts stay as they are.
    """
    cleaned = line_dedup.remove_repeated_lines(docs)
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    left = cleaned.filter((F.col("n_removed_lines") == 0) | (n_words >= LEAST_WORDS))
    return left.withColumn("n_chars", F.when(F.col("n_removed_lines") == 0, F.col("n_chars"))
                           .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-copies."""
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = groups.filter("id != component_id").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    judged = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(judged.filter("contaminated").select(F.col("id").alias("doc_id")), "doc_id",
                     "left_anti").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts: piece ids, their number and the text they decode to."""
    return sentencepiece_codec.encode_texts(docs, queries.tokenizer_file("piece_bpe_32k.model")).withColumnRenamed(
        "id", "doc_id")


STAGES = [
    ("quality_rules", keep_good_texts),
    ("line_dedup", cut_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
