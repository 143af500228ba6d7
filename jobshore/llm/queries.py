"""The corpus operators applied to whole tables, each with its digest columns.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobshore.llm import (chat_format, decontamination, line_dedup, near_duplicates as near_dup, prefix_trie, quality_rules,
                          secrets, sentencepiece_codec, sharding, structure_repair, suffix_tree, token_files, warc)
from jobshore.session import work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each document's signals and whether it is kept: texts that are very
    short or mostly repetition go, the others by their quality probability."""
    labels = quality_rules.label_quality(_table(spark, root, "documents"), keep=["doc_id"])
    return labels.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails_basics().alias("base_failed"), quality_rules.is_kept().alias("kept"), "quality")


def byte_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """All documents in shards of near equal bytes, with a checksum of each
    text as it lies in its shard."""
    placed = sharding.shard_by_bytes(_table(spark, root, "documents"), shards)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return line_dedup.remove_repeated_lines(_table(spark, root, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed_lines")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near-copies; the group's smallest id is kept."""
    groups = near_dup.near_duplicate_groups(_table(spark, root, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    judged = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"), gap=2)
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to."""
    coded = sentencepiece_codec.encode_texts(
        _table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))
    return coded.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_id_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents' token ids into packed files and reads them back."""
    folder = work_dir(spark, "token-ids")
    files = token_files.write_token_files(
        _table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), folder, end_id=1)
    return token_files.read_token_files(files, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets: counts of the fixed formats, their
    digest, and all spans as kind:start:end."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    names = F.array(*[F.lit(k) for k in secrets.KINDS])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col("id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages into web archives and reads their captures back; the
    page's number comes from the capture's metadata record."""
    folder = work_dir(spark, "archives")
    files = warc.write_captures(_table(spark, root, "pages"), folder)
    captures = warc.read_captures(spark, folder, files)
    return captures.select(
        F.regexp_extract(F.get("metadata", F.lit(0))["fields"], r"capture: (-?\d+)", 1).try_cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.element_at(F.split("refers_to", ":"), -1).try_cast("long").alias("refers_to"), "uri",
        F.octet_length("payload").cast("long").alias("stored_bytes"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log-probability; a fifth of them, chosen by a checksum
    of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return suffix_tree.score_texts(_table(spark, root, "documents"), held_out).withColumnRenamed("id", "doc_id")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as training texts, read back: their turns, and what a model is to learn of them."""
    return chat_format.read_conversations(chat_format.format_conversations(turns)).withColumnRenamed("id", "conv_id")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each distinct beginning of conversations, and what sharing it saves; a
    text's size stands for its tokens."""
    return prefix_trie.prefix_trie(turns, conversations).withColumnsRenamed(
        {"id": "conv_id", "parent_id": "parent_conv_id", "saved_bytes": "saved_tokens"})


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's faults, its cheapest repair and a digest of the result."""
    return structure_repair.repair_reports(turns, conversations).withColumnRenamed("id", "conv_id")
