"""Runnable jobs over a folder of tables. Each is a function of (spark,
tables_dir) and covers its whole table. Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import checkpoint_dir
from ..sources.tables import read_table
from . import (bpe, chat, exact_dedup, filter_audit, mixing, packing, quality_model, quality_rules, sharding, simhash,
               token_files, url_filter)

SHARDS = 24

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place on 24 shards, and on 25."""
    tree = sharding.plan_tree(SHARDS)
    grown = sharding.add_region(tree, range(SHARDS, SHARDS + 1))
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"), tree, grown)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weight takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).cast("bigint")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies")


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation turn with its repaired role and training text."""
    return chat.format_conversations(read_table(spark, tables_dir, "conversations"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_model.score_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"), rules)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the
    bytes they decode to."""
    tokens = bpe.tokenize_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(RANK_FILE))
    return tokens.select(
        "doc_id", bpe.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.judge_documents(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token files in the cluster's shared
    folder, and tell what the files hold of each."""
    folder = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4()}"
    tokenizer = tokenizer_path(TOKENIZER_FILE)
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer)
    stored = token_files.read_token_files(spark, folder, tokenizer)
    return stored.select("doc_id", "start", bpe.token_count(F.col("ids")).alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))


def filter_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document filter removes at each place of every filter order,
    by source."""
    steps = filter_audit.audit_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return steps.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                        "toxic_lost", "shapley")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training
    sequences."""
    pieces = packing.cut_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(WORD_TOKENIZER_FILE), digests=True)
    return packing.place_pieces(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
