"""From raw documents to token ids: quality rules, exact and near
deduplication, source mixing and tokenizing.

Each stage is a function of (spark, docs, tables_dir). Its result is written
as Parquet and read again as the next stage's documents, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.context import checkpoint_dir
from strata.llm import bpe, exact_dedup, mixing, quality_rules, simhash
from strata.llm.jobs import RANK_FILE, tokenizer_path
from strata.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents as often as their source's weight asks for."""
    return mixing.take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes they decode to."""
    return bpe.tokenize_documents(docs, tokenizer_path(RANK_FILE))


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table. The last result is kept in the
    session's checkpoint folder, each other one until the next is written.

    Texts and ids may be null and rows may repeat; without documents the result
    has no rows. A document comes as often as the mix takes it.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            _remove(spark, f"{folder}/{number - 1}")
    return docs


def _remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run has written."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
