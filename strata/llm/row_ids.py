"""Ids for stages that decide row by row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import reliable_checkpoint


def with_unique_ids(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a stage to documents whose doc_id names one row each.

    Where an id repeats or is null, the stage sees (no_id, doc_id, row) in its
    place, which sorts like the id with nulls last, and the result has the
    documents' own ids again. Row numbers hold for one read only, so these
    documents are checkpointed with them; documents with sound ids are not.
    """
    rows_of_id = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    if rows_of_id.where("n > 1 OR doc_id IS NULL").isEmpty():
        return stage(docs)
    row = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))
    return stage(reliable_checkpoint(docs.withColumn("doc_id", row))).withColumn("doc_id", F.col("doc_id.doc_id"))
