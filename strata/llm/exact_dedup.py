"""Exact deduplication by chunk recipes.

Every text is cut into chunks at places its own content decides, so equal
passages give equal chunks wherever they stand. A chunk is known by a 64-bit
identifier, which is checked against the chunk's SHA-256 over the whole
corpus; a document is then a short ordered list of identifiers, its recipe,
and equal recipes mean equal texts. Only identifiers are shuffled, never the
texts. Everything is a DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..context import reliable_checkpoint
from .row_ids import with_unique_ids
from .texts import whole_text

# White space other than a single space, which becomes one space.
_IRREGULAR_SPACE = r"[\t-\r][\x20\t-\r]*| [\x20\t-\r]+"

# Letters that come up every hundred characters or so in the texts of their
# script, for texts without punctuation.
_SELDOM = "jqxzJQXZ0" "фщэ" "ξψ" "ظغ" "ףץ" "ठढ" "ฆฐ" "ぬメ" "大上中" "서로"

# From 512 characters on, a chunk ends at the first sentence end, or if none
# comes before 2,048, at the first such letter. A text without either (and the
# rest of a text) is cut at 4,096 characters.
CHUNK = f"(?s).{{512,2047}}?(?:[.!?;:] |[。！？；：।؟])|.{{512,4095}}?[{_SELDOM}]|.{{1,4096}}"


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, _IRREGULAR_SPACE, " ")


def chunk_lists(docs: DataFrame, identifier=F.xxhash64) -> DataFrame:
    """Per document: doc_id, text_sha256 of the normalized text and ``chunks``,
    its ordered (id, digest) pairs. Texts are read here and nowhere else."""
    text = docs.select("doc_id", normalized(whole_text()).alias("body"))
    pieces = F.regexp_extract_all("body", F.lit(CHUNK), F.lit(0))
    pair = lambda c: F.struct(identifier(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest"))
    return text.select("doc_id", F.sha2("body", 256).alias("text_sha256"), F.transform(pieces, pair).alias("chunks"))


def ambiguous_ids(chunks: DataFrame) -> DataFrame:
    """Identifiers that stand for more than one chunk digest."""
    distinct = chunks.select(F.explode("chunks").alias("c")).select("c.id", "c.digest")
    return distinct.groupBy("id").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a != b")


def find_copies(docs: DataFrame, identifier=F.xxhash64) -> DataFrame:
    """Group documents with equal normalized text.

    Returns one row per input row: doc_id, keep_id (smallest doc_id of the
    group), group_size, kept and text_sha256. Exactly one row of a group is
    kept, also where rows repeat a doc_id. Null texts count as empty and form
    one group. Null ids are never the smallest; a group of null ids alone has
    a null keep_id and keeps one of its rows.

    If some identifier proves ambiguous, the digests take the identifiers'
    place in all recipes.
    """
    chunks = reliable_checkpoint(chunk_lists(docs, identifier))
    part = "chunks.id" if ambiguous_ids(chunks).isEmpty() else "chunks.digest"
    recipes = (
        chunks.select("doc_id", "text_sha256", F.col(part).alias("recipe"))
        .groupBy("doc_id", "text_sha256", "recipe").agg(F.count(F.lit(1)).alias("copies"))
    )
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    # With a key besides the recipe both sides are shuffled for the join, which
    # lets adaptive execution split the rows of a very large group.
    key = F.xxhash64("recipe")
    rows = recipes.withColumn("key", key).join(groups.withColumn("key", key), ["key", "recipe"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns. Ids may
    repeat or be null."""

    def drop(rows: DataFrame) -> DataFrame:
        kept = find_copies(rows).where("kept").select(F.col("doc_id").alias("id"))
        return rows.alias("d").join(kept.alias("k"), F.expr("d.doc_id = k.id"), "left_semi")

    return with_unique_ids(docs, drop)
