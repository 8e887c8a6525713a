"""Code-to-name lookups as joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast; larger ones are joined by
# shuffle, so a lookup that grows never lands whole on every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def enrich(df: DataFrame, mapping: DataFrame, key: str, value: str, out: str | None = None,
           broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``out`` (default ``value``) from ``mapping`` where ``df[key]``
    equals ``mapping[key]`` exactly; unknown and null keys give null. Every
    input row is kept exactly once: a key repeated in the mapping keeps its
    greatest value."""
    out = out or value
    lut = mapping.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(value).alias(out))
    lut = lut.withColumnRenamed(key, "_lookup_key")
    if mapping.count() <= broadcast_limit:
        lut = F.broadcast(lut)
    return df.join(lut, df[key] == lut["_lookup_key"], "left").drop("_lookup_key")


def enrich_as_of(df: DataFrame, history: DataFrame, key: str, date: str, value: str,
                 broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``value`` as it was valid for ``df[key]`` on ``df[date]``.

    ``history`` has entries of key, valid_from and value. One holds from its
    date until the key's next entry; a null value withdraws the key. Of several
    entries on one date the greatest value counts. Null dates, null or unknown
    keys and dates before the first entry give null, and every row is kept once.

    Entries and the distinct (key, date) pairs are put in one order, in which the
    last entry before a pair is its own. So no row is compared with a range, and
    a key with very many rows has only as many pairs as dates."""
    pair = [F.col(key).alias("_key"), F.col(date).alias("_date")]
    pairs = df.select(*pair).where("_key IS NOT NULL AND _date IS NOT NULL").distinct()
    entries = history.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"), F.col("valid_from").alias("_date")).agg(
        F.struct(F.max(value).alias(value)).alias("_entry"))
    # In a struct, a withdrawn name is a value and not a gap to look past.
    order = Window.partitionBy("_key").orderBy("_date", F.col("_entry").isNull())
    merged = entries.unionByName(pairs, allowMissingColumns=True)
    valid = merged.withColumn("_valid", F.last("_entry", ignorenulls=True).over(order)).where("_entry IS NULL").select(
        "_key", "_date", F.col(f"_valid.{value}").alias(value))
    if pairs.count() <= broadcast_limit:
        valid = F.broadcast(valid)
    return df.join(valid, (df[key] == valid["_key"]) & (df[date] == valid["_date"]), "left").drop("_key", "_date")
