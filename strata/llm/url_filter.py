"""URL filtering against a rule list of hosts and path prefixes.

Each URL is expanded into its host suffixes combined with its path prefixes.
Expressions and rules meet in an equi-join on four bytes of their SHA-256, as
in safe-browsing lists: the key stays small for any list size. The full digest
then confirms the match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# Bytes of a digest that rules and expressions are joined on.
PREFIX_BYTES = 4


def host_of(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, in ASCII lower case; empty
    for null and for URLs without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, _AFTER_SCHEME, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host's end up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, path), 256))


def _expressions(host: Column, path: Column, label_counts: list[int], path_lengths: list[int]) -> Column:
    """Host suffixes of the given numbers of labels, each with the path
    prefixes of the given lengths."""
    labels = F.split(host, r"\.")
    counts = F.filter(F.array(*map(F.lit, label_counts)), lambda n: (n <= F.size(labels)) & (host != ""))
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(counts, lambda n: F.transform(lengths, lambda m: _digest(
        F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."), F.substring(path, F.lit(1), m)))))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per input row: page_id, host, path, rule (host and path of the
    rule that decides, else null) and verdict (allow or block).

    ``rules`` has the columns host, path and action. A rule covers its host,
    all subdomains, and the paths that start with its path. Of several, the
    longest decides, then the one with the longer host, then a block. URLs
    without a rule get the default. Rules with a null field are ignored.

    URLs are only expanded to the label counts and path lengths that occur in
    the rules. Repeated hosts and paths are looked up once.
    """
    rules = rules.dropna(subset=["host", "path", "action"]).select("host", "path", "action")
    shapes = rules.agg(F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    digest = _digest(F.col("host"), F.col("path"))
    keyed = rules.select(
        F.substring(digest, 1, PREFIX_BYTES).alias("prefix"), digest.alias("digest"),
        F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                 (F.col("action") == "block").alias("blocks"), F.concat("host", "path").alias("rule")).alias("match"))
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    targets = parts.select("host", "path").distinct()
    asked = targets.select("host", "path", F.explode(
        _expressions(F.col("host"), F.col("path"), sorted(shapes[0]), sorted(shapes[1]))).alias("asked"))
    decided = (
        asked.withColumn("prefix", F.substring("asked", 1, PREFIX_BYTES)).join(keyed, "prefix")
        .where("asked = digest")
        .groupBy("host", "path").agg(F.max("match").alias("match")))
    verdict = F.when(F.col("match.blocks"), "block").when(~F.col("match.blocks"), "allow").otherwise(default)
    # The extra key has both sides shuffled for the join (unless one is small),
    # so that adaptive execution can split the rows of a very common URL.
    key = F.xxhash64("host", "path")
    return parts.withColumn("key", key).join(decided.withColumn("key", key), ["key", "host", "path"], "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"))
