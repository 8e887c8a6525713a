"""Spelling variants of words, found with asymmetric q-chunks.

Two words are near if one edit (a code point inserted, deleted or replaced)
turns one into the other. The shorter word is cut into two disjoint chunks, its
halves. One edit leaves at least one of them whole, and it stands in the longer
word at the same place or, after an inserted code point, one place later. So the
shorter word gives its chunks, the longer one its positional grams at those
places, and equal ones are joined.

Half a word is shared by too many others in a large vocabulary. The half that
was edited is therefore cut in two again, and one of its parts is whole as well:
each key has a half and a part of the other half. Candidates are verified with
the edit distance inside the join.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..context import reliable_checkpoint

# Letters that words are made of.
LETTERS = "A-Za-zÀ-ÿ"

MIN_LENGTH = 7
MIN_COUNT = 2

# A variant's usual form occurs at least this many times as often.
FORM_RATIO = 10


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(word, n): how often each word of at least ``min_length`` code points
    occurs in all texts. A word is a longest run of letters, with A-Z in lower
    case. Null texts have none."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(runs.findall(text.as_py() or ""))
            words = pa.array((w.encode().lower() for w in found), pa.binary())
            yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _keys(length: Column) -> Column:
    """Keys under which a word meets words of ``length`` code points, its own
    length or one less. The length is that of the word cut into chunks."""
    word, own = F.col("word"), F.length("word")
    cut = lambda start, size: F.substring(word, (start + 1).cast("int"), size.cast("int"))
    front = F.floor(length / 2)
    back = length - front
    in_front, in_back = F.floor(front / 2), F.floor(back / 2)
    halves = [cut(F.lit(0), front), cut(own - back, back)]
    parts = [
        (halves[0], cut(front, in_back)), (halves[0], cut(own - back + in_back, back - in_back)),
        (halves[1], cut(F.lit(0), in_front)), (halves[1], cut(own - back - front + in_front, front - in_front)),
    ]
    return F.array(*(F.xxhash64(length, F.lit(i), half, part) for i, (half, part) in enumerate(parts)))


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs (a, a_n, b, b_n) of words at edit distance one, each pair once.
    ``words`` has distinct words and their n."""
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_keys(F.length("word"))).alias("key"))
    grams = words.select(
        F.col("word").alias("b"), F.col("n").alias("b_n"),
        F.explode(F.concat(_keys(F.length("word")), _keys(F.length("word") - 1))).alias("key"))
    # Of two words of one length, either could be the one in chunks.
    once = (F.length("b") > F.length("a")) | (F.col("b") > F.col("a"))
    close = F.levenshtein("a", "b", 1) == 1
    return chunks.join(grams, (chunks["key"] == grams["key"]) & once & close).select("a", "a_n", "b", "b_n").distinct()


def group_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                   ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word that occurs at least ``min_count`` times: word, form,
    root, n, n_near and form_n.

    n_near counts its near words. Its form is the most frequent of them (of
    equally frequent ones the first in code-point order), if that one is at
    least ``ratio`` times as frequent, else null. The root is where forms lead
    to: the form's form and so on, or the word itself if it has no form. Rows
    of ``docs`` may repeat, and then count again; without words there are no
    rows. Only the text column is read.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants")
    words = reliable_checkpoint(word_counts(docs, min_length).where(F.col("n") >= min_count))
    pairs = near_pairs(words)
    both = pairs.union(pairs.select("b", "b_n", "a", "a_n"))
    near = both.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("top"))
    usual = -F.col("top.less") >= F.col("n") * ratio
    found = reliable_checkpoint(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("top.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, -F.col("top.less")).alias("form_n")))
    # Each form is ``ratio`` times as frequent as the one before, which bounds the chain.
    most = words.agg(F.max("n")).first()[0] or 1
    forms = found.where("form IS NOT NULL").select("word", "form")
    steps, roots = forms.toDF("at", "next"), forms.withColumnRenamed("form", "root")
    for _ in range(int(math.log(max(most / min_count, 1), ratio) + 1e-9) - 1):
        roots = roots.join(steps, roots["root"] == steps["at"], "left").select(
            "word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
