"""CSV files too large for one task, split into records exactly.

Spark can divide a text file at its line ends, but a line end inside quotes
doesn't end a record, and whether a line begins inside quotes depends on all
lines before it. A line can do four things to that state: keep it, turn it over,
or leave it closed or open whatever it was. Such steps combine, first within each
block of the file and then over the blocks, so every line learns its state
without a task ever reading more than a block.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..context import reliable_checkpoint
from ..operators import uploads

# A field that is complete, after which comes a separator or the end. Quotes only
# count at a field's start; {s} is the escaped separator.
_COMPLETE = r'(?:"[^"]*+(?:""[^"]*+)*+"[^{s}]*+|[^"{s}][^{s}]*+|)'
_MORE = r"(?:{s}" + _COMPLETE + r")*+\z"
_CLOSED_AFTER_CLOSED = r"(?s)\A" + _COMPLETE + _MORE
_CLOSED_AFTER_OPEN = r'(?s)\A[^"]*+(?:""[^"]*+)*+"[^{s}]*+' + _MORE


def _open_after(lines: Column, pattern: str, sep: str) -> Column:
    return (~lines.rlike(pattern.replace("{s}", re.escape(sep)))).cast("int")


def _with_state(steps: DataFrame, order, start: Column) -> DataFrame:
    """Add ``opened``: whether quotes are open before each step."""
    fixed = F.col("if_closed") == F.col("if_open")
    turns = F.when(F.col("if_closed") > F.col("if_open"), 1).otherwise(0)
    upto, before = (order.rowsBetween(Window.unboundedPreceding, last) for last in (0, -1))
    counted = steps.withColumn("_turned", F.sum(turns).over(upto))
    # A fixed state, as the start from which all turns so far would lead to it.
    origin = counted.withColumn("_origin", F.when(fixed, (F.col("if_closed") + F.col("_turned")) % 2))
    opened = (F.coalesce(F.last("_origin", ignorenulls=True).over(before), start) + F.col("_turned") - turns) % 2
    return origin.withColumn("opened", opened).drop("_turned", "_origin")


def read_records(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """One row per record of the UTF-8 CSV files under ``path``: the file (its
    path, size and time), position, which orders a file's records, and the
    record's raw text.

    Records are those of Python's csv module, wherever the files are divided
    (``spark.sql.files.maxPartitionBytes``). Lines end with LF or CRLF; empty
    ones between records give none."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), "value")
    quoted = F.col("value").contains('"')
    lines = reliable_checkpoint(lines.withColumns({
        "if_closed": F.when(quoted, _open_after(F.col("value"), _CLOSED_AFTER_CLOSED, sep)).otherwise(0),
        "if_open": F.when(quoted, _open_after(F.col("value"), _CLOSED_AFTER_OPEN, sep)).otherwise(1),
    }))
    in_block, in_file = Window.partitionBy("file", "block").orderBy("row"), Window.partitionBy("file").orderBy("block")

    # What each block does to the state: run it from both.
    small = lines.drop("value")
    after = F.when(F.col("opened") == 1, F.col("if_open")).otherwise(F.col("if_closed"))
    closed, opened = (
        _with_state(small, in_block, F.lit(start)).groupBy("file", "block").agg(
            F.max_by(after, "row").alias(name), F.min("row").alias(f"{name}_row"))
        for start, name in enumerate(("if_closed", "if_open")))
    blocks = _with_state(closed.join(opened, ["file", "block"]), in_file, F.lit(0)).select(
        "file", "block", F.col("opened").alias("block_opened"), F.col("if_closed_row").alias("first_row"))

    stated = _with_state(lines.join(blocks, ["file", "block"]), in_block, F.col("block_opened"))
    # A block has no more lines than bytes, so its offset plus the line's number
    # grows through the file.
    position = F.col("block") + F.col("row") - F.col("first_row") + (F.col("block") > 0).cast("int")
    stated = stated.withColumns({"open_after": after, "position": position})
    whole = stated.where("opened = 0 AND open_after = 0").select("file", "position", F.col("value").alias("record"))
    # Only records of several lines are put together.
    records = whole.union(_join_lines(stated.where("opened = 1 OR open_after = 1")))
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record != ''")


def _join_lines(lines: DataFrame) -> DataFrame:
    """Put lines together that a record inside quotes was divided into. The
    position of its first line is the record's."""
    in_block = Window.partitionBy("file", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("own", F.max(F.when(F.col("opened") == 0, F.col("position"))).over(in_block))
    begun = lines.groupBy("file", "block").agg(F.max("own").alias("last")).select(
        "file", "block", F.max("last").over(earlier).alias("carried"))
    parts = F.sort_array(F.collect_list(F.struct(F.col("lines.position"), "value")))
    named = lines.alias("lines").join(begun, ["file", "block"])
    return named.groupBy("file", F.coalesce("own", "carried").alias("start")).agg(parts.alias("parts")).select(
        "file", F.col("start").alias("position"), F.array_join(F.col("parts.value"), "\n").alias("record"))


def parse_files(spark: SparkSession, path: str, root: str, sep: str = ",") -> uploads.ParsedUploads:
    """Upload files of any size, parsed for :func:`strata.operators.uploads.clean_parsed`.
    Keys are relative to ``root``; the etag is made of size and modification
    time, so that no file needs to be read whole for it."""
    records = read_records(spark, path, sep)
    headers = records.groupBy("file").agg(F.min("position").alias("header"))
    base = root.rstrip("/").split("://")[-1] + "/"
    file_path = F.col("file.file_path")
    lines = records.join(headers, "file").select(
        file_path.substr(F.locate(base, file_path) + len(base), F.length(file_path)).alias("source_key"),
        F.md5(F.concat_ws(":", "file.file_size", F.unix_micros("file.file_modification_time"))).alias("etag"),
        F.col("file.file_size").alias("source_size"), F.col("file.file_modification_time").alias("source_last_modified"),
        F.when(F.col("position") == F.col("header"), 0).otherwise(F.col("position") + 1).cast("bigint").alias("line"),
        uploads.record_fields(F.regexp_replace("record", "^\ufeff", ""), sep).alias("fields"))
    return uploads.summarize(lines)
