"""Merged copies of a table's small data files.

A table is loaded run by run, so in time it consists of very many small files.
A merge copies the rows of each period into few full files and then writes a
record that names the files copied. From then on readers take the copy, and
beside it only the runs that were loaded again or anew after the merge::

    <root>/rows/merge=<id>/period=<period>/part-*.parquet
    <root>/records/number=<n>/part-*.json

The record is written last and no file is removed. So readers see the same rows
before, during and after a merge, and one that is interrupted has no effect.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.parallel import run_all

# Bytes of old files that make one new file. Merging may halve them, so a new
# file still has 64 MB.
FILE_BYTES = 128 << 20

# How partition folders spell a null or empty value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

_RECORD = "merges map<string, string>, files array<string>"


@dataclass(frozen=True)
class Merge:
    """The merge that holds each period, and the files copied so far."""

    number: int = 0
    merges: dict[str, str] = field(default_factory=dict)
    files: frozenset[str] = frozenset()


def folder_values(file: str) -> list[str]:
    """The partition values in a path ``.../a=1/b=2/name``, for the last two
    folders."""
    return [unquote(part.split("=", 1)[1]) for part in file.split("/")[-3:-1]]


def is_one_of(column: str, values: list[str]) -> Column:
    """Whether a partition column has one of the values of its folders."""
    c = F.col(column)
    return F.when(c.isNull() | (c == ""), NO_VALUE).otherwise(c).isin(values)


class MergedFiles:
    """The merged copy of one table, partitioned by ``period``. ``run`` names
    the column that says which load a row belongs to."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, period: str, run: str):
        self.spark, self.root, self.period, self.run = spark, root, period, run
        self.schema = T.StructType([*schema.fields, T.StructField(period, T.StringType()),
                                    T.StructField("merge", T.StringType())])

    def newest(self) -> Merge:
        """What the last finished merge has recorded."""
        try:
            records = self.spark.read.schema(f"{_RECORD}, number int").json(f"{self.root}/records")
        except AnalysisException as exc:
            if (exc.getCondition() or "").startswith("PATH_NOT_FOUND"):
                return Merge()
            raise
        numbers = [int(re.search(r"/number=(\d+)/", f)[1]) for f in records.inputFiles()]
        if not numbers:
            return Merge()
        # Merges that ran side by side each describe the whole table: take any one.
        last = records.where(F.col("number") == max(numbers)).orderBy(F.to_json("merges")).first()
        return Merge(last.number, last.merges, frozenset(last.files))

    def record(self, merge: Merge) -> None:
        """Make a merge the newest one."""
        row = self.spark.createDataFrame([(merge.merges, sorted(merge.files))], _RECORD)
        row.coalesce(1).write.mode("append").json(f"{self.root}/records/number={merge.number}")

    def rows(self, merge: Merge) -> DataFrame:
        """The merged rows, with their period."""
        by_merge: dict[str, list[str]] = {}
        for period, name in merge.merges.items():
            by_merge.setdefault(name, []).append(period)
        held = F.lit(False)
        for name, periods in by_merge.items():
            held |= (F.col("merge") == name) & F.col(self.period).isin(periods)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/rows").where(held).drop("merge")

    def runs_since(self, merge: Merge, stored: DataFrame) -> list[str]:
        """Runs of the loaded table that have files which the merge lacks."""
        files = {"/".join(unquote(f).split("/")[-3:]) for f in stored.inputFiles()}
        return sorted({folder_values(f)[1] for f in files - merge.files})

    def sizes(self, merge: Merge) -> dict[str, int]:
        """Bytes of each file that holds merged rows."""
        if not merge.merges:
            return {}
        found = file_sizes(self.spark, f"{self.root}/rows")
        return {f: size for f, size in found.items() if merge.merges.get(folder_values(f)[1]) == folder_values(f)[0]}

    def write(self, rows: DataFrame, files: dict[str, list[int]], order: list[str]) -> dict[str, str]:
        """Write the rows of some periods into few files. ``files`` has the
        sizes of the files that hold each period now. Returns the merge that
        holds each period.

        Small periods are written together. A large one is a merge of its own,
        whose tasks read whole files, so its rows are not shuffled."""
        large = [p for p, sizes in files.items() if sum(sizes) > FILE_BYTES // 4]
        small = [p for p in files if p not in large]

        def merge(periods: list[str], dealt: DataFrame) -> dict[str, str]:
            name = str(uuid.uuid4())
            (
                dealt.sortWithinPartitions(self.period, self.run, *order)
                .write.partitionBy(self.period).parquet(f"{self.root}/rows/merge={name}")
            )
            return dict.fromkeys(periods, name)

        period = F.col(self.period)
        merges = [partial(merge, [p], rows.where(period == p).coalesce(min(len(files[p]), 1 + sum(files[p]) // FILE_BYTES)))
                  for p in large]
        if small:
            merges.append(partial(merge, small, rows.where(period.isin(small)).repartition(self.period)))
        return {p: name for held in run_all(merges) for p, name in held.items()}


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Bytes of each Parquet file under a folder, by its last two folders and
    its name. Only the files' listing is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    return {"/".join(f.path.split("/")[-3:]): f.length for f in files.select("path", "length").collect()}
