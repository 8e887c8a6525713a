"""Files divided at any place give the records of Python's csv module."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from strata.operators import uploads
from strata.context import RunContext
from strata.sources import archive
from strata.sources.lake import Lake
from strata.sources.large_csv import parse_files, read_records

# Made-up fields: separators, line ends and quotes in and out of quotes.
FIELDS = ["", "a", '""', '"x,y"', '"two\nlines"', '"a ""quote"""', '"\n\n"', '19" rack', '"\r\n,"', "é", '"",""', '"x"tail', ' "b"']


@pytest.fixture()
def block_size(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}

    def divide(size: int) -> None:
        for name, value in zip(names, (size, 0)):
            spark.conf.set(name, str(value))

    yield divide
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("size", [7, 40, 1 << 20])
def test_records_equal_the_csv_module(spark, scratch, block_size, size):
    draw = random.Random(size)
    texts = {f"{i}.csv": "".join(",".join(draw.choice(FIELDS) for _ in range(3)) + draw.choice(["\n", "\r\n", "\n\n"])
                                 for _ in range(40)) for i in range(2)}
    texts["open.csv"] = 'a,b\n1,"never closed\n2,3\n'
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", newline="", encoding="utf-8") as f:
            f.write(text)
    block_size(size)
    rows = read_records(spark, scratch).select("file.file_path", "position", uploads.record_fields(F.col("record")).alias("fields"))
    got: dict = {}
    for row in rows.orderBy("file_path", "position").collect():
        got.setdefault(os.path.basename(row.file_path), []).append(row.fields)
    want = {name: [r for r in csv.reader(io.StringIO(text, newline="")) if r] for name, text in texts.items()}
    want["open.csv"][-1][-1] = want["open.csv"][-1][-1].rstrip("\n")  # the last line end isn't a line's
    assert got == want


def test_large_files_are_cleaned_like_uploads(spark, scratch, block_size):
    text = "Name,Qty\n" + "".join(f'"item\n{i % 9}",{i % 7}\n' for i in range(100)) + ",\n"
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/big.csv", "w") as f:
        f.write(text)
    block_size(64)
    _, rows, metrics = uploads.clean_parsed(parse_files(spark, f"{scratch}/in", scratch))
    whole = spark.createDataFrame([("in/big.csv", "e", 1, None, text)], "source_key string, etag string, source_size bigint, source_last_modified timestamp, content string")
    _, expected, expected_metrics = uploads.clean_uploads(whole)
    pick = lambda df: sorted(map(tuple, df.select("source_key", "row_number", "row_json").collect()))
    assert pick(rows) == pick(expected) and len(pick(rows)) == 63
    assert metrics.drop("source_etag").collect() == expected_metrics.drop("source_etag").collect()


def test_archive_keeps_every_value(spark, scratch, block_size):
    values = [None, "", " ", "nan", "None", 'q"', '"', ",", "a\nb", "a\r\nb", "\r", "x\r", "\\", '\\"', " ", "Đà", "\ttab "]
    rows = [(i, a, b) for i, a in enumerate(values) for b in values] + [(None, None, None), (1, "a", "b"), (1, "a", "b")]
    source = spark.createDataFrame(rows, "id bigint, name string, notes string")
    ctx = RunContext.of("restored", "2024-03-31T12:00:00+00:00")
    archive.write_archive(source, f"{scratch}/a", ctx, {"table": "t"}, single_file=True)
    block_size(100)
    lake = Lake(spark, f"{scratch}/lake")
    key = lambda r: tuple((v is None, v or 0) if i == 0 else (v is None, v or "") for i, v in enumerate(r))
    restored = archive.restore_archive(f"{scratch}/a", lake, "demo", ctx, {"id": "bigint"}).collect()
    assert sorted(map(tuple, restored), key=key) == sorted(rows, key=key)
    archive.write_csv_archive(source.limit(3), f"{scratch}/a/data", single_file=True)
    with pytest.raises(archive.ArchiveDamaged):
        archive.restore_archive(f"{scratch}/a", lake, "demo", RunContext.of("short", ctx.now), {"id": "bigint"})
    assert lake.read_run("bronze", "demo", "short").columns == ["snapshot_dt", "run_id"]
