"""Raw archive of a source extract: a UTF-8 CSV copy, a JSON manifest and
an all-text staging table, with no cleaning."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..context import RunContext
from ..functions.names import ARCHIVE_NAMES, renamed
from ..operators.uploads import record_fields
from .lake import Lake
from .large_csv import read_records


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename columns by the archive header rule (names only; no data pass)."""
    return df.toDF(*renamed(df.sparkSession, df.columns, ARCHIVE_NAMES))


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def stringify(df: DataFrame) -> DataFrame:
    """Every column as text: dates and times in ISO 8601, containers as JSON,
    numbers as their decimal text; strings unchanged."""
    return df.select(*[_as_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def write_csv_archive(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write a UTF-8 CSV with a header. '' is written quoted and null bare,
    quotes are doubled, and white space is kept. Returns the row count."""
    obs = Observation("archive_rows")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        (counted.coalesce(1) if single_file else counted)
        .write.mode("overwrite")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return int(obs.get.get("rows", 0))


def write_manifest(spark, path: str, source: dict, row_count: int, columns: list[str], ctx: RunContext, destinations: dict) -> None:
    doc = json.dumps(
        {
            "source": source,
            "row_count": row_count,
            "columns": columns,
            "exported_at_utc": ctx.now.isoformat(),
            "destinations": destinations,
        },
        ensure_ascii=False,
    )
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def staging_rows(df: DataFrame, ctx: RunContext) -> DataFrame:
    """All-text staging rows: every column as nullable text ('' becomes
    null) plus ``ingested_at``."""
    text = stringify(df)
    cols = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in text.columns]
    return text.select(*cols, ctx.now_literal().alias("ingested_at"))


def read_csv_archive(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a single-file CSV archive as text, '' and null told apart.
    The file may be larger than any worker's memory."""
    records = read_records(spark, path)
    header = records.orderBy("position").first()
    names = records.where(F.col("position") == header["position"]).select(record_fields(F.col("record"))).first()[0]
    fields = records.where(F.col("position") != header["position"]).select(
        record_fields(F.col("record"), bare_nulls=True).alias("fields"))
    return fields.select(*(F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(names)))


class ArchiveDamaged(ValueError):
    """An archive doesn't hold what its manifest says."""


def restore_archive(folder: str, lake: Lake, dataset: str, ctx: RunContext, types: dict[str, str]) -> DataFrame:
    """Rebuild a bronze snapshot from the archive in ``folder`` (``data`` and
    ``manifest``) and commit it. Columns are text but for those in ``types``.
    The snapshot stays invisible if rows are missing or too many."""
    spark = lake.spark
    manifest = json.loads(spark.read.text(f"{folder}/manifest").first()[0])
    rows = read_csv_archive(spark, f"{folder}/data")
    rows = rows.withColumns({name: F.col(name).cast(kind) for name, kind in types.items()})
    count = lake.write_snapshot(rows, "bronze", dataset, ctx)
    if count != manifest["row_count"] or rows.columns != manifest["columns"]:
        raise ArchiveDamaged(f"{folder} has {count} rows of {rows.columns}, its manifest {manifest['row_count']} "
                             f"of {manifest['columns']}")
    lake.commit("bronze", dataset, ctx, rows.columns, count, manifest["source"])
    return lake.read_run("bronze", dataset, ctx.run_id).select(*rows.columns)


def archive_folder(root: str, dataset: str, ctx: RunContext) -> str:
    stamp = ctx.now.strftime("%Y%m%dT%H%M%SZ")
    return f"{root}/archive/{dataset}/dt={ctx.run_date.isoformat()}/{dataset}_{stamp}_{ctx.run_id}"


def write_archive(extract: DataFrame, folder: str, ctx: RunContext, source: dict, destinations: dict | None = None,
                  single_file: bool = False) -> None:
    """Write an extract's CSV copy, and then the manifest that describes it."""
    n = write_csv_archive(stringify(extract), f"{folder}/data", single_file)
    write_manifest(extract.sparkSession, f"{folder}/manifest", source, n, extract.columns, ctx,
                   {"csv": f"{folder}/data", **(destinations or {})})


def archive_raw(extract: DataFrame, root: str, dataset: str, ctx: RunContext, source: dict) -> DataFrame:
    """Archive an extract: CSV copy and manifest under ``root/archive`` (apart
    from the lake's bronze), and append the staging table under
    ``root/staging/<dataset>_raw`` partitioned by load run, replacing an
    earlier load of the same run. Returns the staged rows of this run."""
    spark = extract.sparkSession
    safe = sanitize_columns(extract)
    staging = f"{root}/staging/{dataset}_raw"
    write_archive(safe, archive_folder(root, dataset, ctx), ctx, source, {"staging": staging})
    rows = staging_rows(safe, ctx).withColumn("load_run", F.lit(ctx.run_id))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_run").parquet(staging)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in safe.columns] + [
        T.StructField("ingested_at", T.TimestampType()), T.StructField("load_run", T.StringType())])
    back = spark.read.schema(schema).parquet(staging)
    return back.where(F.col("load_run") == ctx.run_id).drop("load_run")
