"""Reports over uploaded files: layout changes between versions, and sales
from uploaded order files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exact_sum, title_case, year_month
from ..functions.numbers import DECIMAL_PATTERN
from . import uploads


def schema_drift(versions: DataFrame) -> DataFrame:
    """Per readable version of a file but its first: how column names and
    inferred types differ from the version before. Types only count for columns
    that hold values in both versions.

    ``versions`` are upload rows with a version_id; equal bytes of one key are
    parsed once.
    """
    parsed = uploads.parse_and_materialize(versions.drop("version_id").dropDuplicates(["source_key", "etag"]))
    columns = uploads.column_types(parsed.files, uploads.cells(uploads.records(parsed)), parsed.small)
    layouts = columns.groupBy("source_key", "etag").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name", "inferred_type", "filled"))).alias("columns"))
    layouts = layouts.select(
        "source_key", "etag", F.col("columns.column_name").alias("names"),
        F.map_from_entries(F.transform(F.filter("columns", lambda c: c["filled"]),
                                       lambda c: F.struct(c["column_name"], c["inferred_type"]))).alias("types"))
    in_time = Window.partitionBy("source_key").orderBy("source_last_modified", "version_id")
    compared = (
        versions.select("source_key", "version_id", "etag", "source_last_modified").dropDuplicates(["source_key", "version_id"])
        .join(layouts, ["source_key", "etag"])
        .withColumns({f"previous_{c}": F.lag(c).over(in_time) for c in ("version_id", "names", "types")})
        .where(F.col("previous_version_id").isNotNull()))
    retyped = F.filter("names", lambda n: F.coalesce(F.col("types")[n] != F.col("previous_types")[n], F.lit(False)))
    return compared.select(
        "source_key", "version_id", "previous_version_id",
        (F.col("names") != F.col("previous_names")).alias("header_changed"),
        (F.size(retyped) > 0).alias("types_changed"),
        F.sort_array(F.array_except("names", "previous_names")).alias("added_columns"),
        F.sort_array(F.array_except("previous_names", "names")).alias("removed_columns"),
        F.sort_array(retyped).alias("retyped_columns"))


def order_revenue(rows: DataFrame) -> DataFrame:
    """Orders and revenue per month and region from clean upload rows that
    have the columns order_date, region and amount_usd. Amounts may carry
    thousands separators; bad or negative ones count as 0. Rows without a valid
    date are left out."""
    names = ("order_date", "region", "amount_usd")
    for name in names:
        rows = rows.where(F.col("row_json").rlike(f'[{{,]"{name}":'))
    orders = rows.select(F.from_json("row_json", ", ".join(f"{n} string" for n in names)).alias("o")).select("o.*")
    date, number = F.col("order_date"), F.replace("amount_usd", F.lit(","), F.lit(""))
    day = (F.when(date.rlike(r"^\d{4}-\d\d-\d\d$"), F.try_to_date(date, "yyyy-MM-dd"))
           .when(date.rlike(r"^\d\d/\d\d/\d{4}$"), F.try_to_date(date, "dd/MM/yyyy")))
    amount = F.when(number.rlike(DECIMAL_PATTERN), number.try_cast("double"))
    placed = orders.select(day.alias("day"), title_case("region").alias("region"),
                           F.when(amount >= 0, amount).otherwise(0.0).alias("amount"))
    return placed.where(F.col("day").isNotNull()).groupBy(year_month(F.col("day")).alias("year_month"), "region").agg(
        F.count(F.lit(1)).alias("order_count"), exact_sum("amount").alias("total_revenue"))
