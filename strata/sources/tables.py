"""Reading the input tables of a deployment: one Parquet dataset per table
name under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of the sales source table, in source order.
SALES_SOURCE_COLUMNS = (
    "id",
    "name",
    "category",
    "value",
    "quantity",
    "order_date",
    "region",
    "status",
    "customer_email",
    "notes",
    "created_at",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
