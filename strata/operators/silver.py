"""Bronze to silver: deduplicate, clean and type a sales extract.

The rules are chosen by column name and source type, so the same operator
cleans the text-typed extract (``value``/``quantity`` as text) and the typed
unit-price shape (``unit_price``, integer ``quantity``). Columns without a rule
pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import RunContext
from ..functions import (
    as_date,
    as_timestamp,
    clean_text,
    lower_text,
    non_negative_double,
    non_negative_whole,
    title_case,
    valid_email,
    whole_number,
)

# Lineage columns stamped at extract time and by the silver step.
RUN_ID = "_pipeline_run_id"
SOURCE_TABLE = "_source_table"
EXTRACTED_AT = "_extracted_at"
SILVER_PROCESSED_AT = "_silver_processed_at"
LINEAGE = (RUN_ID, SOURCE_TABLE, EXTRACTED_AT)

# Rows whose copies one task looks for.
ROWS_PER_TASK = 200_000

# How many times as many rows one task may take where more tasks would make
# those that deal out the rows sort them first.
MOST_SHARES = 5

_INTEGRAL = ("tinyint", "smallint", "int", "bigint")


def _is_text(dtype: str) -> bool:
    return dtype == "string" or dtype.startswith("varchar") or dtype.startswith("char")


def _rule(name: str, dtype: str) -> Column:
    c = F.col(name)
    if name == "id":
        return (whole_number(c) if _is_text(dtype) else c.cast("bigint")).alias(name)
    if name in ("name", "notes"):
        return (clean_text(c) if _is_text(dtype) else c).alias(name)
    if name in ("category", "region"):
        return title_case(c.cast("string")).alias(name)
    if name == "status":
        return lower_text(c.cast("string")).alias(name)
    if name == "customer_email":
        return valid_email(c.cast("string")).alias(name)
    if name == "value":
        if _is_text(dtype):
            return non_negative_double(c).alias(name)
        v = c.cast("double")
        return F.when(~F.isnan(v) & (v >= 0), v).alias(name)
    if name == "quantity":
        if _is_text(dtype):
            return non_negative_whole(c).alias(name)
        if dtype in _INTEGRAL:
            return F.when(c >= 0, c).alias(name)
        return non_negative_whole(c.cast("string")).alias(name)
    if name == "order_date":
        return as_date(c, dtype).alias(name)
    if name == "created_at":
        return as_timestamp(c, dtype).alias(name)
    return c


def _tasks(spark: SparkSession, count: int) -> int:
    """Tasks that look for copies among ``count`` rows.

    Up to a number that Spark's configuration sets, rows are written straight to
    the files of their tasks. Beyond it, the task that reads a file split holds
    and sorts all its rows, which takes more memory than somewhat larger shares do."""
    tasks = count // ROWS_PER_TASK + 1
    unsorted = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    if unsorted < tasks <= MOST_SHARES * unsorted:
        tasks = unsorted
    return max(spark.sparkContext.defaultParallelism, tasks)


def distinct_rows(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Each row once, nulls being equal.

    Rows are dealt out by their values before they are compared. Few rows have
    copies, so the task that reads a file split would otherwise hold nearly all
    of it, which grows with the files. Given the ``count`` of rows (an upper bound
    will do), there are enough tasks to keep each at ``ROWS_PER_TASK``, or at
    ``MOST_SHARES`` times that in large tables; without it, the session's usual
    number."""
    tasks = [] if count is None else [_tasks(rows.sparkSession, count)]
    return rows.repartition(*tasks, *rows.columns).dropDuplicates()


def to_silver(bronze: DataFrame, ctx: RunContext, keep: tuple[str, ...] = (), rename: dict[str, str] | None = None,
              count: int | None = None) -> DataFrame:
    """Clean a bronze extract into typed silver rows.

    Exact duplicate rows (nulls equal) are kept once, before any cleaning, so
    rows that differ only by padding both survive. Lineage columns from the
    extract (``_source_table``, ``_extracted_at``) carry through, the run id
    becomes the context's and ``_silver_processed_at`` is stamped. Columns in
    ``keep`` (for example a snapshot's ``run_id``) pass through and take part
    in deduplication, which then happens within each of their groups.
    ``rename`` maps source column names onto the names the rules know (for
    example ``customer`` to ``customer_email``), so a differently named
    source gets the same cleaning. ``count`` is for :func:`distinct_rows`.
    """
    deduped = distinct_rows(bronze, count)
    if rename:
        deduped = deduped.withColumnsRenamed(rename)
    types = dict(deduped.dtypes)
    data_cols = [c for c in deduped.columns if c not in LINEAGE and c not in keep and c != SILVER_PROCESSED_AT]
    cols = [F.col(k) for k in keep]
    cols += [_rule(c, types[c]) for c in data_cols]
    cols.append(F.lit(ctx.run_id).alias(RUN_ID))
    cols.append((F.col(SOURCE_TABLE) if SOURCE_TABLE in types else F.lit(None).cast("string")).alias(SOURCE_TABLE))
    cols.append((F.col(EXTRACTED_AT) if EXTRACTED_AT in types else F.lit(None).cast("timestamp")).alias(EXTRACTED_AT))
    cols.append(ctx.now_literal().alias(SILVER_PROCESSED_AT))
    return deduped.select(*cols)


def stamp_extract(df: DataFrame, ctx: RunContext, source_table: str | Column, extracted_at: Column | None = None) -> DataFrame:
    """Add extract lineage: run id, source table name and extraction time."""
    src = F.lit(source_table) if isinstance(source_table, str) else source_table
    at = extracted_at if extracted_at is not None else ctx.now_literal()
    return df.withColumns({RUN_ID: F.lit(ctx.run_id), SOURCE_TABLE: src, EXTRACTED_AT: at})
