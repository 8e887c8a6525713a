"""Silver to gold: the six sales rollups.

Every rollup computes the same base measures from one revenue expression.
Time grains drop rows without an order date; the region and category rollups
keep them and drop rows without their own key. Distinct counts are exact and
computed per group, never summed from finer grains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..context import RunContext
from ..functions import exact_sum, iso_year_week, month_start, week_start, year_month

RUN_ID = "_pipeline_run_id"
GOLD_PROCESSED_AT = "_gold_processed_at"

GOLD_DATASETS = ("gold_daily", "gold_weekly", "gold_monthly", "gold_yearly", "gold_by_region", "gold_by_category")

# Key columns of each rollup, in output order.
GOLD_KEYS = {
    "gold_daily": ("order_date",),
    "gold_weekly": ("year_week", "week_start"),
    "gold_monthly": ("year_month", "month_start"),
    "gold_yearly": ("year",),
    "gold_by_region": ("region",),
    "gold_by_category": ("category",),
}

_REVENUE = "_revenue"
_QTY = "_quantity"


def revenue_expr(columns: list[str]) -> Column:
    """Revenue per row, chosen by schema: ``value``; else ``unit_price x
    quantity``; else ``unit_price``; else 0. Null inputs count as 0."""
    if "value" in columns:
        return F.coalesce(F.col("value").cast("double"), F.lit(0.0))
    if "unit_price" in columns and "quantity" in columns:
        return F.coalesce(F.col("unit_price").cast("double"), F.lit(0.0)) * F.coalesce(
            F.col("quantity").cast("double"), F.lit(0.0)
        )
    if "unit_price" in columns:
        return F.coalesce(F.col("unit_price").cast("double"), F.lit(0.0))
    return F.lit(0.0)


def order_date_expr(columns: list[str], ctx: RunContext) -> Column:
    """Order date chosen by schema: ``order_date``; else the date of
    ``created_at``; else the run date."""
    if "order_date" in columns:
        return F.col("order_date")
    if "created_at" in columns:
        return F.to_date(F.col("created_at"))
    return F.lit(ctx.run_date)


def with_measures(silver: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver plus the per-row revenue, quantity (null as 0) and order date."""
    cols = silver.columns
    qty = F.coalesce(F.col("quantity").cast("bigint"), F.lit(0).cast("bigint")) if "quantity" in cols else F.lit(0).cast("bigint")
    return silver.withColumns(
        {_REVENUE: revenue_expr(cols), _QTY: qty, "order_date": order_date_expr(cols, ctx)}
    )


def _base(count_col: Column | None = None) -> list[Column]:
    n = F.count(F.lit(1))
    revenue = exact_sum(F.col(_REVENUE))
    return [
        (count_col if count_col is not None else n).alias("order_count"),
        revenue.alias("total_revenue"),
        (revenue / n).alias("avg_order_value"),
        F.sum(_QTY).cast("bigint").alias("total_quantity"),
    ]


def _distinct(columns: list[str]) -> list[Column]:
    out = []
    for src, name in (("customer_email", "unique_customers"), ("region", "unique_regions"), ("category", "unique_categories")):
        out.append((F.count_distinct(F.col(src)) if src in columns else F.lit(0)).cast("bigint").alias(name))
    return out


def _stamp(df: DataFrame, ctx: RunContext) -> DataFrame:
    return df.withColumns({RUN_ID: F.lit(ctx.run_id), GOLD_PROCESSED_AT: ctx.now_literal()})


def _time_rollup(measured: DataFrame, ctx: RunContext, keys: dict[str, Column], by: tuple[str, ...] = ()) -> DataFrame:
    cols = measured.columns
    dated = measured.where(F.col("order_date").isNotNull())
    grouped = dated.groupBy(*[F.col(b) for b in by], *[e.alias(k) for k, e in keys.items()])
    return _stamp(grouped.agg(*_base(), *_distinct(cols)), ctx)


def row_keys(name: str) -> dict[str, Column]:
    """The key columns of a rollup, from a row with its order date."""
    d = F.col("order_date")
    return {
        "gold_daily": lambda: {"order_date": d},
        "gold_weekly": lambda: {"year_week": iso_year_week(d), "week_start": week_start(d)},
        "gold_monthly": lambda: {"year_month": year_month(d), "month_start": month_start(d)},
        "gold_yearly": lambda: {"year": F.year(d)},
        "gold_by_region": lambda: {"region": F.col("region")},
        "gold_by_category": lambda: {"category": F.col("category")},
    }[name]()


def gold_daily(measured: DataFrame, ctx: RunContext, by: tuple[str, ...] = ()) -> DataFrame:
    """Base and distinct measures per order date. ``by`` adds leading group
    columns (for example a snapshot's run id)."""
    return _time_rollup(measured, ctx, row_keys("gold_daily"), by)


def gold_weekly(measured: DataFrame, ctx: RunContext, by: tuple[str, ...] = ()) -> DataFrame:
    """Per ISO week: label 'YYYY-Www' and the week's Monday."""
    return _time_rollup(measured, ctx, row_keys("gold_weekly"), by)


def gold_monthly(measured: DataFrame, ctx: RunContext, by: tuple[str, ...] = ()) -> DataFrame:
    return _time_rollup(measured, ctx, row_keys("gold_monthly"), by)


def gold_yearly(measured: DataFrame, ctx: RunContext, by: tuple[str, ...] = ()) -> DataFrame:
    """Per calendar year (2024-12-30 is in 2024, whatever its ISO week)."""
    return _time_rollup(measured, ctx, row_keys("gold_yearly"), by)


def _keyed_rollup(measured: DataFrame, ctx: RunContext, key: str, count_col: Column | None,
                  by: tuple[str, ...] = ()) -> DataFrame:
    if key not in measured.columns:
        schema = f"{key} string, order_count bigint, total_revenue double, avg_order_value double, total_quantity bigint"
        empty = measured.sparkSession.createDataFrame([], schema)
        return _stamp(empty.withColumn("report_date", F.lit(ctx.run_date)), ctx)
    agg = measured.where(F.col(key).isNotNull()).groupBy(*by, key).agg(*_base(count_col))
    return _stamp(agg.withColumn("report_date", F.lit(ctx.run_date)), ctx)


def gold_by_region(measured: DataFrame, ctx: RunContext, by: tuple[str, ...] = ()) -> DataFrame:
    """Base measures per region over all dates, stamped with the run date."""
    return _keyed_rollup(measured, ctx, "region", None, by)


def gold_by_category(measured: DataFrame, ctx: RunContext, by: tuple[str, ...] = ()) -> DataFrame:
    """As :func:`gold_by_region` per category, but ``order_count`` counts only
    rows with an id (all rows when there is no id column); the average still
    divides by all rows."""
    count_col = F.count(F.col("id")) if "id" in measured.columns else None
    return _keyed_rollup(measured, ctx, "category", count_col, by)


# The rollups of one run, by dataset name.
ROLLUPS = {
    "gold_daily": gold_daily,
    "gold_weekly": gold_weekly,
    "gold_monthly": gold_monthly,
    "gold_yearly": gold_yearly,
    "gold_by_region": gold_by_region,
    "gold_by_category": gold_by_category,
}


def build_gold(silver: DataFrame, ctx: RunContext, names: tuple[str, ...] = tuple(ROLLUPS),
               by: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The rollups of one silver snapshot, all six unless some are named.
    ``by`` adds leading group columns, to roll up several snapshots at once."""
    m = with_measures(silver, ctx)
    return {name: ROLLUPS[name](m, ctx, by) for name in names}
