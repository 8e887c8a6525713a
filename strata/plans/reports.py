"""Business reports over the gold rollups (dashboard KPIs, charts and
tables). Each report is a function from DataFrames to a DataFrame; callers
choose which run's rollups to pass (the latest run, or every run to reproduce
a dashboard without a run filter).

Every limited report sorts on a total order, so its rows are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exact_sum


def kpi_total_revenue(daily: DataFrame) -> DataFrame:
    """Sum of ``total_revenue`` over the daily rollup."""
    return daily.agg(exact_sum("total_revenue").alias("total_revenue"))


def kpi_total_orders(daily: DataFrame) -> DataFrame:
    """Sum of ``order_count`` over the daily rollup."""
    return daily.agg(F.sum("order_count").cast("bigint").alias("total_orders"))


def kpi_avg_order_value(daily: DataFrame) -> DataFrame:
    """Unweighted mean of the daily averages: every day weighs the same."""
    return daily.agg((exact_sum("avg_order_value", scale=12) / F.count("avg_order_value")).alias("avg_order_value"))


def revenue_by_category(by_category: DataFrame, n: int = 50) -> DataFrame:
    """Revenue per (report date, category), largest first, top ``n``."""
    agg = by_category.groupBy("report_date", "category").agg(exact_sum("total_revenue").alias("revenue"))
    return agg.orderBy(F.col("revenue").desc(), F.col("category").asc(), F.col("report_date").desc()).limit(n)


def orders_by_region(by_region: DataFrame, n: int = 20) -> DataFrame:
    """Orders per region, largest first, top ``n``."""
    agg = by_region.groupBy("region").agg(F.sum("order_count").cast("bigint").alias("orders"))
    return agg.orderBy(F.col("orders").desc(), F.col("region").asc()).limit(n)


def revenue_by_region(by_region: DataFrame, n: int = 20) -> DataFrame:
    """Revenue per (report date, region), largest first, top ``n``."""
    agg = by_region.groupBy("report_date", "region").agg(exact_sum("total_revenue").alias("revenue"))
    return agg.orderBy(F.col("revenue").desc(), F.col("region").asc(), F.col("report_date").desc()).limit(n)


def daily_revenue_trend(daily: DataFrame, n: int = 500) -> DataFrame:
    """Revenue per order date for the latest ``n`` dates, oldest first."""
    agg = daily.groupBy("order_date").agg(exact_sum("total_revenue").alias("revenue"))
    return agg.orderBy(F.col("order_date").desc()).limit(n).orderBy("order_date")


def daily_sales_table(daily: DataFrame, n: int = 100) -> DataFrame:
    """The latest ``n`` days of the daily rollup, newest first."""
    cols = ["order_date", "order_count", "total_revenue", "avg_order_value", "total_quantity", "unique_customers", "unique_regions"]
    return daily.select(*cols).orderBy(F.col("order_date").desc()).limit(n)


def recent_daily_revenue(daily: DataFrame, today: dt.date, days: int = 7) -> DataFrame:
    """Days from ``today - days`` onward (no upper bound), oldest first."""
    since = F.date_sub(F.lit(today), days)
    return (
        daily.where(F.col("order_date") >= since)
        .select("order_date", "total_revenue", "order_count")
        .orderBy("order_date")
    )


def weekly_revenue(weekly: DataFrame, n: int = 12) -> DataFrame:
    """The latest ``n`` ISO weeks, newest first."""
    return weekly.select("year_week", "week_start", "total_revenue", "order_count").orderBy(F.col("year_week").desc()).limit(n)


def monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Revenue and orders per month, newest first."""
    return monthly.select("year_month", "month_start", "total_revenue", "order_count").orderBy(F.col("year_month").desc())


def yearly_revenue(yearly: DataFrame) -> DataFrame:
    """Revenue, orders and average per year, newest first."""
    return yearly.select("year", "total_revenue", "order_count", "avg_order_value").orderBy(F.col("year").desc())


def top_categories(by_category: DataFrame) -> DataFrame:
    """Revenue per category across report dates, largest first."""
    agg = by_category.groupBy("category").agg(exact_sum("total_revenue").alias("revenue"))
    return agg.orderBy(F.col("revenue").desc(), F.col("category").asc())


def order_status_mix(silver: DataFrame) -> DataFrame:
    """Orders per cleaned status; null status is its own row."""
    return silver.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def kpis_over_runs(daily_by_run: DataFrame, runs: int) -> DataFrame:
    """Headline KPIs summed over the daily rollups of many runs (a row
    present in k runs counts k times)."""
    return daily_by_run.agg(
        F.lit(runs).cast("bigint").alias("runs"),
        exact_sum("total_revenue").alias("total_revenue"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("total_orders"),
    )


def grain_totals(bundle: dict[str, DataFrame]) -> DataFrame:
    """Totals of orders, revenue and quantity per time grain; all four rows
    of a consistent run are equal."""
    parts = []
    for grain, name in (("daily", "gold_daily"), ("weekly", "gold_weekly"), ("monthly", "gold_monthly"), ("yearly", "gold_yearly")):
        parts.append(
            bundle[name].agg(
                F.lit(grain).alias("grain"),
                F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
                F.coalesce(exact_sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
                F.coalesce(F.sum("total_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def headline_kpis(daily: DataFrame, run_id: str) -> DataFrame:
    """The three headline KPIs of one run's daily rollup in one row."""
    return daily.agg(
        F.lit(run_id).alias("run_id"), exact_sum("total_revenue").alias("total_revenue"),
        F.coalesce(F.sum("order_count"), F.lit(0)).alias("total_orders"),
        (exact_sum("avg_order_value", 12) / F.count("avg_order_value")).alias("avg_order_value"))
