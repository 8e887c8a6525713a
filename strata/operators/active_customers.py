"""Distinct customers of any period, from one stored summary per day.

Daily counts can't be added up, as a customer may order on several days. The
summaries are HyperLogLog sketches, which can: merged, they stand for the
customers of all their days, in a few kilobytes whatever their number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of a sketch's registers; 2^14 give a standard error of 0.8 %.
SKETCH_SIZE = 14


def daily_customers(silver: DataFrame) -> DataFrame:
    """(order_date, customers): each order date's sketch. A date with no known
    customer has an empty one."""
    known = silver.where(F.col("order_date").isNotNull()).groupBy("order_date")
    return known.agg(F.hll_sketch_agg("customer_email", SKETCH_SIZE).alias("customers"))


def active_customers(daily: DataFrame, periods: tuple[int, ...]) -> DataFrame:
    """(end_date, period_days, customers_estimate) for every date of the
    summaries and every period that ends with it."""
    ends = daily.select(F.col("order_date").alias("end_date"))
    # Each summary goes to all dates whose period it lies in.
    reached = daily.select("customers", "order_date", F.explode(F.array(*map(F.lit, periods))).alias("period_days")).select(
        "customers", "period_days", F.explode(F.sequence("order_date", F.date_add("order_date", F.col("period_days") - 1))).alias("end_date"))
    merged = reached.join(ends, "end_date").groupBy("end_date", "period_days").agg(F.hll_union_agg("customers").alias("all"))
    # A merged sketch is estimated from its registers alone, not from the order of its updates.
    estimate = F.hll_sketch_estimate(F.hll_union("all", "all"))
    return merged.select("end_date", "period_days", estimate.cast("double").alias("customers_estimate"))
