"""strata: a PySpark engine for a bronze, silver and gold sales lake.

It snapshots source tables into dated, versioned Parquet, cleans and validates
them, rolls them up by day, ISO week, month, year, region and category,
ingests CSV uploads of any schema incrementally with per-file quality metrics,
and answers business and pipeline-monitoring reports, all as DataFrame plans.
"""

from .context import RunContext, current_context, use_context

__all__ = ["RunContext", "current_context", "use_context"]
