"""Job parameters: explicit arguments first, then Spark settings
(``spark.strata.param.<name>``), then process defaults set by the caller."""

from __future__ import annotations

from pyspark.sql import SparkSession

_defaults: dict[str, str] = {}


def set_params(**values: str) -> None:
    """Set process-wide defaults for job parameters."""
    _defaults.update({k: str(v) for k, v in values.items()})


def get_param(spark: SparkSession, name: str, given: object = None) -> str:
    if given is not None:
        return str(given)
    value = spark.conf.get(f"spark.strata.param.{name}", None)
    if value is None:
        value = _defaults.get(name)
    if value is None:
        raise ValueError(f"job parameter '{name}' is required")
    return value
