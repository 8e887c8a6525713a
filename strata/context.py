"""Run context and session helpers.

Every job receives one immutable :class:`RunContext`. No operator reads the
clock or makes a run id itself, so a job replayed with the same context writes
the same rows to the same places.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc

# Spark settings a caller may use to pin the context of a job submitted with
# ``--conf``; unset keys fall back to the process default or a fresh run.
CONF_RUN_ID = "spark.strata.run.id"
CONF_RUN_NOW = "spark.strata.run.now"
CONF_RUN_DATE = "spark.strata.run.date"
CONF_WORK_ROOT = "spark.strata.work.root"


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one pipeline run.

    ``now`` is a UTC instant; ``run_date`` is the calendar date that names the
    run's snapshots (``dt=``) and stamps ``report_date``.
    """

    run_id: str
    now: dt.datetime
    run_date: dt.date

    @staticmethod
    def fresh(zone: dt.tzinfo = UTC) -> "RunContext":
        now = dt.datetime.now(UTC)
        return RunContext(str(uuid.uuid4()), now, now.astimezone(zone).date())

    @staticmethod
    def of(run_id: str, now: str | dt.datetime, run_date: str | dt.date | None = None) -> "RunContext":
        if isinstance(now, str):
            now = dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
        if now.tzinfo is None:
            now = now.replace(tzinfo=UTC)
        now = now.astimezone(UTC)
        if run_date is None:
            run_date = now.date()
        elif isinstance(run_date, str):
            run_date = dt.date.fromisoformat(run_date)
        return RunContext(run_id, now, run_date)

    def now_literal(self):
        """A timestamp literal for ``now`` that is independent of the session
        time zone."""
        from pyspark.sql import functions as F

        return F.to_timestamp(F.lit(self.now.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"))


_default_context: RunContext | None = None


def use_context(ctx: RunContext | None) -> None:
    """Set the context that jobs use when the caller passes none."""
    global _default_context
    _default_context = ctx


def current_context(spark: SparkSession | None = None) -> RunContext:
    """The context for a job: Spark settings first, then the process default,
    else a fresh run."""
    if spark is not None:
        conf = spark.conf
        run_id = conf.get(CONF_RUN_ID, None)
        now = conf.get(CONF_RUN_NOW, None)
        if run_id and now:
            return RunContext.of(run_id, now, conf.get(CONF_RUN_DATE, None))
    if _default_context is not None:
        return _default_context
    return RunContext.fresh()


def work_root(spark: SparkSession) -> str:
    """Shared folder for lakes, serving tables and checkpoints of jobs that
    are not given one.

    Order: ``spark.strata.work.root``, then the cluster's
    ``spark.checkpoint.dir``. Only a local-mode session with neither gets a
    fresh private folder, which is also registered as its checkpoint dir.
    """
    conf = spark.conf
    root = conf.get(CONF_WORK_ROOT, None)
    if root:
        return root.rstrip("/")
    ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    conf.set(CONF_WORK_ROOT, root)
    return root


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the session has a reliable checkpoint folder and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(work_root(spark), "checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the session's reliable checkpoint folder and
    return the checkpointed frame, cutting its lineage so a lost executor
    does not recompute it. Writing the checkpoint runs the last stage again
    unless its output is kept, so it is kept (spilling to disk) until the
    checkpoint is written."""
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
