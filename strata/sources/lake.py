"""The snapshot lake: dated, versioned Parquet snapshots per layer and
dataset, each committed by a manifest written last.

Layout under one root (any Hadoop-compatible file system)::

    <root>/<layer>/<dataset>/dt=<date>/run_id=<run>/attempt=<id>/part-*.parquet
    <root>/_manifests/m_layer=<layer>/m_dataset=<dataset>/m_dt=<date>/m_run=<run>/part-*.json

Every attempt at a snapshot writes a folder of its own inside the run's, and
the manifest names the folder that counts. So a rerun that fails leaves the
committed snapshot as it was, and one that succeeds replaces it with its
manifest. Readers only see runs that have a manifest and read the folders it
names; folders of other attempts may be removed at any time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..context import RunContext
from ..operators import snapshots as snap

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("run_id", T.StringType()),
        T.StructField(
            "source",
            T.StructType(
                [
                    T.StructField("database", T.StringType()),
                    T.StructField("schema", T.StringType()),
                    T.StructField("table", T.StringType()),
                    T.StructField("query", T.StringType()),
                ]
            ),
        ),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("row_count", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("destinations", T.ArrayType(T.StringType())),
    ]
)


class Lake:
    """A lake root with bronze, silver and gold layers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempts: dict[str, str] = {}  # this session's last attempt by run folder

    # -------------------------------------------------------------- paths

    def dataset_path(self, layer: str, dataset: str) -> str:
        return f"{self.root}/{layer}/{dataset}"

    def run_path(self, layer: str, dataset: str, day: dt.date, run_id: str) -> str:
        return f"{self.dataset_path(layer, dataset)}/dt={day.isoformat()}/run_id={run_id}"

    # -------------------------------------------------------------- writes

    def write_snapshot(self, df: DataFrame, layer: str, dataset: str, ctx: RunContext) -> int:
        """Write ``df`` as the context run's snapshot and return its row
        count, observed during the write (no second pass)."""
        return self.write_observed(df, layer, dataset, ctx)["rows"]

    def write_observed(self, df: DataFrame, layer: str, dataset: str, ctx: RunContext,
                       metrics: dict[str, Column] | None = None) -> dict[str, int]:
        """Write the run's snapshot and return ``rows`` plus the given
        aggregate ``metrics`` (for example check violations), all observed
        in the same pass as the write."""
        obs = Observation(f"{layer}_{dataset}")
        exprs = [F.count(F.lit(1)).alias("rows")] + [e.alias(k) for k, e in (metrics or {}).items()]
        folder = self.run_path(layer, dataset, ctx.run_date, ctx.run_id)
        attempt = f"{folder}/attempt={uuid.uuid4()}"
        df.observe(obs, *exprs).write.parquet(attempt)
        self._attempts[folder] = attempt
        got = obs.get
        return {k: int(got.get(k) or 0) for k in ["rows", *(metrics or {})]}

    def commit(self, layer: str, dataset: str, ctx: RunContext, columns: list[str] | None, row_count: int,
               source: dict | None = None, destinations: list[str] | None = None) -> None:
        """Write the manifest that makes the run's snapshot visible."""
        self.commit_many(layer, {dataset: (columns, row_count)}, ctx, source)

    def commit_many(self, layer: str, datasets: dict[str, tuple[list[str] | None, int]], ctx: RunContext,
                    source: dict | None = None) -> None:
        """Write the manifests of several datasets of one run in one job;
        each lands in its own manifest folder."""
        src = source or {}
        rows = [
            (
                layer, dataset, ctx.run_date, ctx.run_id,
                (src.get("database"), src.get("schema"), src.get("table"), src.get("query")),
                columns, int(count), ctx.now, [self._attempts[self.run_path(layer, dataset, ctx.run_date, ctx.run_id)]],
            )
            for dataset, (columns, count) in datasets.items()
        ]
        frame = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        # Folder columns duplicate the fields, which stay inside each record.
        folders = frame.withColumns({"m_layer": F.col("layer"), "m_dataset": F.col("dataset"), "m_dt": F.col("dt").cast("string"),
                                     "m_run": F.col("run_id")})
        (
            folders.repartition(len(rows), "m_dataset")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("m_layer", "m_dataset", "m_dt", "m_run")
            .json(f"{self.root}/_manifests")
        )

    # -------------------------------------------------------------- reads

    def manifests(self, layer: str | None = None, dataset: str | None = None) -> DataFrame:
        """The lake's manifests (none if nothing is committed). With a layer and
        dataset only their own folder is listed."""
        path = f"{self.root}/_manifests"
        if layer and dataset:
            path += f"/m_layer={layer}/m_dataset={dataset}"
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").json(path)
        except AnalysisException as exc:
            if not (exc.getCondition() or "").startswith("PATH_NOT_FOUND"):
                raise
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)  # no manifest written yet

    def _read(self, manifests: DataFrame) -> DataFrame:
        """Rows of the snapshots that the manifests name, with ``snapshot_dt``
        and ``run_id`` taken from each file's folder."""
        paths = [p for m in manifests.select("destinations").collect() for p in m["destinations"]]
        if not paths:
            return self.spark.createDataFrame([], "snapshot_dt date, run_id string")
        path = F.col("_metadata.file_path")
        return self.spark.read.parquet(*paths).withColumns(
            {
                "snapshot_dt": F.to_date(F.regexp_extract(path, r"/dt=([^/]+)/", 1)),
                "run_id": F.regexp_extract(path, r"/run_id=([^/]+)/", 1),
            }
        )

    def _newest(self, manifests: DataFrame) -> DataFrame:
        return manifests.orderBy(F.desc("dt"), F.desc_nulls_last("exported_at"), F.desc("run_id")).limit(1)

    def read_latest(self, layer: str, dataset: str) -> DataFrame:
        """The newest committed run of a dataset, or an empty frame."""
        return self._read(self._newest(self.manifests(layer, dataset)))

    def read_as_of(self, layer: str, dataset: str, day: dt.date) -> DataFrame:
        """The newest committed run taken on ``day``; no fallback."""
        return self._read(self._newest(self.manifests(layer, dataset).where(F.col("dt") == F.lit(day))))

    def read_run(self, layer: str, dataset: str, run_id: str | None) -> DataFrame:
        """One committed run by id, searching all dates."""
        return self._read(self.manifests(layer, dataset).where((F.col("run_id") == run_id) & (F.trim("run_id") != "")))

    def read_all_committed(self, layer: str, dataset: str) -> DataFrame:
        """Every committed run of a dataset."""
        return self._read(self.manifests(layer, dataset))

    def read_all_gold(self, datasets: tuple[str, ...] = (
        "gold_daily", "gold_weekly", "gold_monthly", "gold_yearly", "gold_by_region", "gold_by_category",
    )) -> dict[str, DataFrame]:
        """The six gold rollups of one committed run: the newest run that has
        all of them, so a reader never mixes datasets from different runs."""
        run = self.latest_complete_run([("gold", name) for name in datasets])
        return {name: self.read_run("gold", name, run.run_id) for name in datasets} if run else {}

    def latest_complete_run(self, datasets: list[tuple[str, str]]) -> snap.RunRef | None:
        """The newest run that has committed all of the (layer, dataset)
        pairs."""
        wanted = F.array(*(F.lit(f"{layer}/{name}") for layer, name in datasets))
        complete = (
            snap.committed_runs(self.manifests())
            .where(F.array_contains(wanted, F.concat_ws("/", "layer", "dataset")))
            .groupBy("dt", "run_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.max("exported_at").alias("exported_at"))
            .where(F.col("_n") == len(datasets))
            .orderBy(F.col("dt").desc(), F.col("exported_at").desc(), F.col("run_id").desc())
            .first()
        )
        return snap.RunRef(complete["dt"], complete["run_id"]) if complete else None

    def partitions(self, layer: str, dataset: str) -> DataFrame:
        return snap.partition_dates(self.manifests(), layer, dataset)

    def read_uncommitted_run(self, layer: str, dataset: str, ctx: RunContext) -> DataFrame:
        """The context run's own snapshot before its manifest exists (for the
        checks that guard the commit)."""
        return self.spark.read.parquet(self._attempts[self.run_path(layer, dataset, ctx.run_date, ctx.run_id)])

