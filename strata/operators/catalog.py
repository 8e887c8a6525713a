"""The lake's object catalogue and layer inventory, derived from an object
listing (``bucket_name, object_key, object_size_bytes, last_modified``)."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Layer and dataset pairs a complete lake holds.
EXPECTED_DATASETS = (
    ("bronze", "demo"),
    ("silver", "demo"),
    ("silver", "csv_upload"),
    ("gold", "gold_daily"),
    ("gold", "gold_weekly"),
    ("gold", "gold_monthly"),
    ("gold", "gold_yearly"),
    ("gold", "gold_by_region"),
    ("gold", "gold_by_category"),
)

# A snapshot data file: '<dataset>/dt=<date>/run_id=<id>/<file>', with a folder
# for the attempt where the lake writes one.
_DATA_FILE = r"^[^/]+/dt=[^/]+/run_id=[^/]+/(attempt=[^/]+/)?[^/]+$"
# Any path segment that is hidden or temporary ('_temporary', '.crc', ...).
_HIDDEN_SEGMENT = r"(^|/)[_.]"


def _partition_map(key: Column) -> Column:
    """Map of every 'k=v' folder segment of a key (split at the first '='); a
    key repeated in one path keeps its last value."""
    segs = F.split(key, "/")
    dirs = F.slice(segs, 1, F.greatest(F.size(segs) - 1, F.lit(0)))
    kv = F.filter(dirs, lambda s: F.instr(s, "=") > 0)
    entries = F.transform(
        kv, lambda s: F.struct(F.substring_index(s, "=", 1).alias("k"), F.substring(s, F.instr(s, "=") + 1, 1 << 30).alias("v"))
    )
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, 1 << 30), lambda x: x["k"] == e["k"]))
    return F.map_from_entries(last)


def catalog_listing(listing: DataFrame) -> DataFrame:
    """One row per listed object: dataset (first key segment), layer, format
    (lower-case text after the file name's last '.'), size, time and
    partition values."""
    key = F.col("object_key")
    file_name = F.element_at(F.split(key, "/"), -1)
    ext = F.when(F.instr(file_name, ".") > 0, F.lower(F.substring_index(file_name, ".", -1))).otherwise(F.lit(""))
    return listing.select(
        F.substring_index(key, "/", 1).alias("dataset_name"),
        F.col("bucket_name").alias("storage_layer"),
        "bucket_name",
        "object_key",
        ext.alias("object_format"),
        "object_size_bytes",
        F.col("last_modified").alias("event_time"),
        _partition_map(key).alias("partition_values"),
        *(["checksum_sha256"] if "checksum_sha256" in listing.columns else []),
    )


def list_lake_objects(spark: SparkSession, lake_root: str, layers: tuple[str, ...] = ("bronze", "silver", "gold"),
                      checksums: bool = True) -> DataFrame:
    """Listing of a lake folder with one subfolder per layer, plus the
    SHA-256 of each file's bytes. With ``checksums`` false the checksum is
    null and only file metadata is read (the scan prunes the bytes), which
    keeps a catalogue of a very large lake cheap."""
    frames = []
    for layer in layers:
        base = f"{lake_root.rstrip('/')}/{layer}"
        try:
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
        except AnalysisException as exc:
            if not (exc.getCondition() or "").startswith("PATH_NOT_FOUND"):
                raise
            continue  # a layer that does not exist yet
        local = base.split("://", 1)[-1]
        rel = F.regexp_replace(F.col("path"), "^.*?" + re.escape(local) + "/", "")
        frames.append(
            files.select(
                F.lit(layer).alias("bucket_name"),
                rel.alias("object_key"),
                F.col("length").alias("object_size_bytes"),
                F.col("modificationTime").alias("last_modified"),
                (F.sha2(F.col("content"), 256) if checksums else F.lit(None).cast("string")).alias("checksum_sha256"),
            )
        )
    if not frames:
        return spark.createDataFrame(
            [], "bucket_name string, object_key string, object_size_bytes bigint, last_modified timestamp, checksum_sha256 string"
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def layer_inventory(listing: DataFrame, expected: tuple[tuple[str, str], ...] = EXPECTED_DATASETS) -> DataFrame:
    """Per expected (layer, dataset): whether it has data files, and their
    count, bytes and distinct runs. Manifests, temporary files, checksums and
    files outside a run folder do not count."""
    key = F.col("object_key")
    files = listing.where(key.rlike(_DATA_FILE) & ~key.rlike(_HIDDEN_SEGMENT)).select(
        F.col("bucket_name").alias("storage_layer"),
        F.substring_index(key, "/", 1).alias("dataset"),
        F.regexp_extract(key, r"/run_id=([^/]+)/", 1).alias("run"),
        F.col("object_size_bytes"),
    )
    stats = files.groupBy("storage_layer", "dataset").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("object_size_bytes").alias("total_bytes"),
        F.count_distinct("run").alias("run_count"),
    )
    spark = listing.sparkSession
    pairs = spark.createDataFrame(list(expected), "storage_layer string, dataset string")
    joined = pairs.join(stats, ["storage_layer", "dataset"], "left")
    return joined.select(
        "storage_layer",
        "dataset",
        (F.coalesce(F.col("file_count"), F.lit(0)) > 0).alias("exists"),
        F.coalesce(F.col("file_count"), F.lit(0)).cast("bigint").alias("file_count"),
        F.coalesce(F.col("total_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.coalesce(F.col("run_count"), F.lit(0)).cast("bigint").alias("run_count"),
    )


def catalog_objects(spark: SparkSession, lake_root: str, checksums: bool = True) -> DataFrame:
    """Catalogue of a lake folder: one row per file with dataset, layer,
    format, size, time, partition values and the SHA-256 of its bytes (null
    with ``checksums`` false)."""
    return catalog_listing(list_lake_objects(spark, lake_root, checksums=checksums))


def orphan_objects(listing: DataFrame) -> DataFrame:
    """Objects that no committed snapshot needs: 'temporary' ones in a
    ``_temporary`` folder, and 'uncommitted' ones in a run folder without a
    manifest of its own. Files outside run folders are nobody's leftovers."""
    key = F.col("object_key")
    folder = F.regexp_extract(key, r"(?s)^((?:.*?/)??run_id=[^/]*)/", 1)
    objects = listing.withColumn("_folder", F.when(folder != "", folder))
    manifest = key == F.concat("_folder", F.lit("/_manifest.json"))
    committed = objects.where(manifest).select("bucket_name", "_folder", F.lit(True).alias("_committed")).distinct()
    reason = F.when(key.rlike(r"(?s)(^|/)_temporary/"), "temporary").when(
        F.col("_folder").isNotNull() & F.col("_committed").isNull(), "uncommitted")
    return objects.join(committed, ["bucket_name", "_folder"], "left").withColumn("reason", reason).where("reason IS NOT NULL").select(
        "bucket_name", "object_key", "reason", "object_size_bytes", "last_modified")
