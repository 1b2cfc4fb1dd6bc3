"""File store listings (``object_key``, ``modified_at``, ``size_bytes``) and metadata parsed from object keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcycle.files import HadoopFileSystem
from wellcycle.functions.dates import parse_date_prefix
from wellcycle.functions.names import (
    base_name,
    is_valid_well_id,
    parse_parameter_count,
    parse_record_count,
    parse_well_id_from_path,
)

ARTIFACT_KINDS = ("snapshots", "models", "loss_curves", "recommendations")
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def list_store(spark: SparkSession, root: str) -> DataFrame:
    """List the non-empty files under ``root``, with relative keys and UTC timestamps. File contents are not read."""
    prefix = HadoopFileSystem(spark, root).qualified(root)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    return files.selectExpr(
        f"substring(path, {len(prefix) + 2}) AS object_key",
        "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz)) AS modified_at",
        "length AS size_bytes",
    )


def list_partition_files(
    spark: SparkSession, root: str, partition_schema: str
) -> DataFrame:
    """List the files of a partitioned table, with their ``FILE_SCHEMA`` metadata columns and partition values."""
    return (
        spark.read.format("binaryFile")
        .schema(f"{FILE_SCHEMA}, {partition_schema}")
        .load(root)
        .drop("content")
    )


def get_last_load_times(listing: DataFrame, folder: str = "history") -> DataFrame:
    """Return the latest modification time of ``<folder>/<uwi>.csv`` for each ``uwi``, as ``last_loaded``."""
    files = listing.filter(
        F.col("object_key").startswith(f"{folder}/")
        & F.col("object_key").endswith(".csv")
    )
    uwi = F.expr(
        f"substring(left(object_key, length(object_key) - 4), {len(folder) + 2})"
    ).alias("uwi")
    return files.groupBy(uwi).agg(F.max("modified_at").alias("last_loaded"))


def list_well_files(listing: DataFrame) -> DataFrame:
    """List the latest version of each per-well file in the history and landing folders, with its version count."""
    files = listing.filter(r"object_key RLIKE r'^(history|landing)/[^/]+[.]csv\z'")
    versions = files.groupBy("object_key", "modified_at").agg(
        F.max("size_bytes").alias("size_bytes")
    )
    latest_versions = versions.groupBy("object_key").agg(
        F.count("*").alias("n_versions"),
        F.max("modified_at").alias("modified_at"),
        F.max_by("size_bytes", "modified_at").alias("size_bytes"),
    )
    uwi = parse_well_id_from_path("object_key")
    return latest_versions.selectExpr(
        "substring_index(object_key, '/', 1) AS folder",
        f"{uwi} AS uwi",
        f"{is_valid_well_id(uwi)} AS is_well_id",
        "n_versions",
        "modified_at",
        "size_bytes",
    )


def list_artifacts(listing: DataFrame) -> DataFrame:
    """List snapshots, models, loss curves and recommendations, flagging the latest of each kind by name and by time."""
    artifacts = listing.filter(f"object_key RLIKE '^({'|'.join(ARTIFACT_KINDS)})/'")
    kind = F.substring_index("object_key", "/", 1).alias("kind")
    keys = artifacts.groupBy("object_key", kind).agg(
        F.max("modified_at").alias("modified_at")
    )
    latest_by_kind = artifacts.groupBy(kind).agg(
        F.max("object_key").alias("last_key"),
        F.max(F.struct("modified_at", "object_key"))["object_key"].alias("newest_key"),
    )
    file_name = base_name("object_key")
    # Safe to broadcast: one row per kind, so at most four rows.
    return keys.join(F.broadcast(latest_by_kind), "kind").selectExpr(
        "object_key",
        "kind",
        f"{parse_date_prefix(file_name)} AS artifact_date",
        f"{parse_record_count(file_name)} AS n_records",
        f"{parse_parameter_count(file_name)} AS n_parameters",
        "modified_at",
        "object_key = last_key AS is_last_by_name",
        "object_key = newest_key AS is_newest",
    )
