"""Readers for the input tables, each stored as ``<folder>/<name>.parquet`` (a file or a folder of files)."""

from pyspark.sql import DataFrame, SparkSession

from wellcycle.schema import TABLE_SCHEMAS
from wellcycle.session import configure_for_wide_rows

WIDE_TABLES = ("cycle_facts", "cycle_history", "cycle_deltas")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Cycle tables also apply ``configure_for_wide_rows`` to the session."""
    return (
        _configure_for_table(spark, name)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{folder}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, picking up new files as they arrive."""
    reader = _configure_for_table(spark, name).readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a folder or a glob. This glob matches the table whether it is a file or a folder.
    return reader.parquet(f"{folder}/{name}[.]parquet")


def _configure_for_table(spark: SparkSession, name: str) -> SparkSession:
    return configure_for_wide_rows(spark) if name in WIDE_TABLES else spark
