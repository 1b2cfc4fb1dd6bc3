"""Queries that create, validate and read sequence snapshots."""

from pyspark.sql import DataFrame, SparkSession

from wellcycle.operators import sequences
from wellcycle.plans import prepare
from wellcycle.queries.common import RUN_DATE, history, read_records
from wellcycle.scratch import new_scratch_path


def prepare_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily snapshot and summarize its contents per well."""
    snapshot = prepare.prepare_snapshot(
        history(spark, folder), RUN_DATE, new_scratch_path(spark, "snapshots")
    )
    return prepare.describe_snapshot(snapshot)


def snapshot_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the shape and values of every archived record, and return its status."""
    return sequences.audit_records(read_records(spark, folder))


def snapshot_read(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the valid records of all snapshots into one row per step."""
    return sequences.explode_steps(
        sequences.filter_valid_records(read_records(spark, folder))
    )


def snapshot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot's size and the number of wells added and dropped since the previous one."""
    return sequences.summarize_snapshots(read_records(spark, folder))


def latest_snapshot_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the valid records of the latest snapshot, holding out the first 10% for validation."""
    valid_df = sequences.filter_valid_records(
        sequences.filter_latest_snapshot(read_records(spark, folder))
    )
    return sequences.split_records(valid_df).drop("split_position")


def left_pad_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch the latest snapshot in groups of four wells, left-padded with zeros for trainers that need equal lengths."""
    return sequences.left_pad_batches(
        sequences.filter_latest_snapshot(read_records(spark, folder))
    )
