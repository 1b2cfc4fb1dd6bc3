"""Queries that run individual pipeline steps so their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession

from wellcycle.operators import cleaning, epochs, examples, extract, sequences
from wellcycle.plans.prepare import prepare_snapshot
from wellcycle.queries.common import FEATURE_LIST, NOW, RUN_DATE, history, read_records
from wellcycle.schema import ID_COLUMNS, LABEL_COLUMNS, LOSS_METRICS, CONTROL_COLUMNS
from wellcycle.scratch import materialize, new_scratch_path
from wellcycle.sources.database import SourceTables
from wellcycle.sources.listing import get_last_load_times
from wellcycle.sources.tables import read_table


def distinct_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct wells in the source database."""
    return extract.distinct_wells(read_table(spark, folder, "wells"))


def wells_not_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wells that have no file in the landing folder."""
    landed_df = get_last_load_times(
        read_table(spark, folder, "stored_objects"), "landing"
    )
    return extract.wells_not_landed(distinct_wells(spark, folder), landed_df)


def cycle_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project all complete source cycles to the 81-column schema, with no date filter."""
    source = SourceTables.from_parquet(spark, folder)
    wellbores_df = materialize(
        extract.describe_wellbores(source.wells, source.sections), "wellbores"
    )
    cycles_df = extract.project_cycles(
        extract.complete_cycles(source.facts).join(wellbores_df, "wellbore_id")
    )
    return cycles_df.selectExpr("wellbore_id", *ID_COLUMNS, FEATURE_LIST)


def order_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Number each well's history rows in chronological order, including unusable rows."""
    return cleaning.add_cycle_position(
        history(spark, folder).select("row_id", "uwi", "cycle_index", "start_time")
    )


def finite_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each well's examples with non-finite values, which would corrupt training. All counts should be zero."""
    return examples.audit_finite(examples.build_examples(history(spark, folder)))


def min_history_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the settings and labels of the wells with enough examples to be published."""
    eligible_df = examples.build_examples(
        history(spark, folder), CONTROL_COLUMNS, min_steps=examples.MIN_STEPS
    )
    return eligible_df.select(
        "uwi", "step", "num_steps", *CONTROL_COLUMNS, *LABEL_COLUMNS
    )


def decision_point(spark: SparkSession, folder: str) -> DataFrame:
    """Return each well's latest example with all model inputs."""
    return examples.get_latest_examples(history(spark, folder), 1).drop("age")


def snapshot_write(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the daily snapshot, and read it back as one row per step."""
    snapshot = prepare_snapshot(
        history(spark, folder), RUN_DATE, new_scratch_path(spark, "snapshots")
    )
    return sequences.explode_steps(snapshot.sequences.segments.drop("record_id"))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records of the latest archived snapshot, including invalid ones."""
    return sequences.filter_latest_snapshot(read_records(spark, folder)).drop("x", "y")


def loss_history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loss history with each model's epochs numbered consecutively across runs."""
    epochs_df = epochs.number_epochs(read_table(spark, folder, "loss_history"))
    return epochs_df.select(*epochs.EPOCH_KEY, "logged_at", *LOSS_METRICS, "epoch_no")


def history_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minutes since each model's loss history was last updated."""
    return epochs.freshness(read_table(spark, folder, "loss_history"), NOW)
