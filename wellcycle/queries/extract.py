"""Queries that extract cycles from the source tables and audit the results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellcycle.operators import extract
from wellcycle.plans import extract as jobs
from wellcycle.plans import sync
from wellcycle.queries.common import (
    FEATURE_LIST,
    RUN_DATE,
    history,
    create_empty_store,
    create_store_with_history,
)
from wellcycle.schema import CYCLE_KEY, ID_COLUMNS
from wellcycle.scratch import materialize, new_scratch_path
from wellcycle.sources import listing
from wellcycle.sources.database import SourceTables
from wellcycle.sources.tables import read_table

PREVIOUS_LOAD_DATES = (date(2024, 2, 20), date(2024, 2, 27))


def incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each well's new cycles with a one-week overlap, land them as per-well CSVs and return the landed rows."""
    source = SourceTables.from_parquet(spark, folder)
    stored_objects = read_table(spark, folder, "stored_objects")
    landed_df = jobs.extract_increment(
        source,
        listing.get_last_load_times(stored_objects),
        RUN_DATE,
        new_scratch_path(spark, "landing"),
    )
    return landed_df.selectExpr(*ID_COLUMNS, FEATURE_LIST)


def resume_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Resume an interrupted extract and report whether each well was skipped, extracted or had no rows to extract."""
    source = SourceTables.from_parquet(spark, folder)
    stored_objects = read_table(spark, folder, "stored_objects")
    return jobs.resume_extract(
        source,
        listing.get_last_load_times(stored_objects),
        RUN_DATE,
        new_scratch_path(spark, "landing"),
        stored_objects,
    )


def pull_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each well's date range for the next extract."""
    last_load_times = listing.get_last_load_times(
        read_table(spark, folder, "stored_objects")
    )
    return extract.pull_bounds(
        read_table(spark, folder, "wells"), last_load_times, RUN_DATE
    )


def spud_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each well header's spud date, both parsed and as the day count used as a model feature."""
    return extract.with_spud_days(read_table(spark, folder, "wells").drop("well_name"))


def landed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the per-well files in the history and landing directories."""
    return listing.list_well_files(read_table(spark, folder, "stored_objects"))


def artifact_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the stored snapshots, models, loss curves and recommendations, with metadata parsed from their names."""
    return listing.list_artifacts(read_table(spark, folder, "stored_objects"))


def extract_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per wellbore, the fact rows that an extract filters out and those that its joins drop or duplicate."""
    source = SourceTables.from_parquet(spark, folder)
    return extract.audit_extract(source.facts, source.wells, source.sections)


def missed_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cycles that need a backfill: missing from the history and older than the overlap window."""
    facts = read_table(spark, folder, "cycle_facts")
    wells = read_table(spark, folder, "wells")
    return extract.missed_cycles(
        facts, wells, pull_bounds(spark, folder), history(spark, folder)
    )


def sync_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build a history in three loads, interrupting the last after its first batch of wells and then restarting it."""
    source = SourceTables.from_parquet(spark, folder)
    store = create_empty_store(spark)
    for run_date in PREVIOUS_LOAD_DATES:
        sync.run_daily_load(source, run_date, store)
    bounds = sync.get_load_watermarks(source, RUN_DATE, store)
    # Restrict to wells that have rows, so the first batch is guaranteed to contain some but not all of them.
    pending_wells = extract.wells_with_cycles(source.facts, source.wells, bounds)
    next(
        jobs.land_in_portions(
            source, pending_wells, store.landing, sync.format_load_label(RUN_DATE)
        )
    )
    sync.run_daily_load(source, RUN_DATE, store)
    return store.loads.read()


def backfill_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Fully re-extract the wells in ``missed_cycles`` and return the cycles added to a copy of the history."""
    missed_df = materialize(
        missed_cycles(spark, folder).selectExpr(*CYCLE_KEY, "true AS was_missed"),
        "missed-cycles",
    )
    source = SourceTables.from_parquet(spark, folder)
    store = create_store_with_history(spark, folder)
    added_df = (
        sync.backfill_wells(source, missed_df, RUN_DATE, store)
        .join(missed_df, list(CYCLE_KEY), "left")
        .fillna(False)
    )
    return added_df.selectExpr(
        "uwi", "start_time", "cycle_index", "n_pulled", "was_missed", FEATURE_LIST
    )
