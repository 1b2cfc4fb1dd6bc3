"""Incrementally sync a store's history from the source, using only the store's own output as state."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcycle.operators.extract import FIRST_DATE, pull_bounds
from wellcycle.plans.extract import PORTIONS, land_pull, merge_pull
from wellcycle.schema import CYCLE_KEY
from wellcycle.sources.database import SourceTables
from wellcycle.sources.history import checksum
from wellcycle.sources.store import Store


def format_load_label(run_date: date) -> str:
    """Return the label under which a daily load is landed and merged."""
    return f"load-{run_date}"


def get_load_watermarks(
    source: SourceTables, run_date: date, store: Store
) -> DataFrame:
    """Return each well's extract date range, starting a week before the last earlier load that added rows for it."""
    nonempty_loads = store.loads.read().filter(
        (F.col("rows_added") > 0) & (F.col("run_date") < run_date)
    )
    return pull_bounds(
        source.wells,
        nonempty_loads.groupBy("uwi").agg(F.max("run_date").alias("last_loaded")),
        run_date,
    )


def run_daily_load(
    source: SourceTables, run_date: date, store: Store, n_batches: int = PORTIONS
) -> DataFrame:
    """Land and merge one day's extract. A restart skips wells that already landed, and a completed load is not rerun.

    Returns per-well load statistics, which are also appended to ``store.loads``: ``start_date``, ``skipped`` (already
    landed), ``rows_pulled``, ``rows_added``, and the post-merge ``history_rows`` and ``last_start``.
    """
    label = format_load_label(run_date)
    if completed_load := store.loads.log.latest(label):
        return store.loads.rows_of([completed_load])
    skipped_df = store.landing.landed_wells(label).withColumn("skipped", F.lit(True))
    bounds = get_load_watermarks(source, run_date, store)
    if not store.landing.is_finished(label):
        land_pull(source, bounds, store.landing, label, n_batches)
    added_df = merge_pull(store, label)
    history_aggs = (
        F.count("*").alias("history_rows"),
        F.max("start_time").alias("last_start"),
    )
    summary_df = bounds.withColumn("run_date", F.lit(run_date))
    for stats_df in (
        skipped_df,
        store.landing.listed_as(label).selectExpr("uwi", "n_rows AS rows_pulled"),
        added_df.groupBy("uwi").agg(F.count("*").alias("rows_added")),
        store.history.read().groupBy("uwi").agg(*history_aggs),
    ):
        summary_df = summary_df.join(stats_df, "uwi", "left")
    return store.loads.append(summary_df.fillna(0).fillna(False), label)


def backfill_wells(
    source: SourceTables,
    wells: DataFrame,
    run_date: date,
    store: Store,
    start_date: date = FIRST_DATE,
    n_batches: int = PORTIONS,
) -> DataFrame:
    """Re-extract the wells in the ``uwi`` column from ``start_date`` and insert the rows missing from the history.

    Only those wells are queried from the source, however many there are. Duplicate and unknown ids are ignored, and an
    interrupted backfill of the same wells is resumed. Returns the inserted rows with ``n_pulled``, the number of rows
    extracted for each cycle.
    """
    bounds = pull_bounds(
        source.wells.join(wells.select("uwi"), "uwi", "left_semi"), None, run_date
    )
    bounds = bounds.withColumn("start_date", F.lit(start_date))
    label = f"backfill-{run_date}"
    land_pull(
        source,
        bounds,
        store.landing,
        label,
        n_batches,
        checksum(bounds, ["uwi", "start_date"]),
        by_name=True,
    )
    added_df = merge_pull(
        store, label, f"{label}-{store.landing.log.require(label).number}"
    )
    pulled_counts = (
        store.landing.landed_as(label, CYCLE_KEY)
        .groupBy(*CYCLE_KEY)
        .agg(F.count("*").alias("n_pulled"))
    )
    return added_df.join(pulled_counts, list(CYCLE_KEY))
