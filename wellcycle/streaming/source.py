"""Stream facts from the source as they are calculated, instead of running a daily extract with a lookback window."""

import hashlib
import json
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellcycle.functions.dates import start_of_day
from wellcycle.functions.numeric import nan_to_null
from wellcycle.operators.cleaning import map_features
from wellcycle.operators.extract import (
    FIRST_DATE,
    complete_cycles,
    describe_wellbores,
    is_among,
    project_cycles,
)
from wellcycle.plans.extract import LINE_ORDER
from wellcycle.schema import CYCLE_KEY
from wellcycle.scratch import materialize, scratch_scope
from wellcycle.sources.database import SourceTables
from wellcycle.sources.history import VALUE_ORDER
from wellcycle.sources.store import Store
from wellcycle.streaming.cycles import merge_batch, start_stream
from wellcycle.streaming.views import MaterializedView

# Streamed facts use their calculation time as landed_at, so deduplication does not depend on delivery order.
EARLIEST_CALCULATION_ORDER = ("landed_at", *VALUE_ORDER)


def build_stream_name(well_ids: Collection[str] | None = None) -> str:
    """Return the checkpoint and extract name for these wells. A different set must restart from the oldest facts."""
    if well_ids is None:
        return "source"
    return f"source-{hashlib.sha256(json.dumps(sorted(set(well_ids))).encode()).hexdigest()[:16]}"


def start_source_stream(
    source: SourceTables,
    store: Store,
    well_ids: Collection[str] | None = None,
    views: Sequence[MaterializedView] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Merge and land each micro-batch of the source's fact stream, for ``well_ids`` or for all wells.

    The well filter is pushed down to the source. Well headers and sections are snapshotted at startup. Late facts are
    never dropped: the history keeps each cycle's earliest calculation, regardless of when it arrives.

    A batch is written to the landing zone last, after the history and the ``views`` are updated. On replay, a batch
    that has already landed is skipped without being read; otherwise only the missing writes are applied.
    """
    stream_name, facts_df, wells_df = (
        build_stream_name(well_ids),
        complete_cycles(source.facts),
        source.wells,
    )
    if well_ids is not None:
        well_ids_df = store.spark.createDataFrame(
            pa.table({"uwi": pa.array(well_ids, pa.string())})
        )
        wells_df = wells_df.join(well_ids_df, "uwi", "left_semi")
        facts_df = facts_df.filter(
            is_among(
                wellbore_id
                for (wellbore_id,) in wells_df.select("wellbore_id")
                .distinct()
                .collect()
            )
        )
    wellbores_df = materialize(
        describe_wellbores(wells_df, source.sections), "wellbores"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (last_commit := store.landing.log.latest(stream_name)) and last_commit.facts[
            "stream_batch"
        ] >= batch_id:
            return
        with scratch_scope(store.spark):
            extra_exprs = (
                "date_calc AS landed_at",
                "monotonically_increasing_id() AS copy",
            )
            cycles_df = materialize(
                _normalize_missing_values(
                    project_cycles(
                        batch_df.join(wellbores_df, "wellbore_id"), *extra_exprs
                    )
                ),
                "matches",
            )
            merge_batch(
                cycles_df,
                store.history,
                views,
                f"{stream_name}-{batch_id}",
                EARLIEST_CALCULATION_ORDER,
                staged=True,
            )
            store.landing.land(
                cycles_df,
                stream_name,
                LINE_ORDER,
                continues=True,
                stream_batch=batch_id,
            )

    filtered_facts_df = facts_df.filter(
        f"date_calc >= {start_of_day(repr(str(FIRST_DATE)))}"
    )
    return start_stream(
        filtered_facts_df,
        f"{store.history.root}/checkpoints/{stream_name}",
        process_batch,
        interval,
    )


def read_streamed_cycles(
    store: Store, well_ids: Collection[str] | None = None
) -> DataFrame:
    """Return the cycles landed by ``start_source_stream``, with ``first_calc`` and the row count ``n_landed``."""
    landed_df = store.landing.landed_as(build_stream_name(well_ids), CYCLE_KEY)
    counts_df = landed_df.groupBy(*CYCLE_KEY).agg(F.count("*").alias("n_landed"))
    return (
        store.history.streamed.read()
        .withColumnRenamed("landed_at", "first_calc")
        .join(counts_df, list(CYCLE_KEY))
    )


def _normalize_missing_values(cycles_df: DataFrame) -> DataFrame:
    """Convert NaN features and empty well names to null, to match the empty fields they become in CSV."""
    return map_features(cycles_df, nan_to_null).withColumn(
        "well_name", F.nullif("well_name", F.lit(""))
    )
