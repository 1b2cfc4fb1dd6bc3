"""Streaming queries that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from wellcycle.queries.common import (
    FEATURE_LIST,
    history,
    network,
    load_response_model,
    create_store_with_history,
)
from wellcycle.schema import CYCLE_KEY, ID_COLUMNS, LABEL_COLUMNS, CONTROL_COLUMNS
from wellcycle.scratch import new_scratch_path
from wellcycle.sources.database import SourceTables
from wellcycle.sources.history import History
from wellcycle.sources.tables import stream_table
from wellcycle.streaming import views
from wellcycle.streaming.cycles import start_cycle_stream, start_file_stream
from wellcycle.streaming.losses import LossMonitor
from wellcycle.streaming.source import start_source_stream, read_streamed_cycles


def _run_delta_stream(
    spark: SparkSession,
    folder: str,
    view: views.MaterializedView,
    base: DataFrame | None,
) -> None:
    history_table = History(spark, new_scratch_path(spark, "history"), base)
    start_cycle_stream(
        stream_table(spark, folder, "cycle_deltas"), history_table, [view]
    ).awaitTermination()


def stream_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the source fact table, land and merge each micro-batch, and return the cycles added to the history."""
    store = create_store_with_history(spark, folder)
    start_source_stream(SourceTables.following(spark, folder), store).awaitTermination()
    return read_streamed_cycles(store).selectExpr(
        *CYCLE_KEY, "n_landed", "first_calc", FEATURE_LIST
    )


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge landed files into a copy of the history as they arrive, and return the added cycles."""
    store = create_store_with_history(spark, folder)
    start_file_stream(
        stream_table(spark, folder, "landed_files"), store
    ).awaitTermination()
    return store.history.streamed.read().selectExpr(
        "file_id", "line_no", *ID_COLUMNS, FEATURE_LIST
    )


def stream_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Update the examples table incrementally, and return the examples that include a streamed cycle."""
    view = views.ExamplesView(spark, new_scratch_path(spark, "examples"))
    _run_delta_stream(spark, folder, view, history(spark, folder))
    streamed = view.read().filter("n_streamed > 0")
    return streamed.select(
        "uwi",
        "step",
        "cycle_index",
        "start_time",
        "n_streamed",
        *CONTROL_COLUMNS,
        *LABEL_COLUMNS
    )


def stream_network_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the history, update the predictions as cycles arrive, and return the new or updated predictions."""
    view = views.NetworkScoresView(
        spark, new_scratch_path(spark, "network-scores"), network(spark, folder)
    )
    history_table = History(
        spark, new_scratch_path(spark, "history"), history(spark, folder)
    )
    view.refresh(history_table)
    start_cycle_stream(
        stream_table(spark, folder, "cycle_deltas"), history_table, [view]
    ).awaitTermination()
    return view.since_streamed().select(
        "uwi", "step", "start_time", *LABEL_COLUMNS, "pred_rate", "pred_speed"
    )


def stream_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a well's recommended settings whenever new cycles arrive for it."""
    view = views.RecommendationsView(
        spark,
        new_scratch_path(spark, "recommendations"),
        load_response_model(spark, folder),
    )
    _run_delta_stream(spark, folder, view, history(spark, folder))
    return view.read()


def stream_daily_production(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily gas and plunger arrivals per well, deduplicating cycles across overlapping extracts."""
    view = views.DailyProductionView(spark, new_scratch_path(spark, "daily-production"))
    _run_delta_stream(spark, folder, view, None)
    return view.read()


def stream_prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the response model's daily errors on incoming cycles, which indicate when it needs refitting."""
    view = views.PredictionsView(
        spark,
        new_scratch_path(spark, "predictions"),
        load_response_model(spark, folder),
    )
    _run_delta_stream(spark, folder, view, history(spark, folder))
    return view.daily_errors()


def stream_loss_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Track each model's latest loss, best checkpoint and diverged runs as its loss history grows."""
    monitor = LossMonitor(spark, new_scratch_path(spark, "loss-monitor"))
    monitor.follow(stream_table(spark, folder, "loss_history")).awaitTermination()
    return monitor.read()
