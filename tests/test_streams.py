"""Tests that streams produce the same tables regardless of micro-batch boundaries, failures and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand, fleet
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb
from wellcycle.operators.examples import build_examples
from wellcycle.operators.sequences import SEGMENT_STEPS_CONF_KEY
from wellcycle.queries import common, streams_sql
from wellcycle.schema import ID_COLUMNS
from wellcycle.sources import landed
from wellcycle.sources.history import History
from wellcycle.sources.store import Store
from wellcycle.sources.tables import read_table, stream_table
from wellcycle.streaming import views
from wellcycle.streaming.cycles import start_cycle_stream, start_file_stream
from wellcycle.streaming.losses import LossMonitor


def append_parquet_file(base_dir, table_name, rows):
    table_path = base_dir / f"{table_name}.parquet"
    table_path.mkdir(exist_ok=True)
    pq.write_table(
        fleet.to_arrow(table_name, rows),
        table_path / f"{len(list(table_path.iterdir()))}.parquet",
    )


def test_views_handle_out_of_order_batches_and_recover_from_crash(
    spark, odd_tables, odd_folder, tmp_path, monkeypatch
):
    model = common.load_response_model(spark, odd_folder)
    history = History(
        spark, str(tmp_path / "history"), common.history(spark, odd_folder)
    )
    examples = views.ExamplesView(spark, str(tmp_path / "examples"))
    recommendations = views.RecommendationsView(spark, str(tmp_path / "advice"), model)
    predictions = views.PredictionsView(spark, str(tmp_path / "predictions"), model)

    def run_stream():
        stream_df = stream_table(
            spark, str(tmp_path), "cycle_deltas", files_per_batch=1
        )
        start_cycle_stream(
            stream_df, history, [examples, recommendations, predictions]
        ).awaitTermination()

    deltas = odd_tables["cycle_deltas"]
    append_parquet_file(tmp_path, "cycle_deltas", deltas[180:])
    run_stream()
    append_parquet_file(tmp_path, "cycle_deltas", deltas[90:200])
    append_parquet_file(tmp_path, "cycle_deltas", deltas[:90])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(recommendations, "update", lambda *_: 1 / 0)
        run_stream()
    run_stream()

    assert_matches_sql(
        recommendations.read(), odd_folder, streams_sql.STREAM_RECOMMENDATIONS
    )
    assert_matches_sql(
        predictions.daily_errors(), odd_folder, streams_sql.STREAM_PREDICTION_ERRORS
    )
    expected_examples = run_duckdb(odd_folder, streams_sql.STREAM_EXAMPLES)
    assert_same_rows(
        examples.read()
        .filter("n_streamed > 0")
        .select(*expected_examples.schema.names),
        expected_examples,
    )
    assert_same_rows(examples.read().drop("n_streamed"), build_examples(history.read()))


def test_invalid_duplicate_with_earlier_arrival_retracts_view_rows(
    spark, odd_folder, tmp_path
):
    stored_df = fleet.make_df(
        spark, "cycle_history", [fleet.make_cycle("w", i) for i in range(4)]
    )
    history = History(spark, str(tmp_path / "history"), stored_df)
    model = common.load_response_model(spark, odd_folder)
    downstream_views = [
        views.ExamplesView(spark, str(tmp_path / "examples")),
        views.RecommendationsView(spark, str(tmp_path / "advice"), model),
        views.PredictionsView(spark, str(tmp_path / "predictions"), model),
    ]
    for row, expected_counts in (
        (fleet.make_cycle("w", 4), [3, 1, 1]),
        (fleet.make_cycle("w", 4, plunger_speed=0.0, row_id=0), [2, 0, 0]),
    ):
        append_parquet_file(
            tmp_path, "cycle_deltas", [row | {"landed_at": fleet.START_TIME}]
        )
        start_cycle_stream(
            stream_table(spark, str(tmp_path), "cycle_deltas"),
            history,
            downstream_views,
        ).awaitTermination()
        assert [view.read().count() for view in downstream_views] == expected_counts


def test_refresh_picks_up_later_merge_when_initial_refresh_crashes_after_write(
    spark, tmp_path, monkeypatch
):
    history = History(spark, str(tmp_path / "history"))
    view = views.ExamplesView(spark, str(tmp_path / "examples"))
    history.load(
        fleet.make_df(
            spark,
            "cycle_history",
            [fleet.make_cycle("w", index) for index in (0, 2, 3, 4)],
        )
    )
    original_update = view.update
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(view, "update", lambda *args: original_update(*args) or 1 / 0)
        view.refresh(history)
    history.merge(
        fleet.make_df(spark, "cycle_history", [fleet.make_cycle("w", 1)]), "backfill"
    )
    view.refresh(history)
    assert sorted(view.read().select("step", "cycle_index").collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_daily_production_updates_past_days_with_late_data(
    spark, odd_tables, odd_folder, tmp_path
):
    history = History(spark, str(tmp_path / "history"))
    daily_view = views.DailyProductionView(spark, str(tmp_path / "days"))
    for offset in (2, 0, 1, 0):
        append_parquet_file(
            tmp_path, "cycle_deltas", odd_tables["cycle_deltas"][offset::3]
        )
        start_cycle_stream(
            stream_table(spark, str(tmp_path), "cycle_deltas"), history, [daily_view]
        ).awaitTermination()
    assert_matches_sql(
        daily_view.read(), odd_folder, streams_sql.STREAM_DAILY_PRODUCTION
    )


def test_file_stream_handles_out_of_order_files(
    spark, odd_tables, odd_folder, tmp_path, monkeypatch
):
    store = common.create_store_with_history(spark, odd_folder)

    def run_stream():
        start_file_stream(
            stream_table(spark, str(tmp_path), "landed_files", files_per_batch=1), store
        ).awaitTermination()

    for offset in (2, 1, 0):
        append_parquet_file(
            tmp_path, "landed_files", odd_tables["landed_files"][offset::3]
        )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store.history, "absorb", lambda *_: 1 / 0)
        run_stream()
    run_stream()
    run_stream()
    ingested_df = store.history.streamed.read().selectExpr(
        "file_id", "line_no", *ID_COLUMNS, common.FEATURE_LIST
    )
    assert_matches_sql(ingested_df, odd_folder, streams_sql.STREAM_INGEST)
    assert (
        store.history.read().count()
        == len(odd_tables["cycle_history"]) + ingested_df.count()
    )
    assert_same_rows(
        store.rejects.read(),
        landed.rejects(read_table(spark, odd_folder, "landed_files")),
    )


def test_file_stream_ingests_csv_directory(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    store = Store(spark, str(tmp_path / "store"))
    for day, indexes in (("monday", range(5)), ("tuesday", range(3, 8))):
        (landing_dir / day).mkdir(parents=True)
        (landing_dir / day / "0000000001.csv").write_text(
            fleet.csv_text(fleet.make_cycle("0000000001", i) for i in indexes)
        )
        start_file_stream(
            landed.stream_files(spark, str(landing_dir)), store
        ).awaitTermination()
    assert sorted(store.history.read().select("uwi", "cycle_index").collect()) == [
        ("0000000001", i) for i in range(8)
    ]


def test_loss_monitor_persists_state_across_restarts(
    spark, odd_tables, odd_folder, tmp_path
):
    for offset in (1, 0, 1):
        append_parquet_file(
            tmp_path, "loss_history", odd_tables["loss_history"][offset::2]
        )
        monitor = LossMonitor(spark, str(tmp_path / "monitor"))
        monitor.follow(
            stream_table(spark, str(tmp_path), "loss_history")
        ).awaitTermination()
    assert_matches_sql(monitor.read(), odd_folder, streams_sql.STREAM_LOSS_MONITOR)


def test_network_scoring_resumes_from_nearest_saved_state(spark, configure, tmp_path):
    configure({SEGMENT_STEPS_CONF_KEY: 8})
    # The large input variance keeps the inputs from saturating the gates, so the LSTM retains its state at every step.
    long_memory_tensors = {
        "rate/lstm/bias": np.repeat([-3, 50, 1, 0], 3),
        "input/variance": np.full(79, 1e7),
    }
    network = fleet.make_random_network().with_tensors(long_memory_tensors)
    cycles_by_index = {
        index: fleet.make_cycle("w", index, max_dp=float(index % 7))
        for index in range(40)
        if index != 21
    }
    history = History(
        spark,
        str(tmp_path / "history"),
        fleet.make_df(spark, "cycle_history", list(cycles_by_index.values())),
    )
    view = views.NetworkScoresView(spark, str(tmp_path / "scores"), network)
    view.refresh(history)
    batches = [
        ([fleet.make_cycle("w", 40), fleet.make_cycle("w", 41)], range(37, 39)),
        ([fleet.make_cycle("w", 21)], range(16, 40)),
        ([fleet.make_cycle("w", 41, plunger_speed=0.0, row_id=0)], range(32, 39)),
    ]
    for rows, scored_steps in batches:
        append_parquet_file(
            tmp_path,
            "cycle_deltas",
            [row | {"landed_at": fleet.START_TIME} for row in rows],
        )
        start_cycle_stream(
            stream_table(spark, str(tmp_path), "cycle_deltas"), history, [view]
        ).awaitTermination()
        assert sorted(
            row.step for row in view.table.rows_of([view.table.log.require()]).collect()
        ) == [*scored_steps]
        cycles_by_index |= {row["cycle_index"]: row for row in rows}
        (table_dir := tmp_path / f"after-{scored_steps.start}").mkdir()
        x, _ = by_hand.sequences(
            fleet.write_tables(
                table_dir, {"cycle_history": list(cycles_by_index.values())}
            )
        )["w"]
        actual = view.read().orderBy("step").select("pred_rate", "pred_speed").collect()
        assert np.array(actual) == pytest.approx(
            by_hand.predictions(network.tensors, x), rel=1e-10
        )
