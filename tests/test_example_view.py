"""Tests for the initial refresh of the streaming examples view."""

from tests import fleet
from tests.plans import count_shuffles
from wellcycle.sources.history import History
from wellcycle.sources.partitions import WELL_BUCKETS_CONF_KEY
from wellcycle.streaming.views import ExamplesView


def test_initial_refresh_shuffles_features_once(
    spark, configure, tmp_path, monkeypatch
):
    configure({WELL_BUCKETS_CONF_KEY: 2})
    rows = fleet.with_row_ids(
        [
            fleet.make_cycle(
                "a", i, start_time=fleet.START_TIME.replace(month=i + 1, day=1)
            )
            for i in range(6)
        ]
    )
    history = History(
        spark, f"{tmp_path}/history", fleet.make_df(spark, "cycle_history", rows[:4])
    )
    history.absorb(fleet.make_df(spark, "cycle_history", rows[4:]), "first")
    view = ExamplesView(spark, f"{tmp_path}/examples")
    written_dfs = []
    original_write = view.table._write
    monkeypatch.setattr(
        view.table,
        "_write",
        lambda df, *args: written_dfs.append(df) or original_write(df, *args),
    )
    view.refresh(history)
    assert [count_shuffles(df, "features") for df in written_dfs] == [1]
    assert sorted(view.read().select("step", "n_streamed").collect()) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 2),
    ]
