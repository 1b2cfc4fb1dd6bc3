"""Tests that merges, streams and upserts read and write only the affected partitions."""

import json
import re
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import fleet
from wellcycle.files import HadoopFileSystem
from wellcycle.sources import partitions
from wellcycle.sources.history import History
from wellcycle.sources.parquet import AppendTable, UpsertTable
from wellcycle.sources.partitions import (
    WELL_BUCKETS_CONF_KEY,
    Partitioning,
    partitions_containing,
    partitions_for_wells,
    partitions_since,
)
from wellcycle.streaming.views import DailyProductionView, ExamplesView

FLEET_KEYS = [(uwi, 2024, month, month) for uwi in "abcdefgh" for month in (1, 2, 3)]


def make_deltas_df(spark, *keys):
    rows = [
        fleet.make_cycle(uwi, index, start_time=datetime(year, month, 9))
        for uwi, year, month, index in keys
    ]
    return fleet.make_df(
        spark,
        "cycle_deltas",
        fleet.with_row_ids([row | {"landed_at": fleet.START_TIME} for row in rows]),
    )


def list_month_partitions(directory):
    return sorted(
        {path.name.removeprefix("month=") for path in Path(directory).rglob("month=*")}
    )


@pytest.mark.parametrize("take_in", [History.merge, History.absorb])
def test_single_well_delta_reads_and_writes_only_affected_partitions(
    spark, configure, tmp_path, take_in
):
    configure({WELL_BUCKETS_CONF_KEY: 4})
    history = History(spark, str(tmp_path / "history"))
    daily_view = DailyProductionView(spark, str(tmp_path / "days"))
    history.load(make_deltas_df(spark, *FLEET_KEYS))
    files = list(tmp_path.rglob("*.parquet"))
    (target_file,) = (
        file
        for file in files
        if "month=202402" in file.parts
        and "a" in pq.read_table(file)["uwi"].to_pylist()
    )
    assert len(files) > 6
    for file in set(files) - {target_file}:
        # Deliberately corrupt the other files so that reading any of them fails the test.
        file.write_text("damaged")

    delta_df = make_deltas_df(
        spark, ("a", 2024, 2, 2), ("a", 2024, 2, 5), ("a", 2011, 5, 6)
    )
    inserted_df = take_in(history, delta_df, "first")
    assert sorted(row.cycle_index for row in inserted_df.collect()) == [5, 6]
    assert sorted(Path(file).parts[-3] for file in inserted_df.inputFiles()) == [
        "month=201105",
        "month=202402",
    ]
    assert take_in(history, delta_df, "again").isEmpty()
    daily_view.update(history, inserted_df, "first")
    assert sorted(
        (row.cycle_day.year, row.n_cycles) for row in daily_view.read().collect()
    ) == [(2011, 1), (2024, 2)]


@pytest.mark.parametrize(
    ("choice", "months"),
    [
        (partitions_containing, [2]),
        (partitions_since, [2, 3]),
        (partitions_for_wells, [1, 2, 3]),
    ],
)
def test_read_uses_partition_pruning(
    spark, configure, tmp_path, capsys, choice, months
):
    configure(
        {WELL_BUCKETS_CONF_KEY: 1000, "spark.sql.maxMetadataStringLength": 20_000}
    )
    History(spark, str(tmp_path)).load(make_deltas_df(spark, *FLEET_KEYS))
    # The bucket count is fixed at the first write, so this change must not affect the table.
    configure({WELL_BUCKETS_CONF_KEY: 3})
    result_df = History(spark, str(tmp_path)).read(
        choice(make_deltas_df(spark, ("a", 2024, 2, 9)))
    )
    assert sorted(result_df.select("uwi", "cycle_index").collect()) == [
        ("a", month) for month in months
    ]
    result_df.explain()
    assert re.search(
        r"DataFilters: \[\].*PartitionFilters: \[.*bucket#", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("partition_rows", "buckets", "months"),
    [(1000, 1, 12), (30, 1, 3), (8, 1, 1), (3, 3, 1)],
)
def test_partitions_are_sized_by_peak_monthly_row_count(
    spark, monkeypatch, partition_rows, buckets, months
):
    monkeypatch.setattr(partitions, "PARTITION_ROWS", partition_rows)
    partitioning = Partitioning().sized_for(
        make_deltas_df(spark, *FLEET_KEYS, ("a", 2010, 1, 0))
    )
    assert partitioning == Partitioning(buckets=buckets, months=months)


def test_upsert_rewrites_only_partitions_with_updated_or_deleted_rows(
    spark, configure, tmp_path
):
    configure({WELL_BUCKETS_CONF_KEY: 1})
    table = UpsertTable(
        spark,
        str(tmp_path),
        "id bigint, day date, n int",
        ["id"],
        Partitioning("id", "day"),
    )

    def make_rows_df(ids, n=0):
        day_expr = "make_date(2024, 1 + id DIV 10, 1) AS day"
        return spark.range(ids.start, ids.stop).selectExpr("id", day_expr, f"{n} AS n")

    expected = {}
    changes = [
        (range(25), range(25), []),
        (range(25, 32), range(25, 32), []),
        (range(10, 12), range(10, 15), ["202402"]),
        (range(0), range(28, 40), ["202403", "202404"]),
        (range(30, 31), range(19, 31), ["202402", "202403"]),
    ]
    for n, (written_ids, keys, rewritten_months) in enumerate(changes):
        if n == 3:
            with pytest.raises(Exception, match="disk full"):
                table.upsert(
                    make_rows_df(range(5)).filter(
                        "assert_true(id < 4, 'disk full') IS NULL"
                    ),
                    "lost",
                    make_rows_df(range(5)),
                )
        commit = table.upsert(
            make_rows_df(written_ids, n), f"change-{n}", make_rows_df(keys)
        )
        expected = {
            key: value for key, value in expected.items() if key not in keys
        } | dict.fromkeys(written_ids, n)
        assert sorted(table.read().select("id", "n").collect()) == sorted(
            expected.items()
        )
        assert sorted(row.id for row in table.rows_of([commit]).collect()) == list(
            written_ids
        )
        assert list_month_partitions(f"{commit.folder}/carried=1") == rewritten_months


def test_examples_are_appended_unless_a_cycle_arrives_late(spark, configure, tmp_path):
    configure({WELL_BUCKETS_CONF_KEY: 1})
    history = History(spark, str(tmp_path / "history"))
    view = ExamplesView(spark, str(tmp_path / "examples"))
    batches = [
        ([1, 2, 3, 4, 6, 7], [1, 2, 3, 4], []),
        ([8], [6], []),
        ([5], [3, 4, 5, 6], [3, 4, 6]),
    ]
    for label, (months, added_months, rewritten_months) in zip("abc", batches):
        view.update(
            history,
            history.absorb(
                make_deltas_df(spark, *(("w", 2024, m, m) for m in months)), label
            ),
            label,
        )
        actual = [
            list_month_partitions(
                f"{view.table.log.require(label).folder}/carried={flag}"
            )
            for flag in (0, 1)
        ]
        assert actual == [
            [f"20240{month}" for month in expected_months]
            for expected_months in (added_months, rewritten_months)
        ]
    assert sorted(view.read().select("step", "cycle_index").collect()) == [
        (step, step + 1) for step in range(6)
    ]


def test_read_after_500_appends_opens_one_commit_marker(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.add(spark.range(1, numPartitions=1), "part")
    marker = json.loads((tmp_path / "_commits/0000000000-part.json").read_text())
    # Simulate the other appends by copying batch 0. Batch 499 simulates a writer that crashed just before committing.
    for batch in range(1, 500):
        shutil.copytree(tmp_path / "batch=0", tmp_path / f"batch={batch}")
    for batch in range(1, 499):
        batch_marker = marker | {
            "folder": f"batch={batch}",
            "facts": marker["facts"] | {"batch": batch},
        }
        (tmp_path / f"_commits/{batch:010d}-part.json").write_text(
            json.dumps(batch_marker)
        )
    assert table.read().count() == 499
    table.add(spark.range(1), "last")

    opened_paths = []
    original_read = HadoopFileSystem.read
    monkeypatch.setattr(
        HadoopFileSystem,
        "read",
        lambda fs, path: opened_paths.append(path) or original_read(fs, path),
    )
    assert table.read().count() == 500 and len(opened_paths) == 1
