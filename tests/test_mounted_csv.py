"""Tests for per-well CSV I/O on a mounted filesystem, compared with Spark's built-in writer and reader."""

from pathlib import Path

import pyarrow as pa
import pytest

from tests import fleet
from tests.compare import assert_same_rows
from wellcycle.files import HadoopFileSystem
from wellcycle.schema import CYCLE_ORDER
from wellcycle.sources import mounted_csv, well_csv

# These IDs, names and values are synthetic test data.
IDS = (*fleet.WELL_IDS, " leading")
NAMES = (
    *fleet.WELL_NAMES,
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends",
    "Infinity",
    "NULL",
    " ",
)
VALUES = (*fleet.EDGE_CASE_VALUES, 0.1 + 0.2, 1.7976931348623157e308, 5e-324)


def make_cycles_df(spark, rows):
    return fleet.make_df(spark, "cycle_history", fleet.with_row_ids(rows))


def read_csv_bodies(folder):
    return {
        well_dir.name: b"".join(
            file.read_bytes().partition(b"\n")[2] for file in sorted(well_dir.iterdir())
        )
        for well_dir in Path(folder).glob("well=*")
    }


def test_mounted_io_matches_spark_writer_and_reader(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(well_csv, "LINES_PER_FILE", 7)
    edge_cases = [
        {"well_name": NAMES[i % len(NAMES)], "min_dp": v, "percent_cl_end_flow": v}
        for i, v in enumerate(VALUES)
    ]
    cycles_df = make_cycles_df(
        spark,
        [
            fleet.make_cycle(uwi, i) | overrides
            for uwi in IDS
            for i, overrides in enumerate(edge_cases)
        ],
    )

    def round_trip(folder):
        well_csv.write_well_csv(cycles_df, folder, CYCLE_ORDER)
        return well_csv.read_well_csv(spark, folder), well_csv.read_well_csv_in_order(
            spark, folder
        )

    lines_df, numbered_df = round_trip(f"file://{tmp_path}/by tasks")
    monkeypatch.setattr(HadoopFileSystem, "mounted", lambda *_: None)
    expected_lines_df, expected_numbered_df = round_trip(f"{tmp_path}/by-spark")
    assert (
        read_csv_bodies(tmp_path / "by tasks")
        == read_csv_bodies(tmp_path / "by-spark")
        != {}
    )
    assert_same_rows(lines_df, expected_lines_df, 0)
    assert_same_rows(numbered_df, expected_numbered_df, 0)


def test_reading_many_wells_avoids_driver_side_file_listing(spark, tmp_path):
    sc = spark.sparkContext
    folder = str(tmp_path / "lines")
    cycles_df = make_cycles_df(
        spark, [fleet.make_cycle(f"well{i}", 0) for i in range(500)]
    )
    well_csv.write_well_csv(cycles_df, folder, CYCLE_ORDER)
    lines_df = well_csv.read_well_csv(spark, folder)
    assert (
        lines_df.count() == 500
        and lines_df.rdd.getNumPartitions() == sc.defaultParallelism
    )
    assert not lines_df.inputFiles()


def test_csv_rows_are_not_auto_broadcast(spark, tmp_path):
    well_csv.write_well_csv(
        make_cycles_df(spark, [fleet.make_cycle("a", 0)]),
        f"{tmp_path}/lines",
        CYCLE_ORDER,
    )
    counts_df = (
        well_csv.read_well_csv(spark, f"{tmp_path}/lines")
        .groupBy("cycle_index")
        .count()
    )
    joined_df = spark.range(10**9).toDF("cycle_index").join(counts_df, "cycle_index")
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_skips_pending_file_and_fails_on_corrupt_file(spark, tmp_path):
    well_csv.write_well_csv(
        make_cycles_df(spark, [fleet.make_cycle("a", 0)]),
        f"{tmp_path}/lines",
        CYCLE_ORDER,
    )
    (file,) = tmp_path.rglob("*.csv")
    # Simulate an interrupted write, then a corrupt value.
    file.with_name(".stopped.pending").write_text("header\nhalf a li")
    assert well_csv.read_well_csv(spark, f"{tmp_path}/lines").count() == 1
    file.write_text(file.read_text().replace("700.0", "fast"))
    with pytest.raises(Exception, match="fast"):
        well_csv.read_well_csv(spark, f"{tmp_path}/lines").collect()


def test_small_files_are_batched_when_assigning_positions(spark, tmp_path, monkeypatch):
    rows = [
        fleet.make_cycle(f"well{well_idx}", i, well_name=name)
        for well_idx, name in enumerate(NAMES)
        for i in range(well_idx + 1)
    ]
    well_csv.write_well_csv(
        make_cycles_df(spark, rows), f"{tmp_path}/lines", CYCLE_ORDER
    )
    paths = [str(file) for file in tmp_path.rglob("*.csv")]
    file_listing = pa.table({"path": paths, "lines_before": [100] * len(paths)})
    files_df = spark.createDataFrame(file_listing)
    monkeypatch.setattr(
        type(files_df),
        "mapInArrow",
        lambda _, func, schema: list(func(iter(file_listing.to_batches()))),
    )
    (batch,) = mounted_csv.read_files_with_position(files_df)
    assert len(batch) == len(rows) and batch["position"].to_pylist().count(100) == len(
        paths
    )
