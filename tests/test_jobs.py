"""Tests for jobs that write output: published results and behavior on interruption or rerun."""

import numpy as np
import pytest

from tests import by_hand
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb
from wellcycle.operators.examples import build_examples
from wellcycle.operators.sequences import explode_steps
from wellcycle.queries import common, network, snapshots
from wellcycle.queries.extract_sql import INCREMENTAL_EXTRACT
from wellcycle.queries.snapshots_sql import SNAPSHOT_CHECKSUMS
from wellcycle.schema import REPORT_VALUE_COLUMNS
from wellcycle.sources.listing import get_last_load_times
from wellcycle.sources.store import Store
from wellcycle.sources.tables import read_table


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def expected_outcomes(folder, weights, min_steps):
    sequences = by_hand.sequences(folder)
    for uwi in run_duckdb(folder, "SELECT DISTINCT uwi FROM cycle_history")[
        "uwi"
    ].to_pylist():
        x, y = (np.float32(values) for values in sequences.get(uwi, ([], [])))
        row = {
            "uwi": uwi,
            "status": "short_history",
            "num_steps": len(x),
        } | dict.fromkeys(REPORT_VALUE_COLUMNS)
        if len(x) >= min_steps:
            row |= {"status": "recommended"} | by_hand.expected_report_row(
                weights.tensors, uwi, x, y
            )
        yield row


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sample_fleet_snapshot_matches_reference_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    summary_df = snapshots.prepare_snapshot(spark, folder)
    assert_matches_sql(summary_df.drop("record_no"), folder, SNAPSHOT_CHECKSUMS, 1e-11)
    record_numbers = [
        record_no
        for (record_no,) in summary_df.filter("published").select("record_no").collect()
    ]
    assert sorted(record_numbers) == list(range(len(record_numbers)))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sample_fleet_recommendations_match_reference(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    expected = list(expected_outcomes(folder, common.network(spark, folder), 1000))
    assert_same_rows(network.prepare_and_recommend(spark, folder), expected)
