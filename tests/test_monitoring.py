"""Tests for the network's feature importance and input drift monitoring."""

import math
from datetime import date

import numpy as np
import pytest

from tests import by_hand, fleet
from tests.compare import assert_same_rows
from wellcycle.operators.drift import compute_input_baselines, compute_input_drift
from wellcycle.operators.reliance import compute_input_importance
from wellcycle.operators.sequences import SEGMENT_STEPS_CONF_KEY, get_current_sequences
from wellcycle.schema import INPUT_COLUMNS


def make_sequences_df(spark, records):
    return get_current_sequences(fleet.make_df(spark, "sequence_records", records))


@pytest.mark.parametrize("segment_steps", [4096, 9], ids=["whole records", "segments"])
def test_input_ablation_applies_to_entire_validation_records(
    spark, configure, segment_steps
):
    configure({SEGMENT_STEPS_CONF_KEY: segment_steps})
    network = fleet.make_random_network().with_tensors(
        {"rate/lstm/bias": np.repeat([0, 4, 1, 0], 3)}
    )
    records = [
        fleet.make_record(i, f"well{i}", n) for i, n in enumerate((30, 1, *[5] * 9))
    ]
    base_mse = by_hand.errors(network.tensors, records[:2])["pooled_mse"]
    expected = []
    for position, name in enumerate(INPUT_COLUMNS):
        is_ablated = np.arange(len(INPUT_COLUMNS)) == position
        ablated_records = [
            row | {"x": np.where(is_ablated, network.tensors["input/mean"], row["x"])}
            for row in records[:2]
        ]
        errors = {
            key: value
            for key, value in by_hand.errors(network.tensors, ablated_records).items()
            if "mse" in key
        }
        ratio_fields = {
            "base_mse": base_mse,
            "error_ratio": errors["pooled_mse"] / base_mse,
        }
        expected.append({"feature": name, "position": position} | errors | ratio_fields)
    sequences = make_sequences_df(
        spark,
        [
            *records,
            fleet.make_record(50, "older", 9, date(2019, 1, 1)) | {"record_id": -1},
        ],
    )
    assert_same_rows(
        compute_input_importance(sequences.in_split("validation"), network),
        expected,
        1e-10,
    )


def test_importance_has_one_row_per_input_without_validation_records(spark):
    rows = compute_input_importance(
        make_sequences_df(spark, []).in_split("validation"), fleet.make_random_network()
    ).collect()
    assert sorted(rows) == sorted(
        (name, position, 0, 0, 0, 0, None)
        for position, name in enumerate(INPUT_COLUMNS)
    )


@pytest.mark.parametrize("n_steps", [1, 7, 1003])
def test_deciles_are_exact_at_every_magnitude_and_with_ties(spark, n_steps):
    rng = np.random.default_rng(0)
    x = np.float32(
        rng.normal(size=(n_steps, len(INPUT_COLUMNS)))
        * np.logspace(-44, 37, len(INPUT_COLUMNS))
    )
    x[:, 40], x[:, 41] = rng.choice([-1, -0.0, 0, 0, 1], n_steps), 45_000 + rng.random(
        n_steps
    )
    baselines = compute_input_baselines(
        make_sequences_df(
            spark, [fleet.make_record(1, "w", n_steps) | {"x": x.tolist()}]
        )
    )
    assert len(baselines) == len(INPUT_COLUMNS)
    for (min_value, max_value, bin_edges, bin_fractions), values in zip(
        baselines, np.sort(x, axis=0).T.astype(float)
    ):
        assert [min_value, *bin_edges, max_value] == [
            values[max(math.ceil(k * n_steps / 10), 1) - 1] for k in range(11)
        ]
        assert bin_fractions == pytest.approx(
            np.bincount(np.searchsorted(bin_edges, values), minlength=10) / n_steps
        )


def test_detects_monthly_drift_from_baseline(spark):
    training_record = fleet.make_record(1, "w", 10) | {
        "x": [[float(step)] * len(INPUT_COLUMNS) for step in range(1, 11)]
    }
    cycles_df = fleet.make_df(
        spark,
        "cycle_history",
        [fleet.make_cycle("w", i, gas_per_day=1.0 + 10 * i) for i in range(4)],
    )
    with_baseline, without_baseline = (
        compute_input_drift(cycles_df, make_sequences_df(spark, records))
        .filter("feature = 'gas_per_day'")
        .collect()
        for records in ([training_record], [])
    )
    psi = 2 * (0.5 - 0.1) * math.log(5) + 8 * (0.0001 - 0.1) * math.log(0.001)
    assert with_baseline == [
        (date(2023, 3, 1), "gas_per_day", 2, 1, pytest.approx(psi))
    ]
    assert without_baseline == [(date(2023, 3, 1), "gas_per_day", 2, None, None)]
