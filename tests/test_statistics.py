"""Tests for the normalization statistics of a deep network, where later passes resume from staged activations."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests import by_hand, fleet
from wellcycle.models.network import HeadConfig
from wellcycle.models.statistics import fit_norm_statistics
from wellcycle.operators.sequences import Sequences, get_current_sequences
from wellcycle.scratch import get_scratch_root


def test_deep_layer_statistics_are_exact_without_recomputing_sequences(
    spark, monkeypatch
):
    records = [fleet.make_record(i, f"well{i}", n) for i, n in enumerate((9, 1, 300))]
    segments_df = get_current_sequences(
        fleet.make_df(spark, "sequence_records", records)
    ).segments
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(batch.num_rows)
            yield batch

    network = fleet.make_random_network((HeadConfig(3, 6, 9), HeadConfig(2, 4, 4)))
    layer_inputs = defaultdict(list)
    original_norm = by_hand._norm
    fitted = fit_norm_statistics(
        Sequences(
            segments_df.mapInArrow(count_rows, segments_df.schema), 3, 310, False
        ),
        network,
    )
    assert n_rows_read.value <= 7 * len(records)
    assert not list(Path(get_scratch_root(spark)).glob("trunks-*"))

    monkeypatch.setattr(
        by_hand,
        "_norm",
        lambda tensors, layer, x: layer_inputs[layer].append(x)
        or original_norm(tensors, layer, x),
    )
    for record in records:
        by_hand.predictions({**network.tensors, **fitted.tensors}, record["x"])
    assert fitted.n_steps == 310 and 2 * len(layer_inputs) == len(fitted.tensors) == 54
    for layer, values in layer_inputs.items():
        assert fitted.tensors[f"{layer}/mean"] == pytest.approx(
            np.vstack(values).mean(0), rel=1e-9, abs=1e-12
        )
        assert fitted.tensors[f"{layer}/variance"] == pytest.approx(
            np.vstack(values).var(0), rel=1e-9
        )
