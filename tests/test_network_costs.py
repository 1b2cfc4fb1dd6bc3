"""Tests that scoring and training stay within memory and I/O limits without changing their results."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from tests import by_hand, fleet
from wellcycle.models import layers, statistics
from wellcycle.models.network import HeadConfig, Network
from wellcycle.operators.sequences import get_current_sequences
from wellcycle.schema import INPUT_COLUMNS

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_sequences_df(spark, lengths):
    records = [fleet.make_record(i, f"well{i}", n) for i, n in enumerate(lengths)]
    return get_current_sequences(fleet.make_df(spark, "sequence_records", records))


def measure_peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_scoring_peak_memory_is_below_input_size():
    network = layers.FusedLayers(Network.fresh().tensors)
    lengths = np.full(32, 1024)
    x = np.ones((lengths.sum(), len(INPUT_COLUMNS)))
    initial_states = np.zeros((len(lengths), 2 * network.width))
    assert (
        measure_peak_bytes(lambda: network.run(x, lengths, initial_states)) < x.nbytes
    )


@pytest.mark.parametrize("sweep_rows", [1, 7, 64])
def test_predictions_and_final_states_are_independent_of_chunk_size(
    monkeypatch, sweep_rows
):
    monkeypatch.setattr(layers, "SWEEP_ROWS", sweep_rows, raising=False)
    tensors = fleet.make_random_network().tensors
    lengths = np.array([9, 1, 40, 9, 3])
    network = layers.FusedLayers(tensors)
    sequences = [
        fleet.make_record(i, "well", n)["x"] for i, n in enumerate(lengths.tolist())
    ]
    x = np.vstack(sequences)
    initial_states = np.zeros((len(sequences), 2 * network.width))
    predictions, final_states = network.run(x, lengths, initial_states)
    assert predictions == pytest.approx(
        np.vstack([by_hand.predictions(tensors, seq) for seq in sequences]), rel=1e-10
    )
    assert final_states == pytest.approx(
        network.states(x, lengths, initial_states)[1], rel=1e-10
    )


@pytest.mark.parametrize(
    ("owners", "most_slabs"), [(None, 9), ("1b", 1)], ids=["unset", "set by the owner"]
)
def test_staged_activations_use_small_arrow_batches_and_preserve_user_config(
    spark, configure, monkeypatch, owners, most_slabs
):
    configure(
        {"spark.sql.files.minPartitionNum": 1}
        | ({MAX_BATCH_BYTES_CONF: owners} if owners else {})
    )
    n_oversized = spark.sparkContext.accumulator(0)
    original_trunks = statistics._trunks

    def count_oversized_batches(batches, staged_at, *args):
        for batch in batches:
            n_oversized.add(int(staged_at > 0 and batch.num_rows > most_slabs))
            yield from original_trunks([batch], staged_at, *args)

    monkeypatch.setattr(statistics, "_trunks", count_oversized_batches)
    network = fleet.make_random_network((HeadConfig(3, 128, 3), HeadConfig(2, 4, 1)))
    assert (
        statistics.fit_norm_statistics(
            make_sequences_df(spark, [3000]), network
        ).n_steps
        == 3000
    )
    assert (
        n_oversized.value == 0 and spark.conf.get(MAX_BATCH_BYTES_CONF, None) == owners
    )
