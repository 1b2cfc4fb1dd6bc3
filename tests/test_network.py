import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import by_hand, fleet
from tests.compare import assert_same_rows
from wellcycle.models.network import Network
from wellcycle.queries import common
from wellcycle.queries import network as queries
from wellcycle.schema import INPUT_COLUMNS
from wellcycle.sources.model_store import ModelStore


@pytest.fixture(params=["sample fleet", "odd fleet in segments"])
def case(request, spark, data_dir, odd_folder):
    """Return a table directory and the network to test against it."""
    if request.param == "sample fleet":
        return f"{data_dir}/sf0.01", common.network(spark, f"{data_dir}/sf0.01")
    request.getfixturevalue("as_if_huge")
    return odd_folder, fleet.make_random_network()


def expected_predictions(network, uwi, x):
    steps = enumerate(by_hand.predictions(network.tensors, x).tolist())
    return [
        {"uwi": uwi, "step": i, "pred_rate": rate, "pred_speed": speed}
        for i, (rate, speed) in steps
    ]


def test_final_search_trace_iteration_matches_report_totals(spark, data_dir):
    table_dir = f"{data_dir}/sf0.001"
    tensors = common.network(spark, table_dir).tensors
    records = by_hand.load_current_records(table_dir)
    report = [
        by_hand.expected_report_row(tensors, r["uwi"], r["x"], r["y"])
        for r in records
        if r["num_steps"] >= 3
    ]
    first, *_, last = (
        queries.network_search_trace(spark, table_dir).orderBy("iteration").collect()
    )
    assert (first.gain_sum, last.iteration, last.n_wells) == (0, 4, len(report))
    totals = [sum(row[name] for row in report) for name in ("policy_loss", "rate_gain")]
    assert [last.loss_sum, last.gain_sum] == pytest.approx(totals)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda row: [], "missing"),
        (lambda row: [row, row], "twice"),
        (lambda row: [row | {"weights": row["weights"][1:]}], "wrong size"),
        (lambda row: [row | {"dims": [1, 79]}], "wrong size"),
        (lambda row: [row | {"weights": [None, *row["weights"][1:]]}], "not finite"),
        (
            lambda row: [row | {"weights": [fleet.INF, *row["weights"][1:]]}],
            "not finite",
        ),
    ],
)
def test_rejects_corrupt_weights(spark, damage, complaint):
    first, *rest = fleet.make_random_network().to_table(spark).toArrow().to_pylist()
    with pytest.raises(ValueError, match=complaint):
        Network.from_table(
            fleet.make_df(spark, "network_weights", damage(first) + rest),
            fleet.SMALL_HEADS,
        )


def test_network_save_load_round_trip(spark, data_dir):
    table_dir = f"{data_dir}/sf0.001"
    expected = [
        {
            "model_name": "2024-03-01_441536-TrainableVars_value_network",
            "tensor_name": row["tensor_name"],
            "shape": "x".join(map(str, row["dims"])),
            "n_values": len(row["weights"]),
            "trainable": row["tensor_name"].split("/")[-1] not in ("mean", "variance"),
            "checksum": sum(
                (i + 1) * abs(weight) for i, weight in enumerate(row["weights"])
            ),
        }
        for row in pq.read_table(f"{table_dir}/network_weights.parquet").to_pylist()
    ]
    assert_same_rows(queries.model_save_load(spark, table_dir), expected, 1e-12)


def test_loads_only_complete_and_consistent_models(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    network = fleet.make_random_network()
    with pytest.raises(FileNotFoundError):
        store.load_network("a model")
    store.save_network(network, "a model")
    with pytest.raises(Exception, match="disk full"):
        store.save_table(
            network.to_table(spark).filter(
                "assert_true(size(dims) = 1, 'disk full') IS NULL"
            ),
            "a model",
        )
    assert np.array_equal(
        store.load_network("a model").parameters(), network.parameters()
    )

    store.save_table(
        network.to_table(spark).selectExpr(
            "tensor_name", "array(2) AS dims", "weights"
        ),
        "misshapen",
    )
    with pytest.raises(Exception, match="has the wrong size"):
        store.load_weights("misshapen").collect()
    store.save_table(network.to_table(spark), "reordered", INPUT_COLUMNS[::-1])
    with pytest.raises(ValueError, match="other inputs"):
        store.load_network("reordered")
