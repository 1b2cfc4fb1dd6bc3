"""Unit tests on small inputs with hand-computed expected results."""

import pytest

from tests import fleet
from wellcycle.functions.numeric import clamp
from wellcycle.functions.policy import GradientDescentConfig, speed_floor
from wellcycle.models.response import ResponseModel
from wellcycle.operators import examples, recent, report, search, splits
from wellcycle.schema import CLOSE_TRIGGER, OPEN_TRIGGER


def make_response_model(spark, *terms):
    return ResponseModel.from_table(
        fleet.make_df(spark, "response_terms", fleet.terms(*terms))
    )


def test_cycles_are_filtered_before_pairing_into_examples(spark):
    column_names = f"shutin_length flow_length plunger_speed leaking_valve {OPEN_TRIGGER} {CLOSE_TRIGGER} gas_per_cycle"
    data = [
        (3600, 1800, 700, 0, 50, 80, 5),
        (3600, 1800, 710, None, 51, 81, 6),
        (3600, 1800, 0, 0, 52, 82, 7),
        (5400, 3600, 720, 0, 53, 83, None),
        (3600, 1800, 730, 0.5, 54, 84, 8),
        (7200, 1800, 2500, 0, 55, 85, 500),
        (1, 1800, 740, 0, 56, 86, 9),
        (1800, 1800, 750, 0, 57, 87, 10),
        (3600, 1, 760, 0, 58, 88, 11),
        (3600, 1800, 770, 0, None, 89, 12),
    ]
    rows = [
        fleet.make_cycle("w", i + 1, **dict(zip(column_names.split(), values)))
        for i, values in enumerate(data)
    ]
    examples_df = examples.build_examples(fleet.make_df(spark, "cycle_history", rows))
    assert sorted(
        examples_df.select(
            "step", "cycle_index", "ctl_close", "ctl_open", "y_rate", "y_speed"
        ).collect()
    ) == [
        (0, 1, 81, 53, 72, 720),
        (1, 2, 83, 55, 0, 2000),
        (2, 4, 85, 57, 2000, 750),
    ]


@pytest.mark.parametrize("poison", ["double('nan')", "double('-inf')", "double(NULL)"])
def test_non_finite_example_fails_job_or_drops_well(spark, poison):
    examples_df = spark.sql(
        "SELECT uwi, array(1D, value) AS features, 1D AS ctl_close, 1D AS ctl_open, 1D AS y_rate, 1D AS y_speed "
        f"FROM VALUES ('fine', 2D), ('spoilt', 2D), ('spoilt', {poison}) AS t(uwi, value)"
    )
    with pytest.raises(Exception, match="example of well spoilt"):
        examples.require_finite(examples_df).collect()
    assert [
        row.uwi for row in examples.drop_non_finite_wells(examples_df).collect()
    ] == ["fine"]


def test_recent_windows_exclude_latest_two_examples(spark):
    columns = ("y_rate", "y_speed", *recent.OBSERVED_INPUTS)
    steps_df = spark.range(1, 1001).selectExpr(
        "'w' AS uwi", "1001 - id AS age", *(f"double(id) AS {c}" for c in columns)
    )
    row = recent.summarize_recent(steps_df).first()
    assert (row.n_recent, row.recent_rate, row.n_window, row.avg_vent_seconds) == (
        20,
        988.5,
        198,
        899.5,
    )
    assert (row.shutin_std, row.last_cycle_time) == pytest.approx((57.156948, 1000))


def test_clamping_preserves_null_and_nan(spark):
    floor_exprs = (
        speed_floor(speed) for speed in ("600D", "700D", "900D", "double(NULL)")
    )
    assert spark.range(1).selectExpr(*floor_exprs).first() == (650, 693, 800, None)
    assert spark.range(1).selectExpr(
        f"""isnan({clamp("double('nan')", 0, 1)})"""
    ).first() == (True,)


@pytest.mark.parametrize(
    ("terms", "path", "outcome"),
    [
        (
            [("rate", "ctl_close", None, 0.5), ("speed", None, None, 900)],
            [(80, 50), (82, 49), (84, 48), (86, 47), (88, 46)],
            (143.54, 900),
        ),
        (
            [("speed", None, None, 600), ("speed", "ctl_open", None, 1)],
            [(80, 45), (80, 47), (80, 49), (80, 51), (80, 50)],
            (99.5, 650),
        ),
    ],
    ids=["fast plunger", "plunger below the floor"],
)
def test_gradient_descent_makes_four_clipped_updates(spark, terms, path, outcome):
    model = make_response_model(
        spark, ("rate", None, None, 100), ("rate", None, "ctl_open", -0.01), *terms
    )
    start_df = spark.sql(
        f"SELECT {path[0][0]}D AS ctl_close, {path[0][1]}D AS ctl_open, 650D AS speed_floor"
    )
    actual_path = search.run_gradient_descent(start_df, model).first().path
    assert [(state.ctl_close, state.ctl_open) for state in actual_path] == path
    assert (actual_path[-1].pred_rate, actual_path[-1].pred_speed) == pytest.approx(
        outcome
    )
    assert (
        len(
            search.run_gradient_descent(
                start_df, model, GradientDescentConfig(updates=20)
            )
            .filter("path[20].pred_rate > 0")
            .first()
            .path
        )
        == 21
    )


def test_grid_search_leaves_irrelevant_setting_unchanged(spark):
    cycles_df = fleet.make_df(
        spark, "cycle_history", [fleet.make_cycle("w", i) for i in range(5)]
    )
    row = search.grid_search(
        cycles_df, make_response_model(spark, ("rate", "ctl_open", None, -1))
    ).first()
    assert (row.diff_close, row.diff_open, row.pred_speed) == (0, -8, 0)


def test_rejects_term_with_unknown_input(spark):
    with pytest.raises(ValueError, match="unknown input"):
        make_response_model(spark, ("rate", "y_rate", None, 1))


def test_constant_series_falls_in_middle_histogram_bin(spark):
    series = (*report.AUTO_RANGE_SERIES, *report.OPEN_TRIGGER_SERIES)
    bins_df = report.compute_histograms(
        spark.range(3).selectExpr(*(f"300D AS {name}" for name in series))
    )
    assert bins_df.count() == 700
    assert bins_df.filter("series = 'last_open' AND n_wells > 0").collect() == [
        ("last_open", 50, 199.5, 200.5, 3)
    ]


def test_holdout_split_reserves_ten_percent_of_large_fleet(spark, as_if_huge):
    split_df = splits.assign_holdout_split(
        spark.range(5138).selectExpr("-id AS key"), ["key"]
    )
    assert dict(split_df.groupBy("split").count().collect()) == {
        "train": 4624,
        "validation": 514,
    }
    assert split_df.filter("position != key + 5137").isEmpty()
