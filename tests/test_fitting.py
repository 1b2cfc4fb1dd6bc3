import numpy as np
import pytest

from tests import by_hand, fleet
from tests.compare import assert_same_rows, run_duckdb
from wellcycle.models.response import ResponseModel, Term
from wellcycle.plans import fit
from wellcycle.queries import policy as queries
from wellcycle.queries.common import RUN_DATE, history
from wellcycle.queries.examples_sql import SPLIT_WELLS
from wellcycle.queries.policy_sql import RECOMMENDATION_REPORT
from wellcycle.schema import INPUT_COLUMNS, OUTCOMES, REPORT_VALUE_COLUMNS
from wellcycle.sources.store import Store


def get_well_splits(folder):
    return {
        row["uwi"]: row["split"] for row in run_duckdb(folder, SPLIT_WELLS).to_pylist()
    }


@pytest.mark.parametrize("odd", [False, True], ids=["sample fleet", "odd fleet"])
def test_baseline_matches_exact_ridge_solution(spark, data_dir, odd_folder, odd):
    folder = odd_folder if odd else f"{data_dir}/sf0.01"
    scored_pdf = queries.fit_value_model(spark, folder).toPandas()
    sequences = by_hand.sequences(folder)
    splits = get_well_splits(folder)
    assert scored_pdf.split.tolist() == [splits[uwi] for uwi in scored_pdf.uwi]
    assert len(scored_pdf) == sum(len(x) for x, _ in sequences.values())
    x = np.array(
        [sequences[uwi][0][step] for uwi, step in zip(scored_pdf.uwi, scored_pdf.step)]
    )
    is_train = scored_pdf.split == "train"
    design_matrix = np.column_stack(
        [
            np.ones(len(x)),
            (x - x[is_train].mean(0)) / np.sqrt(x[is_train].var(0) + 0.001),
        ]
    )
    for outcome in OUTCOMES:
        y = scored_pdf[f"y_{outcome}"]
        fit_mask = is_train & (y != 0)
        augmented_matrix = np.vstack(
            [design_matrix[fit_mask], np.sqrt(0.01 * fit_mask.sum()) * np.eye(80)[1:]]
        )
        coefficients = np.linalg.lstsq(
            augmented_matrix, np.append(y[fit_mask], np.zeros(79))
        )[0]
        assert scored_pdf[f"pred_{outcome}"].to_numpy() == pytest.approx(
            design_matrix @ coefficients, rel=1e-6, abs=1e-6
        )


def test_rolling_feature_model_halves_error_on_unseen_wells(spark, data_dir, tmp_path):
    models = Store(spark, str(tmp_path)).models
    scored_pdf = fit.fit_with_rolling_features(
        history(spark, f"{data_dir}/sf0.1"), models
    ).toPandas()
    for outcome in OUTCOMES:
        labelled_pdf = scored_pdf[scored_pdf[f"y_{outcome}"] != 0]
        y = labelled_pdf[f"y_{outcome}"]
        train_mean = y[labelled_pdf.split == "train"].mean()
        errors = [
            (y - y_pred).abs().groupby(labelled_pdf.split).median()
            for y_pred in (labelled_pdf[f"pred_{outcome}"], train_mean)
        ]
        assert len(errors[0]) == 2 and (errors[0] <= errors[1] / 2).all()
    assert sum(row.n_examples for row in models.load_errors().collect()) == len(
        scored_pdf
    )


def test_validation_wells_and_later_cycles_do_not_affect_predictions(
    spark, odd_tables, odd_folder, tmp_path
):
    splits = get_well_splits(odd_folder)
    rows = odd_tables["cycle_history"]
    later_cycles = [
        fleet.make_cycle(uwi, 900 + i, gas_per_day=77.0)
        for uwi in splits
        if splits[uwi] != "train"
        for i in range(5)
    ]
    extended_folder = fleet.write_tables(
        tmp_path, {"cycle_history": fleet.with_row_ids(rows + later_cycles)}
    )
    before_df, after_df = (
        queries.fit_history_model(spark, folder)
        for folder in (odd_folder, extended_folder)
    )
    assert_same_rows(
        after_df.join(before_df, ["uwi", "step"], "left_semi"), before_df, 1e-6
    )


def test_recommendations_match_saved_model(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    store = Store(spark, str(tmp_path))
    report_df = fit.fit_and_recommend(history(spark, folder), RUN_DATE, store)
    observed_columns = "uwi recent_speed last_close last_open avg_excess_off_time shutin_std last_cycle_time".split()
    assert_same_rows(
        report_df.select(*observed_columns),
        run_duckdb(folder, RECOMMENDATION_REPORT).select(observed_columns),
    )

    model = store.models.load_response()
    sequences = by_hand.sequences(folder)
    for row in report_df.collect():
        inputs = dict(
            zip(
                INPUT_COLUMNS,
                [
                    *sequences[row.uwi][0][-1, :77],
                    row.suggested_close,
                    row.suggested_open,
                ],
            )
        )
        inputs |= {
            name: np.clip(inputs[name], *bounds)
            for name, bounds in model.limits.items()
        }
        for outcome in OUTCOMES:
            term_values = (
                t.coefficient * np.prod([inputs[n] for n in t.factors])
                for t in model.terms
                if t.outcome == outcome
            )
            assert row[f"pred_{outcome}"] == pytest.approx(sum(term_values))
        assert np.isfinite([row[name] for name in REPORT_VALUE_COLUMNS]).all()
        assert max(abs(row.diff_close), abs(row.diff_open)) <= 8
    assert {
        row.split for row in store.recommendations.note(RUN_DATE, "errors").collect()
    } == {"train", "validation"}


def test_single_well_yields_no_predictions_or_recommendations(spark, tmp_path):
    folder = fleet.write_tables(
        tmp_path, {"cycle_history": [fleet.make_cycle("only", i) for i in range(6)]}
    )
    for query in (queries.fit_value_model, queries.fit_history_model):
        rows = query(spark, folder).select("split", "pred_rate", "pred_speed").collect()
        assert rows == [("validation", None, None)] * 4
    assert queries.fit_and_recommend(spark, folder).isEmpty()


def test_prediction_is_null_for_label_without_training_values(spark, tmp_path):
    rows = fleet.with_row_ids(
        [
            fleet.make_cycle(uwi, i, gas_per_cycle=None)
            for uwi in "abc"
            for i in range(4)
        ]
    )
    scored_df = queries.fit_value_model(
        spark, fleet.write_tables(tmp_path, {"cycle_history": rows})
    )
    assert scored_df.select("pred_rate", "pred_speed").distinct().collect() == [
        (None, 700.0)
    ]


def test_clipped_input_has_zero_slope_outside_bounds(spark):
    model = ResponseModel((Term("rate", ("v", "v"), 0.5),), {"v": (0.0, 10.0)})
    points_df = spark.sql("SELECT explode(array(-1D, 3D, 11D)) AS v")
    assert points_df.selectExpr(
        model.value("rate"), model.slope("rate", "v")
    ).collect() == [(0, 0), (4.5, 3), (50, 0)]
