"""Fit tabular surrogate models for the network on the training wells. Each job saves its model and reloads it for use."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from wellcycle.functions.policy import GradientDescentConfig
from wellcycle.models.regression import DesignSpec, fit_ridge, estimate_clip_ranges
from wellcycle.models.response import ResponseModel
from wellcycle.operators.examples import build_examples
from wellcycle.operators.metrics import masked_errors
from wellcycle.operators.ordering import apply_lookback_window
from wellcycle.operators.scaling import (
    Scaling,
    assemble_vectors,
    fit_scaling,
    build_split_vectors,
)
from wellcycle.operators.search import recommend
from wellcycle.operators.splits import TRAIN
from wellcycle.schema import (
    CLOSE_TRIGGER,
    INPUT_COLUMNS,
    LABEL_COLUMNS,
    OPEN_TRIGGER,
    OUTCOMES,
    CONTROL_COLUMNS,
)
from wellcycle.sources.model_store import ModelStore
from wellcycle.sources.store import Store

BASELINE_L2 = 0.01
SURROGATE_L2 = 0.001

# Rolling means of these readings give a tabular model the well's recent operating point.
ROLLING_READINGS = (
    "gas_per_day",
    "plunger_speed",
    "shutin_length",
    "flow_length",
    OPEN_TRIGGER,
    CLOSE_TRIGGER,
)
ROLLING_FEATURES = {
    f"recent_{reading}": INPUT_COLUMNS.index(reading) for reading in ROLLING_READINGS
}
ROLLING_WINDOW_STEPS = 8

# Quadratic terms in the controls, and their interactions with the gas rate, give each well its own gradient direction.
INTERACTION_TERMS = (
    ("ctl_close", "ctl_close"),
    ("ctl_open", "ctl_open"),
    ("ctl_close", "ctl_open"),
    *(
        (name, "gas_per_day")
        for name in (*CONTROL_COLUMNS, CLOSE_TRIGGER, OPEN_TRIGGER)
    ),
)


def _with_rolling_features(examples: DataFrame, window: WindowSpec) -> DataFrame:
    frame = window.rowsBetween(1 - ROLLING_WINDOW_STEPS, 0)
    return examples.withColumns(
        {
            name: F.avg(F.col("features")[i]).over(frame)
            for name, i in ROLLING_FEATURES.items()
        }
    )


def _fit_clipped_ridge(
    vectors: DataFrame,
    input_cols: Sequence[str],
    interactions: Sequence[tuple[str, str]] = (),
) -> ResponseModel:
    train_df = vectors.filter(F.col("split") == TRAIN)
    clip_ranges = estimate_clip_ranges(train_df, input_cols)
    centers = [sum(clip_ranges.get(name, ())) / 2 for name in input_cols]
    return fit_ridge(
        train_df,
        DesignSpec(input_cols, centers, interactions, clip_ranges),
        SURROGATE_L2,
    )


def _score(
    vectors: DataFrame, model: ResponseModel, input_cols: Sequence[str]
) -> DataFrame:
    """Return labels and predictions by well, step and split. Predictions are null for outcomes that could not be fitted."""
    input_exprs = {name: f"x[{i}]" for i, name in enumerate(input_cols)}
    predictions = (
        f"{model.value(outcome, **input_exprs) if outcome in model.outcomes else 'double(NULL)'} AS pred_{outcome}"
        for outcome in OUTCOMES
    )
    return vectors.selectExpr("uwi", "step", "split", *LABEL_COLUMNS, *predictions)


def fit_baseline(
    cycles: DataFrame, model_store: ModelStore, model_name: str = "linear_baseline"
) -> DataFrame:
    """Fit ridge regressions on the standardized inputs and score all examples."""
    vectors = build_split_vectors(cycles, assemble_vectors(build_examples(cycles)))
    if scaling := Scaling.from_table(fit_scaling(vectors)):
        design = DesignSpec(INPUT_COLUMNS, scaling.means, scales=scaling.scales)
        fitted_model = fit_ridge(
            vectors.filter(F.col("split") == TRAIN), design, BASELINE_L2
        )
        model_store.save_response(fitted_model, model_name, scaling=vars(scaling))
    else:
        model_store.save_response(ResponseModel(()), model_name)
    return _score(vectors, model_store.load_response(model_name), INPUT_COLUMNS)


def fit_with_rolling_features(
    cycles: DataFrame, model_store: ModelStore, model_name: str = "history_model"
) -> DataFrame:
    """Fit a model with rolling means of the key readings as extra features, and score all examples.

    The masked error metrics for both splits are saved with the model.
    """
    input_cols = (*INPUT_COLUMNS, *ROLLING_FEATURES)
    examples = apply_lookback_window(
        build_examples(cycles), ROLLING_WINDOW_STEPS - 1, _with_rolling_features
    )
    vectors = build_split_vectors(
        cycles, assemble_vectors(examples, list(ROLLING_FEATURES))
    )
    model_store.save_response(
        _fit_clipped_ridge(vectors, input_cols), model_name, input_cols
    )
    scored_df = _score(vectors, model_store.load_response(model_name), input_cols)
    model_store.save_errors(masked_errors(scored_df, "split"), model_name)
    return scored_df


def fit_and_recommend(
    cycles: DataFrame,
    run_date: date,
    store: Store,
    model_name: str = "fitted_response",
    config: GradientDescentConfig = GradientDescentConfig(),
) -> DataFrame:
    """Fit a model that is quadratic in the controls, use it to optimize each well's controls, and publish the report.

    The masked error metrics for each split are published with the report as ``errors``.
    """
    vectors = build_split_vectors(cycles, assemble_vectors(build_examples(cycles)))
    fitted_model = _fit_clipped_ridge(vectors, INPUT_COLUMNS, INTERACTION_TERMS)
    # Clip the controls only during fitting: the search needs a gradient at any control value.
    search_model = replace(
        fitted_model,
        limits={
            name: bounds
            for name, bounds in fitted_model.limits.items()
            if name not in CONTROL_COLUMNS
        },
    )
    store.models.save_response(search_model, model_name)
    model = store.models.load_response(model_name)
    report = recommend(cycles, model, config).filter(F.lit(model.outcomes == OUTCOMES))
    errors = masked_errors(_score(vectors, model, INPUT_COLUMNS), "split")
    return store.recommendations.publish(report, run_date, errors=errors)
