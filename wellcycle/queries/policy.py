"""Queries for scoring and settings search with response models."""

from pyspark.sql import DataFrame, SparkSession

from wellcycle.operators import metrics, recent, report, search
from wellcycle.operators.examples import build_examples
from wellcycle.operators.follow_up import compare_recommendations_to_actuals
from wellcycle.plans import fit
from wellcycle.queries.common import (
    RUN_DATE,
    history,
    create_empty_store,
    load_response_model,
)
from wellcycle.schema import LABEL_COLUMNS, CONTROL_COLUMNS
from wellcycle.sources.tables import read_table

OUTCOME_COLUMNS = ("recent_rate", "recent_speed", "speed_floor")
DIAGNOSTIC_COLUMNS = ("avg_excess_off_time", "shutin_std", "avg_vent_seconds")


def recent_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each well's recent mean rate and speed, and the speed floor used by the search."""
    stats_df = recent.compute_recent_stats(
        history(spark, folder), depth=recent.MAX_OUTCOME_AGE
    )
    return stats_df.select("uwi", "n_recent", *OUTCOME_COLUMNS)


def controller_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each well's recent excess off time, shut-in standard deviation and vent time."""
    stats_df = recent.compute_recent_stats(history(spark, folder))
    return stats_df.select("uwi", "n_window", *DIAGNOSTIC_COLUMNS, "last_cycle_time")


def rolling_well_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return rolling outcomes and controller diagnostics as of every step of every well."""
    return recent.compute_rolling_stats(history(spark, folder)).select(
        "uwi", "step", *OUTCOME_COLUMNS, *DIAGNOSTIC_COLUMNS
    )


def score_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored response model's predicted rate and speed alongside the labels for every example."""
    model = load_response_model(spark, folder)
    scored_df = model.score(build_examples(history(spark, folder), model.inputs))
    return scored_df.select("uwi", "step", *LABEL_COLUMNS, "pred_rate", "pred_speed")


def well_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the response model's masked error metrics per well."""
    return metrics.masked_errors(score_examples(spark, folder), "uwi")


def baseline_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each well's next rate and speed with its settings unchanged."""
    return search.predict_baseline(
        history(spark, folder), load_response_model(spark, folder)
    )


def policy_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per well and iteration of the settings search."""
    iterations_df = search.iterations(
        history(spark, folder), load_response_model(spark, folder)
    )
    return iterations_df.select(
        "uwi",
        "iteration",
        *CONTROL_COLUMNS,
        "speed_floor",
        "pred_rate",
        "pred_speed",
        "policy_loss"
    )


def search_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fleet-wide loss and gain for each iteration of the settings search."""
    return search.summarize_fleet_iterations(
        search.iterations(history(spark, folder), load_response_model(spark, folder))
    )


def settings_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find each well's best settings on a unit-spaced grid covering the range of the iterative search."""
    return search.grid_search(
        history(spark, folder), load_response_model(spark, folder)
    )


def policy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the settings search, aggregating its recommendations by well and month."""
    return search.backtest(history(spark, folder), load_response_model(spark, folder))


def _build_recommendation_report(spark: SparkSession, folder: str) -> DataFrame:
    return search.recommend(history(spark, folder), load_response_model(spark, folder))


def recommendation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily settings report from the history and the response model, and read it back."""
    return create_empty_store(spark).recommendations.publish(
        _build_recommendation_report(spark, folder), RUN_DATE
    )


def recommendation_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each well's recommendation with the actual settings, gas rate and plunger speed of subsequent cycles."""
    return compare_recommendations_to_actuals(
        _build_recommendation_report(spark, folder),
        history(spark, folder),
        read_table(spark, folder, "cycle_deltas"),
    )


def top_gain_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 wells by predicted gas rate gain, with their suggested settings."""
    return report.get_top_gain_wells(_build_recommendation_report(spark, folder))


def fleet_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the predicted change in gas rate if every well applied its suggested settings."""
    return report.summarize_fleet_gain(_build_recommendation_report(spark, folder))


def setting_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of the predicted gain, and of current versus suggested speeds and triggers."""
    return report.compute_histograms(_build_recommendation_report(spark, folder))


def fit_value_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ridge baselines for rate and speed on the training wells, and score all examples."""
    return fit.fit_baseline(history(spark, folder), create_empty_store(spark).models)


def fit_history_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a tabular model with rolling features from each well's recent cycles, and score all examples."""
    return fit.fit_with_rolling_features(
        history(spark, folder), create_empty_store(spark).models
    )


def fit_and_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a response model to the history and use it to publish the settings report."""
    return fit.fit_and_recommend(
        history(spark, folder), RUN_DATE, create_empty_store(spark)
    )
