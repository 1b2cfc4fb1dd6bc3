"""Search for the best control settings using a response model.

A decision point is an example with a ``speed_floor``. The gradient updates run as an array aggregate within that row,
so the search adds no shuffle and no Python UDF, whether it runs once per well or once per cycle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcycle.functions.policy import (
    GradientDescentConfig,
    clipped_gradient_step,
    loss_gradient,
    policy_loss,
)
from wellcycle.models.response import ResponseModel
from wellcycle.operators.examples import (
    to_model_input,
    count_examples,
    get_latest_examples,
)
from wellcycle.operators.recent import (
    MAX_DIAGNOSTIC_AGE,
    MAX_OUTCOME_AGE,
    compute_recent_stats,
    compute_rolling_stats,
)
from wellcycle.operators.report import build_report
from wellcycle.schema import FEATURES, OUTCOMES, CONTROL_COLUMNS, TIME_FEATURE


def _reduce_model(
    cycles_df: DataFrame, model: ResponseModel
) -> tuple[DataFrame, ResponseModel]:
    """Reduce the model to the inputs that the search differentiates by, precomputing its other terms as columns."""
    reduced_model, column_exprs = model.condense(
        (*CONTROL_COLUMNS, TIME_FEATURE),
        **{name: to_model_input(name) for name in FEATURES},
    )
    return (
        cycles_df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in column_exprs.items())
        ),
        reduced_model,
    )


def _search_latest_examples(
    cycles_df: DataFrame,
    model: ResponseModel,
    config: GradientDescentConfig,
    depth: int,
) -> tuple[DataFrame, ResponseModel]:
    """Run gradient descent from each well's latest example, using statistics over its last ``depth`` examples.

    Return the results and the reduced model that applies to those rows.
    """
    cycles_df, model = _reduce_model(cycles_df, model)
    points_df = compute_recent_stats(
        cycles_df, tuple(dict.fromkeys((*model.inputs, *CONTROL_COLUMNS))), depth
    ).filter("n_recent > 0")
    return run_gradient_descent(points_df, model, config), model


def predict_baseline(cycles_df: DataFrame, model: ResponseModel) -> DataFrame:
    """Score each well's latest example with its settings unchanged, and count the examples before it."""
    latest_df = model.score(get_latest_examples(cycles_df, 1, model.inputs))
    return latest_df.join(count_examples(cycles_df), "uwi").selectExpr(
        "uwi",
        "num_steps - 1 AS history_steps",
        "start_time",
        "ctl_close AS last_close",
        "ctl_open AS last_open",
        "pred_rate AS base_rate",
        "pred_speed AS base_speed",
    )


def run_gradient_descent(
    points_df: DataFrame,
    model: ResponseModel,
    config: GradientDescentConfig = GradientDescentConfig(),
) -> DataFrame:
    """Add ``path``, with one struct of both settings and predictions per iteration, from the current settings on."""
    controls = {name: f"element_at(visited, -1).{name}" for name in CONTROL_COLUMNS}
    gradients = {
        name: _build_loss_gradient_expr(
            model, name, model.value("speed", **controls), controls
        )
        for name in CONTROL_COLUMNS
    }
    updated_fields = ", ".join(
        f"{clipped_gradient_step(controls[name], gradients[name], config)} AS {name}"
        for name in CONTROL_COLUMNS
    )
    settings_expr = f"""aggregate(
        array_repeat(0, {config.updates}), array(struct(ctl_close, ctl_open)),
        (visited, update) -> array_append(visited, struct({updated_fields})))"""
    controls = {name: f"s.{name}" for name in CONTROL_COLUMNS}
    field_exprs = controls | {
        f"pred_{outcome}": model.value(outcome, **controls) for outcome in OUTCOMES
    }
    state_fields = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    return points_df.selectExpr(
        "*", f"transform({settings_expr}, s -> struct({state_fields})) AS path"
    )


def _build_loss_expr(state_expr: str) -> str:
    return policy_loss(
        f"{state_expr}.pred_rate", f"{state_expr}.pred_speed", "speed_floor"
    )


def _build_loss_gradient_expr(
    model: ResponseModel, input_name: str, speed_expr: str, controls: dict[str, str]
) -> str:
    return loss_gradient(
        model.slope("rate", input_name, **controls),
        model.slope("speed", input_name, **controls),
        speed_expr,
        "speed_floor",
    )


def iterations(
    cycles_df: DataFrame,
    model: ResponseModel,
    config: GradientDescentConfig = GradientDescentConfig(),
) -> DataFrame:
    """Return one row per search ``iteration`` for each well with a speed floor, with the cumulative ``rate_gain``."""
    paths_df, _ = _search_latest_examples(cycles_df, model, config, MAX_OUTCOME_AGE)
    iterations_df = paths_df.selectExpr(
        "uwi",
        "speed_floor",
        "path[0].pred_rate AS base_rate",
        "posexplode(path) AS (iteration, state)",
    )
    metric_exprs = (
        f"{_build_loss_expr('state')} AS policy_loss",
        "state.pred_rate - base_rate AS rate_gain",
    )
    return iterations_df.selectExpr(
        "uwi", "iteration", "speed_floor", "state.*", *metric_exprs
    )


def summarize_fleet_iterations(iterations_df: DataFrame) -> DataFrame:
    """Aggregate ``iterations`` output into fleet-wide loss, gain and wells below the speed floor, per iteration."""
    return iterations_df.groupBy("iteration").agg(
        F.count("*").alias("n_wells"),
        F.sum("policy_loss").alias("loss_sum"),
        F.sum("rate_gain").alias("gain_sum"),
        F.expr("count_if(pred_speed < speed_floor) AS n_below_floor"),
    )


def recommend(
    cycles_df: DataFrame,
    model: ResponseModel,
    config: GradientDescentConfig = GradientDescentConfig(),
) -> DataFrame:
    """Build the settings report for every well with at least three examples, in one shuffle."""
    paths_df, model = _search_latest_examples(
        cycles_df, model, config, MAX_DIAGNOSTIC_AGE
    )
    search_results_df = paths_df.selectExpr(
        "*",
        "path[0].pred_rate AS base_rate",
        "path[0].pred_speed AS base_speed",
        f"path[{config.updates}].ctl_close AS suggested_close",
        f"path[{config.updates}].ctl_open AS suggested_open",
        f"path[{config.updates}].pred_rate AS pred_rate",
        f"path[{config.updates}].pred_speed AS pred_speed",
    )
    suggested_controls = {"ctl_close": "suggested_close", "ctl_open": "suggested_open"}
    time_gradient = _build_loss_gradient_expr(
        model, TIME_FEATURE, "pred_speed", suggested_controls
    )
    return build_report(
        search_results_df.selectExpr("*", f"{time_gradient} AS dloss_dtime")
    )


def backtest(
    cycles_df: DataFrame,
    model: ResponseModel,
    config: GradientDescentConfig = GradientDescentConfig(),
) -> DataFrame:
    """Run the search at every historical example and aggregate its recommendations per well and month."""
    cycles_df, model = _reduce_model(cycles_df, model)
    points_df = compute_rolling_stats(cycles_df, model.inputs).filter(
        "recent_speed IS NOT NULL"
    )
    endpoints_df = run_gradient_descent(points_df, model, config).selectExpr(
        "uwi",
        "trunc(CAST(start_time AS date), 'MONTH') AS month_start",
        "speed_floor",
        "path[0] AS before",
        f"path[{config.updates}] AS after",
    )
    return endpoints_df.groupBy("uwi", "month_start").agg(
        F.count("*").alias("n_decisions"),
        F.expr("avg(after.pred_rate - before.pred_rate) AS avg_gain"),
        F.avg("after.ctl_close").alias("avg_suggested_close"),
        F.avg("after.ctl_open").alias("avg_suggested_open"),
        F.expr("count_if(before.pred_speed < speed_floor) AS n_slow_before"),
        F.expr("count_if(after.pred_speed < speed_floor) AS n_slow_after"),
    )


def grid_search(
    cycles_df: DataFrame,
    model: ResponseModel,
    config: GradientDescentConfig = GradientDescentConfig(),
) -> DataFrame:
    """Return each well's best integer setting changes within ``config.reach``, alongside the gradient descent loss.

    Ties are broken by the smallest total change, then the lower close change, then the lower open change.
    """
    deltas_expr = f"explode(sequence(-{int(config.reach)}, {int(config.reach)}))"
    controls = {
        "ctl_close": "(ctl_close + diff_close)",
        "ctl_open": "(ctl_open + diff_open)",
    }
    paths_df, model = _search_latest_examples(cycles_df, model, config, MAX_OUTCOME_AGE)
    loss_exprs = (
        f"{_build_loss_expr('path[0]')} AS base_loss",
        f"{_build_loss_expr(f'path[{config.updates}]')} AS search_loss",
    )
    candidates_df = (
        paths_df.selectExpr("*", *loss_exprs)
        .selectExpr("*", f"{deltas_expr} AS diff_close")
        .selectExpr("*", f"{deltas_expr} AS diff_open")
        .selectExpr(
            "*",
            *(
                f"{model.value(outcome, **controls)} AS pred_{outcome}"
                for outcome in OUTCOMES
            ),
        )
    )
    sort_key = (
        f"struct({policy_loss('pred_rate', 'pred_speed', 'speed_floor')} AS grid_loss, "
        "abs(diff_close) + abs(diff_open) AS distance, diff_close, diff_open, pred_rate, pred_speed)"
    )
    best_df = candidates_df.groupBy("uwi", "base_loss", "search_loss").agg(
        F.expr(f"min({sort_key}) AS best")
    )
    best_cols = (
        f"best.{name}"
        for name in ("diff_close", "diff_open", "pred_rate", "pred_speed", "grid_loss")
    )
    return best_df.select("uwi", *best_cols, "base_loss", "search_loss")
