"""Recent statistics per well: mean outcomes, the speed floor, and diagnostics of controller compliance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from wellcycle.functions.numeric import total
from wellcycle.functions.policy import speed_floor
from wellcycle.operators.examples import build_examples, get_latest_examples
from wellcycle.operators.ordering import apply_lookback_window
from wellcycle.schema import INPUT_COLUMNS, LABEL_COLUMNS, TIME_FEATURE

# Window bounds by age, where 1 is the latest example. Both windows exclude the latest two.
MIN_AGE = 3
MAX_OUTCOME_AGE = 22
MAX_DIAGNOSTIC_AGE = 200

# The 198-step diagnostic window is split into eleven subwindows of this length.
SUBWINDOW_STEPS = 18

# output column: (aggregate function, input column, maximum age)
WINDOW_STATISTICS = {
    "recent_rate": ("avg", "y_rate", MAX_OUTCOME_AGE),
    "recent_speed": ("avg", "y_speed", MAX_OUTCOME_AGE),
    "avg_excess_off_time": ("avg", "fall_est_diff_mins", MAX_DIAGNOSTIC_AGE),
    "shutin_std": ("stddev_pop", "shutin_length", MAX_DIAGNOSTIC_AGE),
    "avg_vent_seconds": ("avg", "well_vent_sec", MAX_DIAGNOSTIC_AGE),
}
OBSERVED_INPUTS = (
    *(
        column
        for _, column, _ in WINDOW_STATISTICS.values()
        if column not in LABEL_COLUMNS
    ),
    TIME_FEATURE,
)
SPEED_FLOOR = f"{speed_floor('recent_speed')} AS speed_floor"


def summarize_recent(
    examples: DataFrame, keys: Sequence[str] = ("uwi",), newest: Sequence[str] = ()
) -> DataFrame:
    """Aggregate examples with an ``age`` column into one row per well.

    Each row holds ``WINDOW_STATISTICS``, the row counts ``n_recent`` and ``n_window`` of the two windows,
    ``speed_floor``, ``last_cycle_time``, and the latest example's values of the columns listed in ``newest``.
    """
    agg_exprs = [
        f"count_if(age BETWEEN {MIN_AGE} AND {MAX_OUTCOME_AGE}) AS n_recent",
        f"count_if(age BETWEEN {MIN_AGE} AND {MAX_DIAGNOSTIC_AGE}) AS n_window",
        *(
            f"{agg_fn}(IF(age BETWEEN {MIN_AGE} AND {max_age}, {column}, NULL)) AS {name}"
            for name, (agg_fn, column, max_age) in WINDOW_STATISTICS.items()
        ),
        f"max(IF(age = 1, {TIME_FEATURE}, NULL)) AS last_cycle_time",
        *(f"max(IF(age = 1, {name}, NULL)) AS {name}" for name in newest),
    ]
    return (
        examples.groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("*", SPEED_FLOOR)
    )


def compute_recent_stats(
    cycles_df: DataFrame, newest: Sequence[str] = (), depth: int = MAX_DIAGNOSTIC_AGE
) -> DataFrame:
    """Apply ``summarize_recent`` to the latest ``depth`` examples of every well that has any.

    ``newest`` may list both model inputs and other columns of ``cycles_df``.
    """
    passthrough_cols = [name for name in newest if name not in INPUT_COLUMNS]
    return summarize_recent(
        get_latest_examples(
            cycles_df, depth, [*OBSERVED_INPUTS, *newest], passthrough_cols
        ),
        newest=newest,
    )


def compute_rolling_stats(
    cycles_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return every example with ``WINDOW_STATISTICS`` and ``speed_floor`` as of its step, plus its own ``columns``."""
    passthrough_cols = [name for name in columns if name not in INPUT_COLUMNS]
    examples = build_examples(
        cycles_df, [*OBSERVED_INPUTS, *columns], keep=passthrough_cols
    )
    rolling_df = apply_lookback_window(
        examples, MAX_DIAGNOSTIC_AGE - 1, _aggregate_sliding_windows
    )
    return rolling_df.selectExpr(*examples.columns, *WINDOW_STATISTICS, SPEED_FLOOR)


def _aggregate_sliding_windows(examples: DataFrame, window: WindowSpec) -> DataFrame:
    """Add rolling statistics, building the long frame from subwindows since Spark recomputes sliding frames per row."""
    outcome_window = window.rowsBetween(1 - MAX_OUTCOME_AGE, 1 - MIN_AGE)
    subwindow = window.rowsBetween(2 - MIN_AGE - SUBWINDOW_STEPS, 1 - MIN_AGE)
    moments = {
        "n": F.count("*"),
        "off_time": F.avg("fall_est_diff_mins"),
        "venting": F.avg("well_vent_sec"),
        "shutin": F.avg("shutin_length"),
        "variance": F.var_pop("shutin_length"),
    }
    partial_stats_df = examples.withColumns(
        {
            "recent_rate": F.avg("y_rate").over(outcome_window),
            "recent_speed": F.avg("y_speed").over(outcome_window),
            "part": F.struct(
                *(
                    moment.over(subwindow).alias(name)
                    for name, moment in moments.items()
                )
            ),
        }
    )
    lags = range(0, MAX_DIAGNOSTIC_AGE - MIN_AGE + 1, SUBWINDOW_STEPS)
    lagged_df = partial_stats_df.withColumns(
        {f"part_{lag}": F.lag("part", lag).over(window) for lag in lags}
    )

    def weighted_mean(template: str) -> str:
        weighted_sum = total(
            [
                f"coalesce(part_{lag}.n * {template.format(part=f'part_{lag}')}, 0D)"
                for lag in lags
            ]
        )
        return f"IF(part.n > 0, {weighted_sum} / least(step + 2 - {MIN_AGE}, {len(lags) * SUBWINDOW_STEPS}), NULL)"

    return lagged_df.selectExpr(
        "*", f"{weighted_mean('{part}.shutin')} AS mean_shutin"
    ).selectExpr(
        "*",
        f"{weighted_mean('{part}.off_time')} AS avg_excess_off_time",
        f"sqrt({weighted_mean('({part}.variance + power({part}.shutin - mean_shutin, 2))')}) AS shutin_std",
        f"{weighted_mean('{part}.venting')} AS avg_vent_seconds",
    )
