"""Compare each well's recommendations with its subsequent actual settings and outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcycle.operators.examples import build_examples
from wellcycle.operators.merge import deduplicate_cycles
from wellcycle.operators.recent import MAX_OUTCOME_AGE, compute_recent_stats
from wellcycle.scratch import materialize

ACTUAL_COLUMNS = {
    "actual_close": "ctl_close",
    "actual_open": "ctl_open",
    "actual_rate": "y_rate",
    "actual_speed": "y_speed",
}


def compare_recommendations_to_actuals(
    report_df: DataFrame, history_df: DataFrame, deltas_df: DataFrame
) -> DataFrame:
    """Join a report built from ``history_df`` with each well's average settings and outcomes since that report.

    An example that starts after all stored cycles contains only delta cycles, so no merged history is needed.
    ``actual_gain`` is relative to the recent rate, and ``n_slow`` counts speeds below the floor, both as of the report.
    """
    watermarks_df = materialize(
        history_df.groupBy("uwi").agg(F.max("start_time").alias("last_stored")),
        "history-ends",
    )
    new_cycles_df = deduplicate_cycles(
        deltas_df.join(watermarks_df, "uwi").filter("start_time > last_stored"),
        ["landed_at", "row_id"],
    )
    recent_stats_df = compute_recent_stats(history_df, depth=MAX_OUTCOME_AGE).select(
        "uwi", "recent_rate", "speed_floor"
    )
    examples_df = build_examples(new_cycles_df, inputs=()).join(
        materialize(recent_stats_df, "recent-outcomes"), "uwi"
    )
    actuals_df = examples_df.groupBy("uwi").agg(
        F.count("*").alias("n_later"),
        *(F.avg(column).alias(name) for name, column in ACTUAL_COLUMNS.items()),
        F.expr("avg(y_rate) - max(recent_rate) AS actual_gain"),
        F.expr("count_if(y_speed < speed_floor) AS n_slow"),
    )
    recommendations_df = report_df.select(
        "uwi", "suggested_close", "suggested_open", "rate_gain_vs_recent"
    )
    return recommendations_df.join(actuals_df, "uwi", "left").fillna(
        0, ["n_later", "n_slow"]
    )
