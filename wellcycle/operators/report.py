"""The 19-column settings report and its fleet-wide summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcycle.functions.numeric import clamp
from wellcycle.functions.policy import policy_loss
from wellcycle.schema import REPORT_VALUE_COLUMNS
from wellcycle.scratch import materialize

DEFAULT_TOP_N = 20
GAIN_TOLERANCE = 1e-6

# The report columns that get a histogram; the open trigger is clamped to between 0 and 200 psi.
AUTO_RANGE_SERIES = (
    "rate_gain",
    "pred_speed",
    "base_speed",
    "suggested_close",
    "last_close",
)
OPEN_TRIGGER_SERIES = ("suggested_open", "last_open")
OPEN_TRIGGER_RANGE = (0.0, 200.0)


def build_report(search_results_df: DataFrame) -> DataFrame:
    """Project decision points, with their recent statistics and search results, onto the report schema."""
    derived_exprs = {
        "rate_gain": "pred_rate - base_rate",
        "rate_gain_vs_recent": "pred_rate - recent_rate",
        "last_close": "ctl_close",
        "diff_close": "suggested_close - ctl_close",
        "last_open": "ctl_open",
        "diff_open": "suggested_open - ctl_open",
        "policy_loss": policy_loss("pred_rate", "pred_speed", "speed_floor"),
    }
    return search_results_df.selectExpr(
        "uwi",
        *(
            f"{derived_exprs.get(name, name)} AS {name}"
            for name in REPORT_VALUE_COLUMNS
        ),
    )


def get_top_gain_wells(report_df: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` wells by rate gain, with their one-based ``gain_rank`` and suggested settings."""
    order = (F.desc("rate_gain"), "uwi")
    output_cols = (
        "rate_gain",
        "pred_rate",
        "pred_speed",
        "last_close",
        "suggested_close",
        "last_open",
        "suggested_open",
    )
    rank = F.row_number().over(Window.orderBy(*order)).alias("gain_rank")
    return report_df.orderBy(*order).limit(n).select(rank, "uwi", *output_cols)


def summarize_fleet_gain(report_df: DataFrame) -> DataFrame:
    """Return a single row with the fleet's predicted production and gain under the suggested settings."""
    is_gaining = F.col("rate_gain") > GAIN_TOLERANCE
    is_losing = F.col("rate_gain") < -GAIN_TOLERANCE
    zero = F.lit(0.0)
    return report_df.agg(
        F.count("*").alias("n_wells"),
        F.coalesce(F.sum("pred_rate"), zero).alias("total_pred_rate"),
        F.coalesce(F.sum("rate_gain"), zero).alias("total_gain"),
        F.count_if(is_gaining).alias("n_gaining"),
        F.count_if(is_losing).alias("n_losing"),
        F.coalesce(F.sum(F.when(is_gaining, F.col("rate_gain"))), zero).alias(
            "gaining_total"
        ),
    )


def compute_histograms(report_df: DataFrame, bins: int = 100) -> DataFrame:
    """Count wells per series and bin, including empty bins. A series spans ``lo`` to ``hi``, one unit if constant."""
    clamped_exprs = (
        f"{clamp(name, *OPEN_TRIGGER_RANGE)} AS {name}" for name in OPEN_TRIGGER_SERIES
    )
    series_df = materialize(
        report_df.selectExpr(*AUTO_RANGE_SERIES, *clamped_exprs), "histogram-series"
    )
    values_df = series_df.unpivot([], series_df.columns, "series", "value")
    margin_expr = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges_df = values_df.groupBy("series").agg(
        F.expr(f"min(value) - {margin_expr} AS lo"),
        F.expr(f"max(value) + {margin_expr} AS hi"),
    )
    # There is one range per series, so only seven rows are broadcast.
    binned_df = values_df.join(F.broadcast(ranges_df), "series").selectExpr(
        "series",
        f"int(least(floor({bins} * (value - lo) / (hi - lo)), {bins - 1})) AS bin",
        "lo",
        "hi",
        "1 AS n",
    )
    empty_bins_df = ranges_df.selectExpr(
        "series", f"explode(sequence(0, {bins - 1})) AS bin", "lo", "hi", "0 AS n"
    )
    return (
        binned_df.union(empty_bins_df)
        .groupBy("series", "bin", "lo", "hi")
        .agg(F.sum("n").alias("n_wells"))
    )
