"""Measure the monthly drift of each model input relative to a network's training sequences."""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcycle.functions.numeric import name_at
from wellcycle.operators.examples import INPUT_VECTOR, build_examples
from wellcycle.operators.sequences import Sequences
from wellcycle.schema import INPUT_COLUMNS
from wellcycle.scratch import materialize, scratch_scope

N_BINS = 10
# Lower bound on a bin's fraction, so that the logarithm is defined for empty bins.
MIN_BIN_FRACTION = 0.0001
# Monotonic buckets, 64 per power of two. There are under 40,000, each with under 200,000 distinct float32 values.
LOG_BUCKET_EXPR = (
    "IF(value = 0, 0, int(signum(value) * (floor(64 * log2(abs(value))) + 10000)))"
)


class InputBaseline(NamedTuple):
    """Baseline distribution of one input: minimum, maximum, nine bin edges and the fraction of values in each bin."""

    least: float
    greatest: float
    edges: list[float]
    shares: list[float]


def compute_input_baselines(sequences: Sequences) -> list[InputBaseline]:
    """Compute each input's exact deciles over all steps, in ``INPUT_COLUMNS`` order. Empty if there are no steps.

    The steps are never sorted. The first pass counts values per log bucket to find the bucket of each target rank. The
    second counts each distinct value in those buckets. Both aggregate map-side, so repeated readings cause no skew.
    """
    exploded_df = sequences.segments.selectExpr("explode(x) AS inputs").selectExpr(
        "posexplode(inputs) AS (position, value)"
    )
    values_df = exploded_df.selectExpr("*", f"{LOG_BUCKET_EXPR} AS cell")
    bucket_key = ["position", "cell"]
    with scratch_scope(values_df.sparkSession):
        buckets_df = _compute_cumulative_counts(
            values_df, ["position"], "cell"
        ).withColumn("m", F.expr("sum(n) OVER (PARTITION BY position)"))
        ranks_df = buckets_df.selectExpr("*", f"explode(sequence(0, {N_BINS})) AS k")
        ranks_df = ranks_df.selectExpr(
            "*", f"greatest((k * m + {N_BINS - 1}) DIV {N_BINS}, 1) - before AS rank"
        )
        targets_df = ranks_df.filter("rank BETWEEN 1 AND n").selectExpr(
            *bucket_key, "k", "m", "rank", "before AS below"
        )
        # There are only eleven target ranks per input, so they are safe to broadcast.
        targets_df = F.broadcast(materialize(targets_df, "decile-cells"))
        deciles_df = _compute_cumulative_counts(
            values_df.join(targets_df, bucket_key, "left_semi"), bucket_key, "value"
        ).join(targets_df, bucket_key)
        deciles_df = deciles_df.filter("rank - before BETWEEN 1 AND n")
        deciles = sorted(
            deciles_df.selectExpr(
                "position", "k", "double(value)", "(below + before + n) / m"
            ).collect()
        )

    baselines = []
    for start in range(0, len(deciles), N_BINS + 1):
        _, _, (min_value, *edges, max_value), (_, *cdf) = zip(
            *deciles[start : start + N_BINS + 1]
        )
        baselines.append(
            InputBaseline(
                min_value,
                max_value,
                edges,
                [high - low for low, high in zip([0, *cdf], cdf)],
            )
        )
    return baselines


def _compute_cumulative_counts(
    df: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Count rows per group and ``order_col`` value as ``n``, with the group's preceding row count as ``before``."""
    counts_df = df.groupBy(*group_cols, order_col).agg(F.count("*").alias("n"))
    return counts_df.withColumn(
        "before",
        F.sum("n").over(Window.partitionBy(*group_cols).orderBy(order_col))
        - F.col("n"),
    )


def compute_input_drift(
    cycles_df: DataFrame, training_sequences: Sequences
) -> DataFrame:
    """Compare the examples built from ``cycles_df`` with ``training_sequences``, per month and input.

    ``n_outside`` counts the values outside the baseline's range. ``psi``, the population stability index, compares the
    fractions in the ten baseline decile bins; a value on an edge belongs to the lower bin. As a rule of thumb, under
    0.1 is stable and over 0.25 calls for retraining. Both are null if the baseline has no steps.
    """
    baselines = compute_input_baselines(training_sequences)
    inputs_df = build_examples(cycles_df).selectExpr(
        "trunc(CAST(start_time AS date), 'month') AS month_start",
        f"CAST({INPUT_VECTOR} AS array<float>) AS inputs",
    )
    value = F.col("value")
    position = F.col("position")
    min_value, max_value = (
        _lookup_literal_array(
            [getattr(baseline, bound) for baseline in baselines], position
        )
        for bound in ("least", "greatest")
    )
    edges = (
        _lookup_literal_array([baseline.edges[k] for baseline in baselines], position)
        for k in range(N_BINS - 1)
    )
    grouped = inputs_df.selectExpr(
        "month_start", "posexplode(inputs) AS (position, value)"
    ).groupBy(
        "month_start",
        "position",
        sum((edge < value).cast("int") for edge in edges).alias("bin"),
    )
    is_out_of_range = (value < min_value) | (value > max_value)
    bin_counts_df = grouped.agg(
        F.count("*").alias("n"), F.sum(is_out_of_range.cast("int")).alias("outside")
    )

    def compute_psi_term(bin_index: int) -> Column:
        observed_fraction = F.sum(
            F.when(F.col("bin") == bin_index, F.col("n"))
        ) / F.sum("n")
        p = F.greatest(observed_fraction, F.lit(MIN_BIN_FRACTION))
        q = _lookup_literal_array(
            [
                max(baseline.shares[bin_index], MIN_BIN_FRACTION)
                for baseline in baselines
            ],
            position,
        )
        return (p - q) * F.log(p / q)

    psi = sum(map(compute_psi_term, range(N_BINS))).alias("psi")
    monthly_df = bin_counts_df.groupBy("month_start", "position").agg(
        F.sum("n").alias("n_examples"), F.sum("outside"), psi
    )
    feature_expr = f"{name_at(INPUT_COLUMNS, 'position')} AS feature"
    return monthly_df.selectExpr(
        "month_start", feature_expr, "n_examples", "`sum(outside)` AS n_outside", "psi"
    )


def _lookup_literal_array(values: list[float], position: Column) -> Column:
    return F.get(F.from_json(F.lit(json.dumps(values)), "array<double>"), position)
