"""Fleet-wide profiling of the cycle history: data quality counts, feature distributions, and well activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcycle.functions.numeric import (
    INFINITY,
    array_of,
    exceeds,
    finite_or_null,
    name_at,
    number,
)
from wellcycle.operators.cleaning import filter_valid_cycles
from wellcycle.operators.examples import INPUT_RANGE
from wellcycle.operators.impute import empty_columns
from wellcycle.schema import FEATURES

DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# A KLL sketch of this size has a normalised rank error of at most about 0.0003.
QUANTILE_SKETCH_SIZE = 10_000
# Sketches are merged in two stages: first into this many task groups, then per feature.
SKETCH_GROUPS = 256
SKETCH_BITS = 14
CYCLE_DAY = "CAST(start_time AS date) AS cycle_day"


def _with_all_features(stats_df: DataFrame) -> DataFrame:
    """Add the feature name for each position, and a row of nulls for any missing position."""
    positions_df = stats_df.sparkSession.range(
        len(FEATURES), numPartitions=1
    ).selectExpr("int(id) AS position")
    feature_expr = f"{name_at(FEATURES, 'position')} AS feature"
    return positions_df.join(stats_df, "position", "left").selectExpr(feature_expr, "*")


def profile_features(cycles_df: DataFrame) -> DataFrame:
    """Return each feature's null, NaN, infinite and out-of-range counts, min and max, and count of wells lacking it."""
    lower_bound, upper_bound = map(number, INPUT_RANGE)
    conditions = {
        "n_null": "value IS NULL",
        "n_nan": "isnan(value)",
        "n_infinite": f"abs(value) = {INFINITY}",
        "n_finite": "finite IS NOT NULL",
        "n_below": f"finite < {lower_bound}",
        "n_above": f"finite > {upper_bound}",
    }
    arrays_df = cycles_df.selectExpr(f"{array_of(FEATURES)} AS features")
    readings_df = arrays_df.selectExpr("posexplode(features) AS (position, value)")
    values_df = readings_df.selectExpr("*", f"{finite_or_null('value')} AS finite")
    stats_df = values_df.groupBy("position").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ),
        F.min("finite").alias("min_value"),
        F.max("finite").alias("max_value"),
    )
    defaults_df = empty_columns(cycles_df).selectExpr(
        "posexplode(defaults) AS (position, value)"
    )
    empty_wells_df = defaults_df.groupBy("position").agg(
        F.count("value").alias("n_empty_wells")
    )
    return _with_all_features(stats_df.join(empty_wells_df, "position", "left")).fillna(
        0, [*conditions, "n_empty_wells"]
    )


def compute_feature_quantiles(
    cycles_df: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Estimate quantiles of each feature's finite raw readings in valid cycles, using bounded-size KLL sketches."""
    sketches_expr = array_of(
        f"kll_sketch_agg_double({finite_or_null(name)}, {QUANTILE_SKETCH_SIZE})"
        for name in FEATURES
    )
    valid_df = filter_valid_cycles(cycles_df)
    sketches_expr = F.expr(f"{sketches_expr} AS sketches")
    grouped = valid_df.withColumn(
        "task_group", F.spark_partition_id() % SKETCH_GROUPS
    ).groupBy("task_group")
    # Union in empty sketches so that every feature gets a result even when there are no valid cycles.
    sketches_df = (
        grouped.agg(sketches_expr)
        .select("sketches")
        .union(valid_df.limit(0).agg(sketches_expr))
    )
    by_position = sketches_df.selectExpr(
        "posexplode(sketches) AS (position, part)"
    ).groupBy("position")
    merge_expr = "reduce(slice(parts, 2, size(parts)), parts[0], (a, b) -> kll_sketch_merge_double(a, b)) AS sketch"
    merged_df = by_position.agg(F.collect_list("part").alias("parts")).selectExpr(
        "position", merge_expr
    )
    count_expr = "kll_sketch_get_n_double(sketch)"
    ranks_expr = array_of(number(pct / 100) for pct in percentiles)
    quantiles_df = merged_df.selectExpr(
        f"{name_at(FEATURES, 'position')} AS feature",
        f"{count_expr} AS n",
        f"IF({count_expr} > 0, kll_sketch_get_quantile_double(sketch, {ranks_expr}), NULL) AS quantiles",
    )
    exploded_df = quantiles_df.selectExpr(
        "*", f"posexplode({array_of(map(str, percentiles))}) AS (i, pct)"
    )
    return exploded_df.selectExpr(
        "feature", "pct", "n", "quantiles[i] AS quantile_value"
    )


def estimate_active_wells(cycles_df: DataFrame, window_days: int = 7) -> DataFrame:
    """For each day with cycles, count them and estimate distinct wells that day and over the last ``window_days``.

    Each day is summarised by one HyperLogLog sketch, which is merged into every trailing window containing that day.
    """
    wells_sketch = F.hll_sketch_agg(F.xxhash64("uwi"), SKETCH_BITS).alias("wells")
    daily_df = cycles_df.groupBy(F.col("start_time").cast("date").alias("day")).agg(
        F.count("*").alias("n"), wells_sketch
    )
    exploded_df = daily_df.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS later"
    )
    windows_df = exploded_df.groupBy(F.expr("date_add(day, later) AS cycle_day")).agg(
        F.expr("max(IF(later = 0, n, NULL)) AS n_cycles"),
        F.expr("max(IF(later = 0, hll_sketch_estimate(wells), NULL)) AS wells_day"),
        F.expr("hll_sketch_estimate(hll_union_agg(wells)) AS wells_week"),
    )
    return windows_df.filter("n_cycles IS NOT NULL")


def aggregate_daily_production(cycles_df: DataFrame) -> DataFrame:
    """Return the cycle count, total gas, plunger arrival count and mean arrival speed per well and day."""
    speed_expr = (
        f"IF({exceeds('plunger_speed', 1)}, {finite_or_null('plunger_speed')}, NULL)"
    )
    return cycles_df.groupBy("uwi", F.expr(CYCLE_DAY)).agg(
        F.count("*").alias("n_cycles"),
        F.expr(f"coalesce(sum({finite_or_null('gas_per_cycle')}), 0D) AS gas_total"),
        F.expr(f"count({speed_expr}) AS n_arrivals"),
        F.expr(f"avg({speed_expr}) AS avg_speed"),
    )
