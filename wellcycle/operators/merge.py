"""Merge delta cycles into the history. Deltas overlap by design; stored rows take precedence, then the first to land."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcycle.functions.numeric import array_of, name_at
from wellcycle.operators.ordering import top_n_per_group
from wellcycle.schema import CYCLE_KEY, FEATURES
from wellcycle.scratch import materialize


def deduplicate_cycles(
    cycles_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row for each cycle key, ordered by ``order_by``."""
    return top_n_per_group(cycles_df, CYCLE_KEY, order_by).drop("rank")


def filter_new_cycles(cycles_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the cycles whose key is not in the history. Only the history's distinct keys are read and shuffled."""
    return cycles_df.join(
        history_df.select(*CYCLE_KEY).distinct(), list(CYCLE_KEY), "left_anti"
    )


def get_matching_history_rows(history_df: DataFrame, cycles_df: DataFrame) -> DataFrame:
    """Return the history rows whose key is in ``cycles_df``. If ``cycles_df`` is small, the history is not shuffled."""
    return history_df.join(cycles_df.select(*CYCLE_KEY), list(CYCLE_KEY), "left_semi")


def find_overlap_conflicts(deltas_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Find the values that a merge would discard. For each delta row that matches no stored version of its cycle,
    return one row per feature that differs from the oldest version.

    Duplicates never cause a many-to-many join: matches are found by joining on the feature values, and the history is
    deduplicated to the oldest version before it is joined to the delta rows.
    """
    key_cols = list(CYCLE_KEY)
    readings_expr = f"{array_of(FEATURES)} AS readings"
    incoming_df = deltas_df.selectExpr(
        *key_cols, "row_id AS delta_row_id", readings_expr
    )
    delta_keys_df = materialize(deltas_df.select(*key_cols).distinct(), "pulled-cycles")
    stored_df = history_df.join(delta_keys_df, key_cols, "left_semi").selectExpr(
        *key_cols, "row_id", readings_expr
    )
    versions_df = materialize(
        stored_df.groupBy(*key_cols, "readings").agg(F.min("row_id").alias("row_id")),
        "stored-variants",
    )
    oldest_df = materialize(
        deduplicate_cycles(versions_df, ["row_id"]).selectExpr(
            *key_cols, "readings AS stored"
        ),
        "oldest-copies",
    )
    # Force sort-merge joins: Spark estimates an array's size as one element, so it would broadcast millions of rows.
    conflicts_df = incoming_df.join(
        versions_df.hint("merge"), [*key_cols, "readings"], "left_anti"
    ).join(oldest_df.hint("merge"), key_cols)
    value_pairs_df = conflicts_df.selectExpr(
        "delta_row_id",
        *key_cols,
        "posexplode(arrays_zip(stored, readings)) AS (position, pair)",
    )
    return value_pairs_df.filter("NOT pair.stored <=> pair.readings").selectExpr(
        "delta_row_id",
        f"{name_at(FEATURES, 'position')} AS feature",
        *key_cols,
        "pair.stored AS stored_value",
        "pair.readings AS pulled_value",
    )
