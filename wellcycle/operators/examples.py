"""Build training examples: a valid cycle, the next two control settings, and the resulting rate and speed.

The close trigger ends the next cycle's flow and the open trigger ends the shut-in after that, so an example spans
three valid cycles, and a well's last two cycles have no example yet.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcycle.functions.dates import SECONDS_PER_DAY
from wellcycle.functions.numeric import all_finite, array_of, clamp_unchecked, number
from wellcycle.operators.cleaning import (
    IS_VALID_CYCLE,
    MISSING_SENTINEL,
    clean_reading,
    count_validation_failures,
    fill_null_reading,
    filter_valid_cycles,
)
from wellcycle.operators.ordering import (
    BLOCK_COLUMN,
    TargetPartitioning,
    Ordering,
    top_n_per_group,
)
from wellcycle.schema import (
    CLOSE_TRIGGER,
    CYCLE_ORDER,
    FEATURES,
    LABEL_COLUMNS,
    OPEN_TRIGGER,
    CONTROL_COLUMNS,
)
from wellcycle.scratch import materialize

# Valid ranges for model inputs and labels, and the minimum number of examples a well needs to be published.
INPUT_RANGE = (-100.0, 1e6)
LABEL_RANGE = (0.0, 2000.0)
MIN_STEPS = 1000

LEAD_STRUCTS = ("second", "third")
LOOK_AHEAD_CYCLES = len(LEAD_STRUCTS)
LOOK_AHEAD_READINGS = (
    CLOSE_TRIGGER,
    OPEN_TRIGGER,
    "gas_per_cycle",
    "flow_length",
    "shutin_length",
    "plunger_speed",
)

INPUT_VECTOR = f"concat(features, {array_of(CONTROL_COLUMNS)})"
IS_FINITE_EXAMPLE = f"({all_finite('features')} AND {all_finite(array_of(CONTROL_COLUMNS + LABEL_COLUMNS))})"


def _fill_nan(value: str) -> str:
    return f"nanvl({value}, {number(MISSING_SENTINEL)})"


def to_model_input(reading: str) -> str:
    """Return a SQL expression that fills null and NaN in a raw reading and clamps it to ``INPUT_RANGE``."""
    return clamp_unchecked(_fill_nan(fill_null_reading(reading)), *INPUT_RANGE)


def to_label(outcome: str) -> str:
    """Return a SQL expression that clamps an outcome to ``LABEL_RANGE``. Unknown outcomes become 0 ("no label")."""
    return clamp_unchecked(_fill_nan(outcome), *LABEL_RANGE)


def _build_look_ahead_columns() -> list[str]:
    """Return the SQL expressions for an example's controls and labels, read from the ``LEAD_STRUCTS`` columns."""
    days = f"(({clean_reading('second.flow_length')} + {clean_reading('third.shutin_length')}) / {SECONDS_PER_DAY}D)"
    rate = f"{clean_reading('second.gas_per_cycle')} / {days}"
    return [
        f"{to_model_input(f'second.{CLOSE_TRIGGER}')} AS ctl_close",
        f"{to_model_input(f'third.{OPEN_TRIGGER}')} AS ctl_open",
        f"{to_label(rate)} AS y_rate",
        f"{to_label('third.plunger_speed')} AS y_speed",
    ]


def _project_for_shuffle(
    cycles: DataFrame,
    inputs: Sequence[str] | None,
    extra_cols: Sequence[str],
    element: str = "double",
) -> tuple[DataFrame, list[str]]:
    """Return the valid cycles pruned to the columns to shuffle, and the post-shuffle expressions for the examples."""
    required_cols = {
        "uwi",
        *CYCLE_ORDER,
        *LOOK_AHEAD_READINGS,
        *(inputs or ()),
        *extra_cols,
    }
    shuffle_cols = [name for name in cycles.columns if name in required_cols]
    if inputs is None:
        features = array_of(f"{element}({to_model_input(name)})" for name in FEATURES)
        shuffle_cols.append(f"{features} AS features")
    feature_cols = (
        ["features"]
        if inputs is None
        else [
            f"{to_model_input(name)} AS {name}" for name in FEATURES if name in inputs
        ]
    )
    return filter_valid_cycles(cycles).selectExpr(*shuffle_cols), [
        "cycle_index",
        "start_time",
        *feature_cols,
        *_build_look_ahead_columns(),
    ]


def build_examples(
    cycles: DataFrame,
    inputs: Sequence[str] | None = None,
    *,
    keep: Sequence[str] = (),
    tally: Sequence[str] = (),
    min_steps: int | None = None,
    destination: TargetPartitioning | None = None,
    element: str = "double",
) -> DataFrame:
    """Build one row per ``uwi`` and ``step``, with the cycle's index, start time, features, controls and labels.

    Args:
        cycles: raw cycles with a ``row_id`` that breaks ties between duplicates of a cycle.
        inputs: the features to output, one column each. By default all 77 are returned in the ``features`` array.
        keep: columns to pass through from the example's first cycle. May include ``block``, by which the result is
            partitioned.
        tally: columns to sum over the example's three cycles.
        min_steps: if given, keep only wells with at least this many examples, and add the count as ``num_steps``.
        destination: if given, the partitioning to build the examples in, instead of partitioning by well and block.
        element: the element type of ``features``; the cast is applied before the shuffle.
    """
    df, columns = _project_for_shuffle(
        cycles.drop(BLOCK_COLUMN), inputs, [*keep, *tally], element
    )
    ordering = Ordering.plan(cycles, "uwi", CYCLE_ORDER)
    df = ordering.locate(
        df,
        "step",
        "n_usable",
        [*LOOK_AHEAD_READINGS, *tally],
        LEAD_STRUCTS,
        destination,
    )
    columns += [
        *keep,
        *(f"{name} + second.{name} + third.{name} AS {name}" for name in tally),
    ]
    if min_steps is not None:
        df = df.filter(f"n_usable - {LOOK_AHEAD_CYCLES} >= {min_steps}")
        columns.append(f"n_usable - {LOOK_AHEAD_CYCLES} AS num_steps")
    return df.filter("third IS NOT NULL").selectExpr("uwi", "step", *columns)


def get_latest_examples(
    cycles: DataFrame,
    n: int,
    inputs: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each well's latest ``n`` examples, with a 1-based ``age``. Older cycles are dropped before the shuffle."""
    df, columns = _project_for_shuffle(cycles, inputs, keep)
    desc_order = [F.desc(name) for name in CYCLE_ORDER]
    window = Window.partitionBy("uwi").orderBy(*desc_order)
    lead_cols = {
        name: F.lag(F.struct(*LOOK_AHEAD_READINGS), i + 1).over(window)
        for i, name in enumerate(LEAD_STRUCTS)
    }
    df = (
        top_n_per_group(df, ["uwi"], desc_order, n + LOOK_AHEAD_CYCLES)
        .withColumns(lead_cols)
        .filter(f"rank > {LOOK_AHEAD_CYCLES}")
    )
    return df.selectExpr("uwi", f"rank - {LOOK_AHEAD_CYCLES} AS age", *columns, *keep)


def count_examples(cycles: DataFrame) -> DataFrame:
    """Return each well's example count as ``num_steps``, possibly 0, without building the examples."""
    return cycles.groupBy("uwi").agg(
        F.expr(
            f"greatest(count_if({IS_VALID_CYCLE}) - {LOOK_AHEAD_CYCLES}, 0) AS num_steps"
        )
    )


def summarize_rejects(cycles: DataFrame, min_steps: int = MIN_STEPS) -> DataFrame:
    """Return each well's rejected cycle counts by reason, its example count, and whether that meets ``min_steps``."""
    counts_df = count_validation_failures(cycles).selectExpr(
        "*", f"greatest(n_usable - {LOOK_AHEAD_CYCLES}, 0) AS n_examples"
    )
    return counts_df.selectExpr("*", f"n_examples >= {min_steps} AS has_min_history")


def require_finite(examples_df: DataFrame) -> DataFrame:
    """Return the examples unchanged, failing with the well's ID if any value is null, NaN or infinite."""
    return examples_df.filter(
        f"assert_true({IS_FINITE_EXAMPLE}, concat('non-finite value in an example of well ', uwi)) IS NULL"
    )


def audit_finite(examples_df: DataFrame) -> DataFrame:
    """Count each well's examples (``n_examples``) and those with a null, NaN or infinite value (``n_non_finite``)."""
    non_finite_count = F.expr(f"count_if(NOT {IS_FINITE_EXAMPLE}) AS n_non_finite")
    return examples_df.groupBy("uwi").agg(
        F.count("*").alias("n_examples"), non_finite_count
    )


def drop_non_finite_wells(examples_df: DataFrame) -> DataFrame:
    """Drop every well flagged by ``audit_finite``. This is the lenient alternative to ``require_finite``."""
    invalid_wells_df = (
        audit_finite(examples_df).filter("n_non_finite > 0").select("uwi")
    )
    return examples_df.join(
        materialize(invalid_wells_df, "non-finite-wells"), "uwi", "left_anti"
    )


def find_rebuild_points(cycles: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Find the point from which examples must be rebuilt, for each well with cycles in ``changed_df``.

    The rebuild starts two valid cycles before the first change: ``rebuild_from`` is that cycle's sort key and
    ``first_step`` is the step of its example. Earlier examples are unaffected.
    """
    sort_key = F.struct(*CYCLE_ORDER)
    first_changes_df = materialize(
        changed_df.groupBy("uwi").agg(F.min(sort_key).alias("place")), "first-changes"
    )
    earlier_df = (
        filter_valid_cycles(cycles)
        .select("uwi", *CYCLE_ORDER)
        .join(first_changes_df, "uwi")
        .filter(sort_key < F.col("place"))
    )
    lookback_df = top_n_per_group(
        earlier_df, ["uwi"], [F.desc(name) for name in CYCLE_ORDER], LOOK_AHEAD_CYCLES
    )
    combined_df = first_changes_df.union(
        lookback_df.select("uwi", sort_key)
    ).unionByName(earlier_df.groupBy("uwi").count(), True)
    first_step = F.greatest(F.max("count") - LOOK_AHEAD_CYCLES, F.lit(0))
    rebuild_points_df = combined_df.groupBy("uwi").agg(
        F.min("place").alias("rebuild_from"), first_step.alias("first_step")
    )
    return materialize(rebuild_points_df, "rebuild-points")


def get_cycles_to_rebuild(cycles: DataFrame, rebuild_points_df: DataFrame) -> DataFrame:
    """Return the cycles at or after each well's rebuild point, with the well's ``first_step``."""
    joined_df = cycles.join(
        rebuild_points_df.select("uwi", "rebuild_from", "first_step"), "uwi"
    )
    return joined_df.filter(F.struct(*CYCLE_ORDER) >= F.col("rebuild_from"))


def rebuild_examples(
    cycles: DataFrame,
    rebuild_points_df: DataFrame,
    inputs: Sequence[str] | None = None,
    *,
    tally: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the examples from each well's rebuild point onwards. Only those cycles are re-sorted."""
    examples_df = build_examples(
        get_cycles_to_rebuild(cycles, rebuild_points_df),
        inputs,
        keep=["first_step"],
        tally=tally,
    )
    return examples_df.withColumn("step", F.expr("step + first_step")).drop(
        "first_step"
    )
