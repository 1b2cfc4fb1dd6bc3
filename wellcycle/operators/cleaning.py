"""Filter out physically impossible cycles, fill null readings and clamp readings to a valid range."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcycle.functions.numeric import clamp, exceeds, number
from wellcycle.operators.ordering import BLOCK_COLUMN, Ordering
from wellcycle.schema import CYCLE_ORDER, FEATURES, OPEN_TRIGGER

# The sentinel for a missing reading, and the range that all readings are clamped to.
MISSING_SENTINEL = -1.0
READING_RANGE = (-1e6, 1e6)

# Checks that a valid cycle must pass, keyed by failure reason. They use raw readings to allow predicate pushdown;
# filling and clamping first would give the same results.
VALIDITY_CHECKS = {
    "bad_shutin": exceeds("shutin_length", 1),
    "bad_flow": exceeds("flow_length", 1),
    "no_arrival": exceeds("plunger_speed", 1),
    "leaking": "(leaking_valve IS NULL OR leaking_valve < 0.5D)",
    "bad_open_trigger": exceeds(OPEN_TRIGGER, 1),
}
IS_VALID_CYCLE = " AND ".join(VALIDITY_CHECKS.values())


def fill_null_reading(reading: str) -> str:
    """Return a SQL expression that replaces a null reading with ``MISSING_SENTINEL``."""
    return f"coalesce({reading}, {number(MISSING_SENTINEL)})"


def clean_reading(reading: str) -> str:
    """Return a SQL expression that clamps a reading to ``READING_RANGE`` and fills nulls. NaN is preserved."""
    return fill_null_reading(clamp(reading, *READING_RANGE))


def map_features(df: DataFrame, transform: Callable[[str], str]) -> DataFrame:
    """Apply ``transform`` to every feature column in a single projection."""
    return df.selectExpr(
        *(
            f"{transform(name)} AS {name}" if name in FEATURES else name
            for name in df.columns
        )
    )


def filter_valid_cycles(cycles_df: DataFrame) -> DataFrame:
    """Keep cycles with a shut-in period, a flow period, a plunger arrival, no valve leak and a valid open trigger."""
    return cycles_df.filter(IS_VALID_CYCLE)


def add_cycle_position(cycles_df: DataFrame) -> DataFrame:
    """Add ``position``, the zero-based chronological index of each cycle within its well."""
    return (
        Ordering.plan(cycles_df, "uwi", CYCLE_ORDER)
        .number(cycles_df, "position")
        .drop(BLOCK_COLUMN)
    )


def clean_cycles(cycles_df: DataFrame) -> DataFrame:
    """Return the valid cycles with cleaned readings, numbered per well."""
    return map_features(
        add_cycle_position(filter_valid_cycles(cycles_df)), clean_reading
    )


def count_validation_failures(cycles_df: DataFrame) -> DataFrame:
    """Count each well's cycles: in total (``n_cycles``), by first failed check, and passing all (``n_usable``)."""
    cases = " ".join(
        f"WHEN {check} IS NOT TRUE THEN {code}"
        for code, check in enumerate(VALIDITY_CHECKS.values())
    )
    failure_counts = [
        F.expr(f"count_if(fault = {code}) AS {name}")
        for code, name in enumerate(VALIDITY_CHECKS)
    ]
    classified_df = cycles_df.selectExpr("uwi", f"CASE {cases} END AS fault")
    valid_count = F.expr("count_if(fault IS NULL) AS n_usable")
    return classified_df.groupBy("uwi").agg(
        F.count("*").alias("n_cycles"), *failure_counts, valid_count
    )
