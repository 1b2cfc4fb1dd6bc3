"""Train/validation splits grouped by well. By default, 10% of the wells are held out for validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcycle.operators.examples import count_examples
from wellcycle.operators.ordering import add_global_position
from wellcycle.scratch import materialize

SHUFFLE_SEED = 42
VALIDATION_FRACTION = 0.1
TRAIN, VALIDATION = "train", "validation"


def train_size_expr(
    count_expr: str, validation_fraction: float = VALIDATION_FRACTION
) -> str:
    """Return SQL for the number of training wells out of ``count_expr``, rounded down using integer arithmetic."""
    if not 0 <= validation_fraction <= 1:
        raise ValueError("the validation share lies between 0 and 1")
    train_fraction = 1 - Fraction(validation_fraction).limit_denominator(1_000_000)
    return (
        f"({train_fraction.numerator} * {count_expr} DIV {train_fraction.denominator})"
    )


def shuffle_key(seed: int = SHUFFLE_SEED) -> Column:
    """Return a sort key that puts wells in a deterministic pseudo-random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), "uwi"))


def assign_holdout_split(
    wells: DataFrame,
    order_by: Sequence[str],
    validation_fraction: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Number materialized wells by ``order_by``; set ``split`` to 'validation' for the first fraction, else 'train'.

    ``position`` is the zero-based index over all wells, and ``split_position`` is the index within the split.
    """
    n_validation = f"(n_rows - {train_size_expr('n_rows', validation_fraction)})"
    return add_global_position(wells, order_by).selectExpr(
        *wells.columns,
        "position",
        f"IF(position < {n_validation}, '{VALIDATION}', '{TRAIN}') AS split",
        f"IF(position < {n_validation}, position, position - {n_validation}) AS split_position",
    )


@dataclass(frozen=True)
class Split:
    """The result of ``assign_holdout_split`` as a cutoff: wells up to the last validation well are in 'validation'.

    ``column`` assigns each row its split without a join.
    """

    column: Column
    n_wells: Mapping[str, int]

    @classmethod
    def of(cls, wells: DataFrame, sort_key: Column) -> "Split":
        """Compute the split for a materialized DataFrame of wells, ordered by ``sort_key`` and then ``uwi``."""
        by_split = assign_holdout_split(
            wells.select(sort_key.alias("key"), "uwi"), ["key", "uwi"]
        ).groupBy("split")
        stats = {
            name: values
            for name, *values in by_split.agg(
                F.count("*"), F.max(F.struct("key", "uwi"))
            ).collect()
        }
        _, (last_key, last_uwi) = stats.get(VALIDATION, (0, (None, None)))
        is_validation = (sort_key < last_key) | (
            (sort_key == last_key) & (F.col("uwi") <= last_uwi)
        )
        n_wells = {
            name: stats[name][0] if name in stats else 0 for name in (TRAIN, VALIDATION)
        }
        return cls(F.when(is_validation, VALIDATION).otherwise(TRAIN), n_wells)


def _get_wells_with_examples(cycles: DataFrame) -> DataFrame:
    return materialize(
        count_examples(cycles).filter("num_steps > 0"), "wells-with-examples"
    )


def split_wells(cycles: DataFrame, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Apply ``assign_holdout_split`` in pseudo-random order to wells with at least one example, keeping ``num_steps``."""
    return assign_holdout_split(
        _get_wells_with_examples(cycles).withColumn("key", shuffle_key(seed)),
        ["key", "uwi"],
    ).drop("key")


def build_split_column(cycles: DataFrame, seed: int = SHUFFLE_SEED) -> Column:
    """Return the split assigned by ``split_wells`` as a column expression over ``uwi``."""
    return Split.of(_get_wells_with_examples(cycles), shuffle_key(seed)).column
