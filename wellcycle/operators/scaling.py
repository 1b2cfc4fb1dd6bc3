"""Input standardisation using statistics of the training wells. Examples store their inputs in the array ``x``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcycle.functions.numeric import array_of, name_at, number
from wellcycle.models.layers import NORM_EPSILON
from wellcycle.operators.splits import TRAIN, VALIDATION, build_split_column
from wellcycle.schema import INPUT_COLUMNS, LABEL_COLUMNS, CONTROL_COLUMNS
from wellcycle.scratch import checkpoint
from wellcycle.session import run_concurrently


def assemble_vectors(
    examples_df: DataFrame, extra_inputs: Sequence[str] = ()
) -> DataFrame:
    """Select ``uwi``, ``step``, the labels, and an array ``x`` of the 79 inputs followed by ``extra_inputs``."""
    return examples_df.selectExpr(
        "uwi",
        "step",
        *LABEL_COLUMNS,
        f"concat(features, {array_of((*CONTROL_COLUMNS, *extra_inputs))}) AS x",
    )


def build_split_vectors(cycles_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Add ``split`` to the vectors of ``cycles_df``, checkpointed because fitting and scoring read them repeatedly."""
    checkpointed_df, split_col = run_concurrently(
        cycles_df.sparkSession,
        lambda: checkpoint(vectors_df),
        lambda: build_split_column(cycles_df),
    )
    return checkpointed_df.withColumn("split", split_col)


def compute_input_moments(vectors_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``mean`` and population ``variance`` of each ``position`` of ``x``, grouped by ``keys``."""
    values_df = vectors_df.selectExpr(*keys, "posexplode(x) AS (position, value)")
    return values_df.groupBy(*keys, "position").agg(
        F.avg("value").alias("mean"), F.var_pop("value").alias("variance")
    )


def fit_scaling(vectors_df: DataFrame) -> DataFrame:
    """Compute each input's ``train_mean``, ``train_scale`` and ``val_rms``, the RMS of its scaled validation values."""
    train_mean, train_variance, val_mean, val_variance = (
        f"max({moment}) FILTER (WHERE trains = {split == TRAIN})"
        for split in (TRAIN, VALIDATION)
        for moment in ("mean", "variance")
    )
    train_scale = f"sqrt({train_variance} + {number(NORM_EPSILON)})"
    moments_df = compute_input_moments(
        vectors_df.withColumn("trains", F.col("split") == TRAIN), "trains"
    )
    scaling_df = moments_df.groupBy("position").agg(
        F.expr(f"{train_mean} AS train_mean"),
        F.expr(f"{train_scale} AS train_scale"),
        F.expr(
            f"sqrt({val_variance} + power({val_mean} - {train_mean}, 2)) / {train_scale} AS val_rms"
        ),
    )
    positions_df = vectors_df.sparkSession.range(
        len(INPUT_COLUMNS), numPartitions=1
    ).selectExpr("int(id) AS position")
    feature_expr = f"{name_at(INPUT_COLUMNS, 'position')} AS feature"
    return positions_df.join(scaling_df, "position", "left").selectExpr(
        feature_expr, "*"
    )


@dataclass(frozen=True)
class Scaling:
    """A mean and a scale for each of the 79 inputs."""

    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def from_table(cls, scaling_df: DataFrame) -> "Scaling | None":
        """Collect the 79 rows produced by ``fit_scaling``. Return None if there were no training examples."""
        rows = (
            scaling_df.orderBy("position")
            .limit(len(INPUT_COLUMNS))
            .select("train_mean", "train_scale")
            .collect()
        )
        return None if rows[0].train_mean is None else cls(*zip(*rows))


def scale_inputs(vectors_df: DataFrame, scaling: Scaling | None) -> DataFrame:
    """Replace ``x`` with one standardised column per input. The columns are null if ``scaling`` is None."""
    scaled_exprs = ["double(NULL)"] * len(INPUT_COLUMNS)
    if scaling:
        indexed_stats = enumerate(zip(scaling.means, scaling.scales))
        scaled_exprs = [
            f"(x[{i}] - {number(mean)}) / {number(scale)}"
            for i, (mean, scale) in indexed_stats
        ]
    passthrough_cols = (name for name in vectors_df.columns if name != "x")
    return vectors_df.selectExpr(
        *passthrough_cols,
        *(f"{expr} AS {name}" for expr, name in zip(scaled_exprs, INPUT_COLUMNS)),
    )
