"""Fit response models with ridge regression.

A single pass over the examples accumulates the Gram matrix of the regressors and the label, for both labels. The
resulting normal equations have one row per regressor regardless of data volume, and are solved exactly.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcycle.models.layers import NORM_EPSILON
from wellcycle.models.response import ResponseModel, Term
from wellcycle.schema import LABEL_COLUMNS, OUTCOMES
from wellcycle.tasks import sum_vectors, to_matrix

OUTLIER_FRACTION = 0.005
BUCKETS_PER_LOG_UNIT = 8


@dataclass(frozen=True)
class DesignSpec:
    """Design matrix specification for examples whose array column ``x`` holds ``inputs``.

    Attributes:
        inputs: input names, each used as a regressor.
        centres: a typical value of each input, used to centre the sums and reduce rounding error.
        products: pairs of inputs whose products are added as interaction terms.
        limits: the range each input is clipped to.
        scales: the scale of each regressor in the penalty; defaults to its standard deviation in the training data.
    """

    inputs: Sequence[str]
    centres: Sequence[float]
    products: Sequence[tuple[str, str]] = ()
    limits: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    scales: Sequence[float] | None = None

    def regressors(self, x: np.ndarray) -> np.ndarray:
        """Build the design matrix from a matrix of inputs."""
        if self.limits:
            x = np.clip(
                x,
                *np.transpose(
                    [self.limits.get(name, (-np.inf, np.inf)) for name in self.inputs]
                ),
            )
        index_of = self.inputs.index
        return np.column_stack(
            [x, *(x[:, index_of(a)] * x[:, index_of(b)] for a, b in self.products)]
        )


def estimate_clip_ranges(
    vectors_df: DataFrame, inputs: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Estimate a clipping range for each input, so that rare outliers do not dominate a linear fit.

    Values are counted in logarithmic buckets, ``OUTLIER_FRACTION`` is trimmed from each tail, and the width of the
    remaining range is doubled.
    """
    values_df = vectors_df.selectExpr("posexplode(x) AS (position, value)")
    bucket = F.expr(
        f"int(signum(value) * {BUCKETS_PER_LOG_UNIT} * log1p(abs(value)))"
    ).alias("bucket")
    histogram_df = values_df.groupBy("position", bucket).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    window = Window.partitionBy("position")
    cum_asc, cum_desc = (
        F.sum("n").over(window.orderBy(order))
        for order in (F.asc("bucket"), F.desc("bucket"))
    )
    flagged_df = histogram_df.withColumn(
        "inner", F.least(cum_asc, cum_desc) > OUTLIER_FRACTION * F.sum("n").over(window)
    )
    ranges = (
        flagged_df.filter("inner")
        .groupBy("position")
        .agg(F.min("low"), F.max("high"))
        .collect()
    )
    return {
        inputs[position]: (low - (high - low) / 2, high + (high - low) / 2)
        for position, low, high in ranges
    }


def fit_ridge(vectors_df: DataFrame, design: DesignSpec, l2: float) -> ResponseModel:
    """Fit each label by minimising the mean squared error plus ``l2`` times the squared coefficients.

    A label of 0 is treated as missing, and the intercept is not penalised. Coefficients are returned in the original
    input units. An outcome with no labelled examples gets no terms.
    """
    factors = [*((name,) for name in design.inputs), *design.products]
    offset = design.regressors(np.array([design.centres]))[0]
    width = len(factors) + 2

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            centred = (
                design.regressors(to_matrix(batch["x"], len(design.inputs))) - offset
            )
            labels = [batch[name].to_numpy() for name in LABEL_COLUMNS]
            matrices = [
                np.column_stack([np.ones(len(y)), centred, y])[y != 0] for y in labels
            ]
            yield np.ravel([matrix.T @ matrix for matrix in matrices])

    totals = sum_vectors(
        vectors_df.select("x", *LABEL_COLUMNS),
        compute_gram_matrices,
        len(LABEL_COLUMNS) * width**2,
    )
    terms = []
    for outcome, gram in zip(
        OUTCOMES, totals.reshape(len(LABEL_COLUMNS), width, width)
    ):
        if not gram[0, 0]:
            continue
        means = gram[0, 1:] / gram[0, 0]
        covariance = gram[1:, 1:] / gram[0, 0] - np.outer(means, means)
        stddevs = np.sqrt(covariance.diagonal()[:-1].clip(0) + NORM_EPSILON)
        scales = stddevs if design.scales is None else np.array(design.scales)
        normal_matrix = covariance[:-1, :-1] / np.outer(scales, scales) + l2 * np.eye(
            len(factors)
        )
        coefs = np.linalg.solve(normal_matrix, covariance[:-1, -1] / scales) / scales
        terms.append(
            Term(outcome, (), float(means[-1] - coefs @ (means[:-1] + offset)))
        )
        terms.extend(
            Term(outcome, tuple(names), float(coef))
            for names, coef in zip(factors, coefs)
        )
    return ResponseModel(tuple(terms), design.limits)
