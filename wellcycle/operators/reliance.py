"""Feature importance by ablation: how much a network's error grows when each input is ablated at every step."""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcycle.functions.numeric import name_at
from wellcycle.models.layers import FusedLayers
from wellcycle.models.network import Network
from wellcycle.operators.metrics import mean_errors
from wellcycle.operators.seams import BoundaryStateCache, compute_end_states
from wellcycle.operators.segments import (
    SegmentBatch,
    map_segments,
    estimate_task_count,
    list_column_to_matrix,
)
from wellcycle.operators.sequences import SEGMENT_KEY, Sequences
from wellcycle.schema import INPUT_COLUMNS
from wellcycle.scratch import checkpoint

# Ablation ``i`` replaces input ``i``; the last is the baseline. A segment's ablations are split across several tasks.
N_ABLATIONS = len(INPUT_COLUMNS) + 1
ABLATION_GROUPS = 8
ERROR_SUM_TYPES = {
    "n_rate": "bigint",
    "n_speed": "bigint",
    "rate_squares": "double",
    "speed_squares": "double",
}


def compute_input_importance(sequences: Sequences, network: Network) -> DataFrame:
    """Return exactly one row per input: the masked errors with it fixed at its mean, and their ratio to ``base_mse``.

    An ablation also affects the recurrent state, so each has its own boundary states. These converge together, as one
    concatenated vector per segment. The ablated inputs exist only inside the tasks, which emit only partial sums.
    """
    spark = sequences.segments.sparkSession
    n_tasks = estimate_task_count(sequences.segments, N_ABLATIONS * sequences.n_steps)
    if sequences.chained:
        repartitioned_df = sequences.segments.repartition(
            max(n_tasks // ABLATION_GROUPS, estimate_task_count(sequences.segments, 0))
        )
        sequences = replace(sequences, segments=checkpoint(repartitioned_df))
    segments_df = BoundaryStateCache().with_states(
        sequences, network, _compute_ablation_end_states, "trial_states"
    )
    exploded_df = segments_df.selectExpr(
        "*", f"explode(sequence(0, {ABLATION_GROUPS - 1})) AS trial_group"
    )
    schema = f"position bigint, {', '.join(map(' '.join, ERROR_SUM_TYPES.items()))}"
    partial_sums_df = map_segments(
        exploded_df.repartition(n_tasks, *SEGMENT_KEY, "trial_group"),
        network,
        _sum_ablation_errors,
        schema,
    )

    all_ablations_df = partial_sums_df.unionByName(
        spark.range(N_ABLATIONS, numPartitions=1).toDF("position"),
        allowMissingColumns=True,
    )
    sums_df = all_ablations_df.groupBy("position").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in ERROR_SUM_TYPES)
    )
    base_mse_expr = f"max(IF(position = {len(INPUT_COLUMNS)}, pooled_mse, NULL)) OVER () AS base_mse"
    return (
        mean_errors(sums_df)
        .selectExpr("*", base_mse_expr)
        .filter(F.col("position") < len(INPUT_COLUMNS))
        .selectExpr(
            f"{name_at(INPUT_COLUMNS, 'int(position)')} AS feature",
            "int(position) AS position",
            "rate_mse",
            "speed_mse",
            "pooled_mse",
            "base_mse",
            "try_divide(pooled_mse, base_mse) AS error_ratio",
        )
    )


def _generate_ablation_batches(
    layers: FusedLayers,
    batch: SegmentBatch,
    ablation_ids: Iterable[int],
    segment_mask: np.ndarray,
) -> Iterator[SegmentBatch]:
    """Yield one batch per ablation, holding the segments in ``segment_mask`` with that input set to its mean."""
    rows = batch.rows.filter(segment_mask)
    x = batch.x[segment_mask.repeat(batch.lengths)]
    start_states = np.hsplit(
        list_column_to_matrix(rows, "trial_states", N_ABLATIONS * batch.start.shape[1]),
        N_ABLATIONS,
    )
    for ablation_id in ablation_ids:
        ablated_x = np.where(
            np.arange(len(INPUT_COLUMNS)) == ablation_id,
            layers.tensors["input/mean"],
            x,
        )
        yield SegmentBatch(
            rows, ablated_x, batch.lengths[segment_mask], start_states[ablation_id]
        )


def _compute_ablation_end_states(
    layers: FusedLayers, batch: SegmentBatch
) -> np.ndarray:
    ablated_batches = _generate_ablation_batches(
        layers, batch, range(N_ABLATIONS), np.ones(len(batch.lengths), bool)
    )
    return np.hstack(
        [compute_end_states(layers, ablated) for ablated in ablated_batches]
    )


def _sum_ablation_errors(layers: FusedLayers, batch: SegmentBatch) -> dict:
    groups = batch.rows["trial_group"].to_numpy()
    error_sums = []
    for group in np.unique(groups).tolist():
        ablation_ids = range(group, N_ABLATIONS, ABLATION_GROUPS)
        for ablation_id, ablated in zip(
            ablation_ids,
            _generate_ablation_batches(layers, batch, ablation_ids, groups == group),
        ):
            errors = np.where(
                ablated.y != 0,
                layers.predict(ablated.x, ablated.lengths, ablated.start) - ablated.y,
                0,
            )
            error_sums.append(
                (
                    ablation_id,
                    *np.count_nonzero(ablated.y, axis=0),
                    *np.square(errors).sum(axis=0),
                )
            )
    return dict(zip(("position", *ERROR_SUM_TYPES), map(list, zip(*error_sums))))
