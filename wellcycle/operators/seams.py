"""Propagation across the segment boundaries of a sequence: recurrent states forwards, and gradients backwards.

A recurrence cannot be parallelised directly, so it is solved by fixed-point iteration. All segments first run from an
initial guess, then rerun from their neighbour's output until the boundary values stop changing. At convergence, every
segment starts from the end state of the previous one, which matches the sequential result. Each pass finalises at
least one more segment per well, and because the influence of the initial state decays within a segment, the second
pass normally only confirms the first.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from wellcycle.models.layers import FusedLayers
from wellcycle.models.network import Network, StoredNetwork
from wellcycle.operators.segments import SegmentBatch, map_segments
from wellcycle.operators.sequences import RECORD_KEY, Sequences
from wellcycle.scratch import StagingSlot
from wellcycle.tasks import to_list_array

STATE_TOLERANCE = 1e-12
BOUNDARY_KEY = [*RECORD_KEY, "seam"]
BOUNDARY_STATE_SCHEMA = "record_id bigint, uwi string, seam bigint, source bigint, remembers boolean, fresh array<double>"
SEGMENT_START = "first_step"
SEGMENT_END = "first_step + size(x)"

BoundaryFn = Callable[[FusedLayers, SegmentBatch], np.ndarray]


def compute_end_states(layers: FusedLayers, batch: SegmentBatch) -> np.ndarray:
    """Return the final recurrent state of each segment."""
    return layers.states(batch.x, batch.lengths, batch.start)[1]


def _compute_start_gradients(layers: FusedLayers, batch: SegmentBatch) -> np.ndarray:
    return layers.start_derivatives(
        batch.x, batch.y, batch.lengths, batch.start, batch.d_end
    )


class BoundaryStateCache:
    """Caches the boundary values of a set of sequences across weight updates. A result is valid until the next call.

    An update changes the weights only slightly, so the cached values are a good warm start. A segment that reaches the
    same end state from the warm start and from zeros is insensitive to its initial state, and need not be rerun for
    the small correction, in either direction. An update then takes one pass in each direction, whereas a cold start
    takes at least two.
    """

    def __init__(self) -> None:
        self._states = StagingSlot("seam-states")
        self._derivatives = StagingSlot("seam-derivatives")

    def with_states(
        self,
        sequences: Sequences,
        network: Network | StoredNetwork,
        hand: BoundaryFn = compute_end_states,
        output_col: str = "state",
    ) -> DataFrame:
        """Return the segments. If chained, add ``output_col``, the result of ``hand`` on each one's predecessor."""
        if not sequences.chained:
            return sequences.segments

        def get_sensitive_boundaries() -> DataFrame:
            return self._states.rows.filter("remembers").selectExpr(
                *RECORD_KEY, "source AS seam"
            )

        segments_df = sequences.segments.selectExpr(
            "*", f"{SEGMENT_START} AS seam", f"{SEGMENT_END} AS target"
        )
        return _propagate_until_converged(
            segments_df,
            network,
            hand,
            output_col,
            self._states,
            get_sensitive_boundaries,
            probe=self._states.rows is not None,
        )

    def with_derivatives(
        self, sequences: Sequences, network: Network | StoredNetwork
    ) -> DataFrame:
        """Extend ``with_states`` with ``d_end``, the gradient of the well's later squared errors w.r.t. each end state.

        Gradients converge like the states do, but from the last segment backwards, so they cover the whole well.
        """
        if not sequences.chained:
            return sequences.segments

        def get_sensitive_boundaries() -> DataFrame:
            return self._states.rows.filter("remembers AND source > 0")

        forward_df = self.with_states(sequences, network)
        segments_df = forward_df.selectExpr(
            "*", f"{SEGMENT_END} AS seam", f"{SEGMENT_START} AS target"
        )
        return _propagate_until_converged(
            segments_df,
            network,
            _compute_start_gradients,
            "d_end",
            self._derivatives,
            get_sensitive_boundaries,
            probe=False,
        )


def with_states(sequences: Sequences, network: Network) -> DataFrame:
    """Return the segments, adding each one's initial ``state`` if any sequence spans multiple segments."""
    return BoundaryStateCache().with_states(sequences, network)


def _propagate_until_converged(
    segments_df: DataFrame,
    network: Network | StoredNetwork,
    hand: BoundaryFn,
    output_col: str,
    cache_slot: StagingSlot,
    get_sensitive_boundaries: Callable[[], DataFrame],
    probe: bool,
) -> DataFrame:
    """Add ``output_col``, the vector each segment receives from the segment whose ``target`` matches its ``seam``.

    ``get_sensitive_boundaries`` returns the boundaries where a change can affect the receiving segment's own output.
    """
    senders_df = segments_df.filter("target > 0 AND target < num_steps")
    initial_df = (
        senders_df
        if cache_slot.rows is None
        else senders_df.join(
            cache_slot.rows.select(*BOUNDARY_KEY, output_col), BOUNDARY_KEY, "left"
        )
    )
    first_pass_df = map_segments(
        initial_df,
        network,
        partial(_compute_boundary_rows, hand, probe),
        BOUNDARY_STATE_SCHEMA,
    )
    metadata_cols = [*BOUNDARY_KEY, "source", "remembers"]
    boundaries_df = cache_slot.put(
        first_pass_df.selectExpr(
            *metadata_cols, f"fresh AS {output_col}", "true AS moved"
        )
    )
    changed_expr = f"zip_with({output_col}, fresh, (a, b) -> abs(a - b) > {STATE_TOLERANCE} * greatest(abs(b), 1D))"
    while not (
        pending_df := boundaries_df.filter("moved").join(
            get_sensitive_boundaries(), BOUNDARY_KEY, "left_semi"
        )
    ).isEmpty():
        rerun_df = senders_df.join(
            pending_df.select(*BOUNDARY_KEY, output_col), BOUNDARY_KEY
        )
        recomputed_df = map_segments(
            rerun_df,
            network,
            partial(_compute_boundary_rows, hand, False),
            BOUNDARY_STATE_SCHEMA,
        )
        updated_df = boundaries_df.join(
            recomputed_df.select(*BOUNDARY_KEY, "fresh"), BOUNDARY_KEY, "left"
        ).selectExpr(
            *metadata_cols,
            f"coalesce(fresh, {output_col}) AS {output_col}",
            f"array_contains({changed_expr}, true) IS TRUE AS moved",
        )
        boundaries_df = cache_slot.put(updated_df)
    return segments_df.join(
        boundaries_df.select(*BOUNDARY_KEY, output_col), BOUNDARY_KEY, "left"
    ).drop("seam", "target")


def _compute_boundary_rows(
    hand: BoundaryFn, probe: bool, layers: FusedLayers, batch: SegmentBatch
) -> dict:
    outputs = hand(layers, batch)
    is_sensitive = np.ones(len(batch.lengths), bool)
    if probe:
        zero_start_outputs = hand(
            layers, replace(batch, start=np.zeros_like(batch.start))
        )
        is_close = (
            np.abs(outputs - zero_start_outputs)
            <= STATE_TOLERANCE * np.maximum(np.abs(outputs), 1)
        ).all(axis=1)
        is_sensitive = ~(is_close & batch.start.any(axis=1))
    boundary_cols = {"seam": batch.rows["target"], "source": batch.rows["seam"]}
    return {
        **{key: batch.rows[key] for key in RECORD_KEY},
        **boundary_cols,
        "remembers": is_sensitive,
        "fresh": to_list_array(outputs),
    }
