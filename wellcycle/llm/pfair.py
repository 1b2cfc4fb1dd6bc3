"""Compute the earliest-deadline-first (EDF) schedule of a mixture's blocks, in parallel across stream segments.

Time is measured in units served. Sources with equal weight have identical scheduling windows, so they are grouped into
one lane and served round-robin by their index in it (``seat``). A task's cost therefore depends on the number of
distinct weights, not the number of sources.

Each segment (``stretch``) needs the remaining work of the blocks released before it, one per lane, which may have been
pending since the start of the stream. However, the backlog (units released but not yet served) is independent of
service order. The work remaining in blocks released by a given time cannot exceed the minimum backlog since then, and
consists of the units with the latest deadlines. A first pass therefore computes these minima, and a second pass uses
them to reconstruct each segment's initial state.
"""

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import wellcycle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(wellcycle)

BLOCKS_PER_SEGMENT = 1 << 17
LANE_COLUMNS = ("part", "n_seats", "quota")
RUN_COLUMNS = (
    "part",
    "block",
    "release",
    "deadline",
    "width",
    "offset",
    "length",
    "start",
)


class _Subtask(NamedTuple):
    """One block of ``width`` units from each source in a lane. Subtasks sort by release time."""

    release: int
    deadline: int
    part: int
    block: int
    width: int
    amount: int


class _ReadyQueue:
    """EDF priority queue of released subtasks and their units served. Ties go to the lane with the higher weight."""

    def __init__(self) -> None:
        self.waiting, self.backlog = [], 0

    def add(self, subtask: _Subtask) -> None:
        heapq.heappush(self.waiting, [subtask.deadline, -subtask.part, subtask, 0])
        self.backlog += subtask.amount

    def serve(self, units: int) -> list[tuple[_Subtask, int, int]]:
        """Serve ``units`` units and return each resulting run as (subtask, offset within the subtask, length)."""
        runs = []
        while units > 0:
            *_, subtask, served = self.waiting[0]
            length = min(units, subtask.amount - served)
            runs.append((subtask, served, length))
            self.waiting[0][-1], self.backlog, units = (
                served + length,
                self.backlog - length,
                units - length,
            )
            if served + length == subtask.amount:
                heapq.heappop(self.waiting)
        return runs


@dataclass(frozen=True)
class PfairStream:
    """A stream of ``length`` units in which a source with integer weight ``part`` has the share ``part / total``."""

    total: int
    length: int
    block_size: int
    stretch_blocks: int = BLOCKS_PER_SEGMENT

    def runs(self, lanes: DataFrame) -> DataFrame:
        """Compute the full schedule from one ``LANE_COLUMNS`` row per weight, with its source count and per-source quota.

        Each output row (``RUN_COLUMNS``) schedules ``length`` units of a subtask, beginning at ``offset``, at stream
        position ``start``. The source at index ``s`` in the lane owns the subtask's units starting at ``s * width``.
        """
        n_segments = max(-(-self.length // (self.stretch_blocks * self.block_size)), 1)
        start_states = lanes.selectExpr(*LANE_COLUMNS, "0L AS stretch", "0L AS low")
        if n_segments > 1:
            lane_segments = lanes.selectExpr(
                *LANE_COLUMNS, f"explode(sequence(0L, {n_segments - 2})) AS stretch"
            )
            end_states = _map_segments(
                lane_segments,
                self._lows,
                (*LANE_COLUMNS, "stretch", "low", "n_released"),
                n_segments,
            )
            since_release = Window.partitionBy("part", "n_released").orderBy("stretch")
            start_states = start_states.union(
                end_states.select(
                    *LANE_COLUMNS,
                    F.col("stretch") + 1,
                    F.min("low").over(since_release),
                )
            )
        return _map_segments(start_states, self._runs, RUN_COLUMNS, n_segments)

    def _bounds(self, segment: int) -> tuple[int, int]:
        segment_size = self.stretch_blocks * self.block_size
        return segment * segment_size, min((segment + 1) * segment_size, self.length)

    def _n_released(self, lane: dict, time: int) -> int:
        return -(-time * lane["part"] // (self.block_size * self.total))

    def _turn(self, lane: dict, block: int) -> _Subtask:
        weight = lane["part"]
        first_unit = block * self.block_size
        width = min(self.block_size, lane["quota"] - first_unit)
        window = first_unit * self.total // weight, -(
            -(first_unit + width) * self.total // weight
        )
        return _Subtask(*window, weight, block, width, width * lane["n_seats"])

    def _released(self, lanes: list[dict], start: int, stop: int) -> list[_Subtask]:
        lane_blocks = (
            (lane, range(self._n_released(lane, start), self._n_released(lane, stop)))
            for lane in lanes
        )
        return sorted(
            self._turn(lane, block) for lane, blocks in lane_blocks for block in blocks
        )

    def _lows(self, segment: int, lanes: list[dict]) -> Iterator[tuple]:
        """Yield, for each lane, the minimum backlog in the segment after the release of the lane's latest subtask."""
        start, stop = self._bounds(segment)
        subtasks = self._released(lanes, start, stop)
        prior_units = (
            min(self._n_released(lane, start) * self.block_size, lane["quota"])
            * lane["n_seats"]
            for lane in lanes
        )
        released_units = accumulate(
            (subtask.amount for subtask in subtasks), initial=sum(prior_units)
        )
        backlogs = [
            units - time
            for units, time in zip(
                released_units, [*(subtask.release for subtask in subtasks), stop]
            )
        ]
        segment_min, *suffix_minima = reversed(
            list(accumulate(reversed(backlogs), min))
        )
        min_by_lane = {
            subtask.part: min_backlog
            for subtask, min_backlog in zip(subtasks, suffix_minima)
        }
        for lane in lanes:
            yield *map(lane.get, LANE_COLUMNS), segment, min_by_lane.get(
                lane["part"], segment_min
            ), self._n_released(lane, stop)

    def _runs(self, segment: int, lanes: list[dict]) -> Iterator[tuple]:
        (now, stop), queue = self._bounds(segment), _ReadyQueue()
        carryover = (
            (self._turn(lane, self._n_released(lane, now) - 1), lane["low"])
            for lane in lanes
            if segment
        )
        for subtask, min_backlog in sorted(carryover):
            queue.add(subtask)
            queue.serve(queue.backlog - min_backlog)
        for next_subtask in [*self._released(lanes, now, stop), None]:
            for subtask, offset, length in queue.serve(
                (next_subtask.release if next_subtask else stop) - now
            ):
                yield subtask.part, subtask.block, subtask.release, subtask.deadline, subtask.width, offset, length, now
                now += length
            if next_subtask:
                queue.add(next_subtask)


def _map_segments(
    lanes: DataFrame, func: Callable, columns: tuple[str, ...], n_segments: int
) -> DataFrame:
    """Apply ``func`` to each segment. The input is small but costly to process, so the partition count is explicit."""

    def apply(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        rows = np.array(list(func(key[0].as_py(), group.to_pylist())), np.int64)
        return pa.table(dict(zip(columns, rows.reshape(-1, len(columns)).T)))

    schema = ", ".join(f"{name} long" for name in columns)
    return (
        lanes.repartition(n_segments, "stretch")
        .groupBy("stretch")
        .applyInArrow(apply, schema)
    )
