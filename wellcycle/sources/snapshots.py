"""Dated snapshots of training sequences."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellcycle.operators.sequences import SEGMENT_FILE_OPTIONS, Sequences
from wellcycle.schema import INPUT_COLUMNS
from wellcycle.session import run_concurrently
from wellcycle.sources.commits import Commit, CommitLog

SEGMENT_SCHEMA = "record_id bigint, uwi string, num_steps bigint, first_step bigint, x array<array<float>>, y array<array<float>>"
WELL_SCHEMA = "uwi string, num_steps bigint"


@dataclass(frozen=True)
class Snapshot:
    """A committed snapshot: the ``sequences`` of the published wells, and the ``num_steps`` of all ``wells`` seen.

    ``version`` identifies the snapshot within the store, and ``history_version`` identifies its source cycles.
    """

    snapshot_date: date
    min_steps: int
    sequences: Sequences
    wells: DataFrame
    version: int
    history_version: str | None


class SnapshotStore:
    """Stores snapshots by date. Republishing a date supersedes its previous snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = CommitLog(spark, root)

    def publish(
        self,
        segments: DataFrame,
        wells: DataFrame,
        snapshot_date: date,
        min_steps: int,
        history_version: Callable[[], str | None] = lambda: None,
    ) -> Snapshot:
        """Write a snapshot, then commit it with its date, record count and input names to make it visible to readers.

        ``history_version`` is called concurrently with the writes, as it may have to scan the cycles.
        """
        label = str(snapshot_date)
        latest_commit = self.log.latest()
        folder = self.log.draft(label)
        source_version, *_ = run_concurrently(
            self.spark,
            history_version,
            lambda: segments.write.options(**SEGMENT_FILE_OPTIONS).parquet(
                f"{folder}/segments"
            ),
            lambda: wells.write.parquet(f"{folder}/wells"),
        )
        sequences = Sequences.measured(self._segments(folder))
        stats = {
            "n_records": sequences.n_records,
            "n_steps": sequences.n_steps,
            "chained": sequences.chained,
        }
        lineage = {
            "min_steps": min_steps,
            "history_version": source_version,
            "input_names": INPUT_COLUMNS,
        }
        max_date_label = (
            max(label, latest_commit.facts["newest"]) if latest_commit else label
        )
        return self._open(
            self.log.publish(label, folder, newest=max_date_label, **lineage, **stats)
        )

    def on(self, snapshot_date: date) -> Snapshot | None:
        """Return the committed snapshot for a date, or None if there is none."""
        commit = self.log.latest(str(snapshot_date))
        return self._open(commit) if commit else None

    def newest(self) -> Snapshot:
        """Return the committed snapshot with the latest snapshot date."""
        return self._open(self.log.require(self.log.require().facts["newest"]))

    def _segments(self, folder: str) -> DataFrame:
        return self.spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments")

    def _open(self, commit: Commit) -> Snapshot:
        metadata = commit.facts
        if tuple(metadata["input_names"]) != INPUT_COLUMNS:
            raise ValueError(f"snapshot {commit.label} holds other inputs")
        return Snapshot(
            date.fromisoformat(commit.label),
            metadata["min_steps"],
            Sequences(
                self._segments(commit.folder),
                metadata["n_records"],
                metadata["n_steps"],
                metadata["chained"],
            ),
            self.spark.read.schema(WELL_SCHEMA).parquet(f"{commit.folder}/wells"),
            commit.number,
            metadata["history_version"],
        )
