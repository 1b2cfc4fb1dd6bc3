"""The cycle history table, updated by batch merges and streaming upserts."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcycle.functions.numeric import array_of
from wellcycle.operators.cleaning import fill_null_reading
from wellcycle.operators.merge import (
    deduplicate_cycles,
    filter_new_cycles,
    get_matching_history_rows,
)
from wellcycle.schema import (
    CYCLE_COLUMNS,
    CYCLE_KEY,
    CYCLE_ORDER,
    CYCLE_SCHEMA,
    FEATURES,
)
from wellcycle.scratch import materialize, scratch_scope
from wellcycle.sources.parquet import AppendTable, UpsertTable
from wellcycle.sources.partitions import (
    PartitionFilter,
    Partitioning,
    partitions_containing,
)

PROVENANCE_COLUMN_TYPES = {
    "landed_at": "timestamp_ntz",
    "file_id": "bigint",
    "line_no": "bigint",
    "row_id": "bigint",
}
ARRIVAL_ORDER = tuple(PROVENANCE_COLUMN_TYPES)
# Rows within one extract have no arrival order, so their values act as the tie-breaker for deduplication.
VALUE_ORDER = (array_of(FEATURES), "well_name")
HISTORY_SCHEMA = f"origin string, {', '.join(map(' '.join, PROVENANCE_COLUMN_TYPES.items()))}, {CYCLE_SCHEMA}"
INITIAL_LOAD = "initial-load"
FEATURES_PER_HASH = 20


def _to_history_schema(cycles: DataFrame, origin: str) -> DataFrame:
    """Conform cycles to the history schema. If ``row_id`` is missing, generate one that preserves file line order."""
    input_columns = set(cycles.columns)
    row_id = (
        "(xxhash64(file_id) >> 1) + line_no"
        if "line_no" in input_columns
        else f"xxhash64({', '.join(CYCLE_KEY)})"
    )
    defaults = {"row_id": row_id}
    provenance = (
        (
            name
            if name in input_columns
            else f"CAST({defaults.get(name, 'NULL')} AS {data_type}) AS {name}"
        )
        for name, data_type in PROVENANCE_COLUMN_TYPES.items()
    )
    return cycles.selectExpr(f"'{origin}' AS origin", *provenance, *CYCLE_COLUMNS)


def checksum(df: DataFrame, values: Sequence[str]) -> str:
    """Compute a checksum of the ``values`` expressions, independent of row order, in one scan without shuffling rows."""
    n_rows, hash_sum = df.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({', '.join(values)}) AS decimal(19)))"
    ).first()
    return f"{n_rows}:{hash_sum}"


def compute_content_version(cycles: DataFrame) -> str:
    """Compute a content hash that replaces ``History.version`` for cycles from an external table.

    Each feature group is hashed with the row's well and sort key in a separate scan, narrow enough for codegen.
    """
    feature_groups = enumerate(
        batched(map(fill_null_reading, FEATURES), FEATURES_PER_HASH)
    )
    hash_exprs = (
        f"xxhash64({', '.join([str(i), 'uwi', *CYCLE_ORDER, *values])}) AS part"
        for i, values in feature_groups
    )
    return checksum(
        reduce(DataFrame.union, map(cycles.selectExpr, hash_exprs)), ["part"]
    )


class HistoryOffset(NamedTuple):
    """An offset into the history's commit logs: the number of committed loads and merges, and of micro-batches."""

    merges: int
    batches: int


class History:
    """The table of all cycles, each tagged with its ``origin``: 'history' (initial load), 'delta' (merge) or 'stream'.

    Rows are partitioned by time and well bucket. Loaded and merged rows are immutable, so a merge reads keys only from
    the affected partitions and writes only new rows. A streamed row is replaced if a later micro-batch contains the
    same cycle with an earlier arrival.

    ``base`` is an existing table of cycles to read in place instead of copying it in with ``load``.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.base = base
        self.stored = AppendTable(
            spark, f"{root}/stored", HISTORY_SCHEMA, Partitioning()
        )
        self.streamed = UpsertTable(
            spark, f"{root}/streamed", self.stored.schema, CYCLE_KEY, Partitioning()
        )

    def load(self, cycles: DataFrame) -> None:
        """Bulk-load cycles as is, including duplicates. Subsequent loads add only cycles not already in the history."""
        rows = _to_history_schema(cycles, "history")
        has_commits = self.stored.log.latest() or self.streamed.log.latest()
        self.stored.add(
            (
                filter_new_cycles(rows, self.read())
                if has_commits or self.base is not None
                else rows
            ),
            INITIAL_LOAD,
        )

    def read(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Read the history. ``partition_filter`` only prunes the scan, so rows from other partitions may be included."""
        immutable_rows = self._settled(partition_filter)
        return (
            immutable_rows.union(self.streamed.read(partition_filter))
            if self.streamed.log.latest()
            else immutable_rows
        )

    def version(self) -> str:
        """Return a version ID that is unique to this history and changes with every load, merge and micro-batch."""
        stamps = [
            commit.facts["stamp"]
            for table in (self.stored, self.streamed)
            if (commit := table.log.latest())
        ]
        return "+".join(
            [
                "history",
                *stamps,
                *([] if self.base is None else [compute_content_version(self.base)]),
            ]
        )

    def position(self) -> HistoryOffset:
        """Return the current offset in the commit logs."""
        return HistoryOffset(
            self.stored.log.next_number(), self.streamed.log.next_number()
        )

    def changed_since(self, position: HistoryOffset) -> DataFrame:
        """Return the rows inserted or updated by any job since ``position``. A cycle may appear once per change."""
        return self.stored.added_since(position.merges).union(
            self.streamed.added_since(position.batches)
        )

    def last_loads(self) -> DataFrame:
        """Return each well's latest cycle start time as ``last_loaded``, the high-water mark for the next extract."""
        return self.read().groupBy("uwi").agg(F.max("start_time").alias("last_loaded"))

    def merge(
        self,
        incoming: DataFrame,
        label: str,
        order_by: Sequence[str] = ARRIVAL_ORDER,
        keys: DataFrame | None = None,
        **facts: object,
    ) -> DataFrame:
        """Insert one row per incoming cycle that is not already in the history, and return those rows. Idempotent.

        Existing cycles are filtered out before the feature columns are shuffled. This reads the keys of ``incoming``
        more than once, so materialize an expensive input first or pass its materialized ``keys``.
        """
        keys = incoming if keys is None else keys
        new_cycles = filter_new_cycles(
            incoming,
            get_matching_history_rows(self.read(partitions_containing(keys)), keys),
        )
        commit = self.stored.add(
            _deduplicate_cycles(new_cycles, "delta", order_by),
            label,
            sized_by=keys,
            **facts,
        )
        return self.stored.rows_of([commit])

    def merged_as(self, label: str) -> DataFrame | None:
        """Return the rows inserted by merges with this label, or None if no such merge has committed."""
        commits = list(self.stored.log.commits(label))
        return self.stored.rows_of(commits) if commits else None

    def absorb(
        self,
        batch: DataFrame,
        label: str,
        order_by: Sequence[str] = ARRIVAL_ORDER,
        staged: bool = False,
    ) -> DataFrame:
        """Upsert a micro-batch and return the inserted or updated rows. Replaying a batch returns the same rows.

        A ``staged`` batch is not materialized again, and a single shuffle removes both existing cycles and duplicates.
        """
        if not (commit := self.streamed.log.latest(label)):
            with scratch_scope(self.spark):
                deduplicated = _deduplicate_cycles(batch, "stream", order_by)
                if staged:
                    incoming = _to_history_schema(batch, "stream")
                else:
                    incoming = deduplicated = materialize(
                        deduplicated, "offered-cycles"
                    )
                rows = filter_new_cycles(
                    deduplicated,
                    get_matching_history_rows(
                        self._settled(partitions_containing(incoming)), incoming
                    ),
                )
                if self.streamed.log.latest():
                    commit = self.streamed.upsert(
                        self._preferred(rows, incoming, order_by), label
                    )
                else:
                    commit = self.streamed.add(
                        rows, label, sized_by=self.read().union(incoming)
                    )
        return self.streamed.rows_of([commit])

    def _preferred(
        self, rows: DataFrame, incoming: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Keep rows that are new or that sort before the existing streamed row for the same cycle by ``order_by``."""
        sort_key = F.expr(f"struct({', '.join(order_by)})")
        existing = get_matching_history_rows(
            self.streamed.read(partitions_containing(incoming)), incoming
        ).select(*CYCLE_KEY, sort_key.alias("held"))
        joined = rows.join(existing, list(CYCLE_KEY), "left")
        return joined.filter(F.col("held").isNull() | (sort_key < F.col("held"))).drop(
            "held"
        )

    def _settled(self, partition_filter: PartitionFilter | None) -> DataFrame:
        if self.base is None:
            return self.stored.read(partition_filter)
        base = _to_history_schema(self.base, "history")
        return (
            base.union(self.stored.read(partition_filter))
            if self.stored.log.latest()
            else base
        )


def _deduplicate_cycles(
    cycles: DataFrame, origin: str, order_by: Sequence[str]
) -> DataFrame:
    return deduplicate_cycles(
        _to_history_schema(cycles, origin), list(map(F.expr, order_by))
    )
