"""Pack each well's examples into array-valued sequences, the network's input format.

An archived record stores a whole sequence in one row. Jobs operate on segments instead: rows with the same columns as a
record, whose ``x`` and ``y`` hold a bounded number of consecutive steps starting at ``first_step``. This lets a well of
any length be distributed across many rows and tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from wellcycle.functions.numeric import all_finite, array_of, is_finite
from wellcycle.operators.examples import build_examples, require_finite
from wellcycle.operators.ordering import BLOCK_COLUMN, block_rows
from wellcycle.operators.splits import (
    SHUFFLE_SEED,
    Split,
    assign_holdout_split,
    train_size_expr,
)
from wellcycle.schema import FEATURES, INPUT_COLUMNS, LABEL_COLUMNS, CONTROL_COLUMNS
from wellcycle.scratch import materialize

RECORD_KEY = ("record_id", "uwi")
SEGMENT_KEY = (*RECORD_KEY, "first_step")
SEGMENT_STEPS_CONF_KEY = "spark.wellcycle.segmentSteps"
DEFAULT_SEGMENT_STEPS = 4096

# A segment can be several megabytes, so keep row groups small and check their size every few rows.
SEGMENT_FILE_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 4,
    "parquet.page.size.row.check.max": 64,
    # All inputs share one column, so dictionary encoding would add a lookup per value without saving space.
    "parquet.enable.dictionary": False,
}

# Wells per batch in exported training data and in a batched search.
TRAIN_BATCH_WELLS = 4
SEARCH_BATCH_WELLS = 3

IS_WELL_FORMED = (
    "coalesce(num_steps >= 1 AND size(x) = num_steps AND size(y) = num_steps "
    f"AND forall(x, s -> size(s) = {len(INPUT_COLUMNS)}) AND forall(y, s -> size(s) = {len(LABEL_COLUMNS)}), false)"
)
RECORD_STATUS = f"""CASE
    WHEN NOT {IS_WELL_FORMED} THEN 'malformed'
    WHEN forall(array(flatten(x), flatten(y)), v -> {all_finite("v")}) THEN 'sound'
    ELSE 'non_finite' END"""


@dataclass(frozen=True)
class Sequences:
    """A DataFrame of segments with its size and partitioning metadata.

    Attributes:
        segments: the DataFrame, with one row per segment.
        n_records: an upper bound on the number of sequences.
        n_steps: an upper bound on the total number of steps.
        chained: whether any sequence may span multiple segments.
        balanced: whether the partitions are already sized for running the network.
    """

    segments: DataFrame
    n_records: int
    n_steps: int
    chained: bool
    balanced: bool = False

    @classmethod
    def measured(cls, segments: DataFrame) -> "Sequences":
        """Create an instance by computing the size statistics of materialized segments."""
        stats_df = segments.selectExpr(
            "count_if(first_step = 0) AS n_records",
            "coalesce(sum(IF(first_step = 0, num_steps, 0)), 0) AS n_steps",
            "count_if(first_step > 0) > 0 AS chained",
        )
        return cls(segments, **stats_df.first().asDict())

    def where(self, condition: str) -> "Sequences":
        """Filter the sequences by a condition on sequence-level columns."""
        return replace(self, segments=self.segments.filter(condition))

    def in_split(self, split_name: str) -> "Sequences":
        """Return the sequences in the 'train' or 'validation' split, assigned in record id order as in training."""
        records = materialize(
            self.segments.filter("first_step = 0").select(*SEGMENT_KEY, "num_steps"),
            "records",
        )
        is_in_split = Split.of(records, F.col("record_id")).column == split_name
        stats = Sequences.measured(records.filter(is_in_split))
        return replace(
            self,
            segments=self.segments.filter(is_in_split),
            n_records=stats.n_records,
            n_steps=stats.n_steps,
        )


def _get_segment_steps(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SEGMENT_STEPS_CONF_KEY, str(DEFAULT_SEGMENT_STEPS))
    )


def pack_sequences(
    cycles: DataFrame,
    min_steps: int = 1,
    element_type: str = "float",
    per_step_cols: Sequence[str] = (),
    seed: int = SHUFFLE_SEED,
    tally: Sequence[str] = (),
) -> DataFrame:
    """Pack the examples of wells with at least ``min_steps`` examples into segments; fail on non-finite values.

    Segments never cross the blocks used to build the examples, so packing needs no second shuffle. ``record_id`` is a
    seeded hash of the well id, which randomizes the record order. Each of ``per_step_cols`` becomes an extra array
    column; these may be the cycle ordering columns or the sums that ``build_examples`` computes for ``tally``.
    """
    examples = build_examples(
        cycles,
        keep=[BLOCK_COLUMN, "row_id"],
        tally=tally,
        min_steps=min_steps,
        element=element_type,
    )
    controls, labels = (
        array_of(f"{element_type}({name})" for name in names)
        for names in (CONTROL_COLUMNS, LABEL_COLUMNS)
    )
    array_exprs = (f"concat(features, {controls}) AS x", f"{labels} AS y")
    steps = require_finite(examples).selectExpr(
        "uwi", BLOCK_COLUMN, "num_steps", "step", *array_exprs, *per_step_cols
    )
    packed_cols = ["x", "y", *per_step_cols]
    grouped_df = steps.groupBy(
        "uwi",
        BLOCK_COLUMN,
        "num_steps",
        F.expr(f"step DIV {_get_segment_steps(cycles)}"),
    ).agg(F.sort_array(F.collect_list(F.struct("step", *packed_cols))).alias("steps"))
    return grouped_df.selectExpr(
        f"xxhash64({seed}, uwi) AS record_id",
        "uwi",
        "num_steps",
        "steps[0].step AS first_step",
        *(f"steps.{name} AS {name}" for name in packed_cols),
    )


def pack_for_one_pass(
    cycles: DataFrame, pack_fn: Callable[[DataFrame], DataFrame]
) -> list[Sequences]:
    """Apply ``pack_fn`` separately to the wells that fit in one segment and to the longer wells, if any.

    Single-segment wells do not depend on other tasks, so they can be processed where they are packed, without being
    materialized or reshuffled. Longer wells are staged because resolving the states at their segment boundaries reads
    them several times.
    """
    is_short = F.col("count") <= min(_get_segment_steps(cycles), block_rows(cycles))
    lengths = materialize(cycles.groupBy("uwi").count(), "well-lengths")
    n_short, n_long, n_cycles = lengths.agg(
        F.count_if(is_short), F.count_if(~is_short), F.zeroifnull(F.sum("count"))
    ).first()
    if not n_long:
        return [
            Sequences(pack_fn(cycles), n_short, n_cycles, chained=False, balanced=True)
        ]
    long_wells = materialize(lengths.filter(~is_short).select("uwi"), "long-wells")
    short_df, long_df = (
        pack_fn(cycles.join(long_wells, "uwi", how))
        for how in ("left_anti", "left_semi")
    )
    staged = Sequences.measured(
        materialize(long_df, "segments", **SEGMENT_FILE_OPTIONS)
    )
    return [
        Sequences(short_df, n_short, n_cycles, chained=False, balanced=True),
        staged,
    ]


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the archived records that have the expected shape and only finite values."""
    return records.filter(f"{RECORD_STATUS} = 'sound'")


def _get_latest_snapshot_stats(records: DataFrame) -> Row:
    """Return the latest snapshot's ``day``, ``n_records``, ``n_steps`` and ``longest``, reading only scalar columns."""
    steps_expr = "greatest(try_cast(num_steps AS int), 0)"
    stats_df = records.groupBy(F.col("snapshot_date").alias("day")).agg(
        F.count("*").alias("n_records"),
        F.expr(f"sum({steps_expr}) AS n_steps"),
        F.expr(f"max({steps_expr}) AS longest"),
    )
    return stats_df.orderBy(F.desc("day")).first() or Row(
        day=None, n_records=0, n_steps=0, longest=0
    )


def filter_latest_snapshot(records: DataFrame) -> DataFrame:
    """Return the records of the latest snapshot. The date is passed as a literal, so older data is pruned at the scan."""
    return records.filter(
        F.col("snapshot_date") == _get_latest_snapshot_stats(records).day
    )


def get_current_sequences(records: DataFrame) -> Sequences:
    """Return the valid records of the latest archived snapshot, split into segments."""
    latest = _get_latest_snapshot_stats(records)
    max_steps = _get_segment_steps(records)
    valid_df = filter_valid_records(
        records.filter(F.col("snapshot_date") == latest.day)
    )
    chained = latest.longest > max_steps
    segment_expr = f"struct(s AS first_step, slice(x, s + 1, {max_steps}) AS x, slice(y, s + 1, {max_steps}) AS y)"
    explode_exprs = [
        f"inline(transform(sequence(0L, num_steps - 1, {max_steps}L), s -> {segment_expr}))"
    ]
    segments = valid_df.selectExpr(
        *RECORD_KEY,
        "num_steps",
        *(explode_exprs if chained else ["0L AS first_step", "x", "y"]),
    )
    return Sequences(segments, latest.n_records, latest.n_steps, chained)


def audit_records(records: DataFrame) -> DataFrame:
    """Report each archived record's ``status``, its invalid value count and first invalid step, and whether jobs may use it."""
    invalid_per_step = f"zip_with(x, y, (a, b) -> size(filter(concat(a, b), v -> {is_finite('v')} IS NOT TRUE)))"
    invalid_counts = f"CASE status WHEN 'sound' THEN array() WHEN 'non_finite' THEN {invalid_per_step} END AS faults"
    status_df = records.selectExpr("*", f"{RECORD_STATUS} AS status").selectExpr(
        "*", invalid_counts
    )
    is_current = (F.col("status") == "sound") & (
        F.col("snapshot_date") == _get_latest_snapshot_stats(records).day
    )
    return status_df.select(
        "record_id",
        "snapshot_date",
        "uwi",
        "status",
        F.expr("aggregate(faults, 0L, (n, more) -> n + more) AS n_bad_values"),
        F.expr(
            "nullif(array_position(transform(faults, n -> n > 0), true), 0) - 1 AS first_bad_step"
        ),
        is_current.alias("is_current"),
    )


def explode_steps(packed_df: DataFrame) -> DataFrame:
    """Explode well-formed records or segments into one row per step, with ``step``, ``features``, controls and labels."""
    first_step = "first_step" if "first_step" in packed_df.columns else "0L"
    key_cols = [
        name
        for name in packed_df.columns
        if name not in ("num_steps", "first_step", "x", "y")
    ]
    steps = packed_df.selectExpr(
        *key_cols,
        f"{first_step} AS first_step",
        "posexplode(arrays_zip(x, y)) AS (offset, s)",
    )
    return steps.selectExpr(
        *key_cols,
        "first_step + offset AS step",
        f"slice(s.x, 1, {len(FEATURES)}) AS features",
        *(f"s.x[{INPUT_COLUMNS.index(name)}] AS {name}" for name in CONTROL_COLUMNS),
        *(f"s.y[{i}] AS {name}" for i, name in enumerate(LABEL_COLUMNS)),
    )


def get_latest_steps(
    segments: DataFrame, n: int, input_cols: Sequence[str]
) -> DataFrame:
    """Return the latest ``n`` steps of each sequence, with their ``age`` (1 is the latest), labels and ``input_cols``."""
    min_age = "num_steps - first_step - size(x) + 1"
    latest_steps = f"slice(reverse(arrays_zip(x, y)), 1, {n} - newest_age + 1)"
    tail_segments = segments.selectExpr("*", f"{min_age} AS newest_age").filter(
        f"newest_age <= {n}"
    )
    return tail_segments.selectExpr(
        *RECORD_KEY, "newest_age", f"posexplode({latest_steps}) AS (offset, s)"
    ).selectExpr(
        *RECORD_KEY,
        "newest_age + offset AS age",
        *(f"double(s.x[{INPUT_COLUMNS.index(name)}]) AS {name}" for name in input_cols),
        *(f"double(s.y[{i}]) AS {name}" for i, name in enumerate(LABEL_COLUMNS)),
    )


def split_records(records: DataFrame) -> DataFrame:
    """Apply ``assign_holdout_split`` to one snapshot's records, dropping their arrays. The ids are already randomized."""
    return assign_holdout_split(
        materialize(records.drop("x", "y"), "records"), RECORD_KEY
    )


def summarize_snapshots(records: DataFrame) -> DataFrame:
    """Summarize each archived snapshot: valid records, steps, split sizes, batch counts, and wells added and dropped."""
    steps_df = records.selectExpr(
        "snapshot_date",
        "uwi",
        f"IF({RECORD_STATUS} = 'sound', num_steps, NULL) AS steps",
    )
    well_stats = steps_df.groupBy("uwi", "snapshot_date").agg(
        F.count("steps").alias("n"), F.sum("steps").alias("steps")
    )
    # Both windows hold only one row per snapshot date.
    date_window = Window.orderBy("snapshot_date")
    well_window = Window.partitionBy("uwi").orderBy("snapshot_date")
    prev_valid_date = F.lag(F.expr("IF(n > 0, snapshot_date, NULL)")).over(well_window)
    cohorts = (
        well_stats.withColumn("last_sound", prev_valid_date)
        .groupBy("snapshot_date", "last_sound")
        .agg(
            F.sum("n").alias("n"),
            F.sum("steps").alias("steps"),
            F.expr("count_if(n > 0) AS wells"),
        )
    )
    snapshots = cohorts.groupBy("snapshot_date").agg(
        F.sum("n").alias("n_records"),
        F.expr("coalesce(sum(steps), 0) AS n_steps"),
        F.sum("wells").alias("wells"),
        F.max(F.struct("last_sound", "wells")).alias("youngest"),
    )
    # A well is retained if it was also valid in the previous snapshot, which can only hold for the most recent cohort.
    is_retained = F.col("youngest.last_sound") == F.lag("snapshot_date").over(
        date_window
    )
    retention_df = snapshots.withColumns(
        {
            "stayed": F.when(is_retained, F.col("youngest.wells")).otherwise(0),
            "wells_before": F.lag("wells", 1, 0).over(date_window),
            "is_latest": F.lead("snapshot_date").over(date_window).isNull(),
            "train_wells": F.expr(train_size_expr("n_records")),
        }
    )
    return retention_df.selectExpr(
        "snapshot_date",
        "n_records",
        "n_steps",
        "train_wells",
        "n_records - train_wells AS val_wells",
        f"ceil(train_wells / {TRAIN_BATCH_WELLS}) AS train_batches",
        f"ceil(n_records / {SEARCH_BATCH_WELLS}) AS search_batches",
        "wells - stayed AS wells_added",
        "wells_before - stayed AS wells_dropped",
        "is_latest",
    )


def left_pad_batches(
    records: DataFrame, batch_size: int = TRAIN_BATCH_WELLS
) -> DataFrame:
    """Batch one snapshot's valid records within each split, and left-pad each record to its batch's maximum length."""
    batched_df = split_records(filter_valid_records(records)).selectExpr(
        "*", f"split_position DIV {batch_size} AS batch_no"
    )
    max_steps = (
        F.max("num_steps")
        .over(Window.partitionBy("split", "batch_no"))
        .alias("padded_steps")
    )
    batch_assignments = batched_df.select("record_id", "split", "batch_no", max_steps)
    pad_exprs = (
        f"concat(array_repeat(array_repeat(0F, {len(names)}), int(pad_steps)), {column}) AS {column}"
        for column, names in (("x", INPUT_COLUMNS), ("y", LABEL_COLUMNS))
    )
    joined_df = records.join(batch_assignments, "record_id").selectExpr(
        "*", "padded_steps - num_steps AS pad_steps"
    )
    return joined_df.selectExpr(
        *RECORD_KEY, "split", "batch_no", "padded_steps", "pad_steps", *pad_exprs
    )
