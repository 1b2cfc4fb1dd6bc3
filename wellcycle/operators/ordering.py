"""Skew-resistant window functions over groups of any size.

A plain window sends each group to one task, and a single well may hold a third of all cycles. ``Ordering`` splits such
groups into blocks of consecutive rows, runs the window per block, and corrects the results across block boundaries
using one summary row per block. The rows themselves are still shuffled only once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

BLOCK_COLUMN = "block"
BLOCK_ROWS_CONF_KEY = "spark.wellcycle.blockRows"
DEFAULT_BLOCK_ROWS = 32_768
MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 16
MAX_SAMPLES = 2 * SAMPLES_PER_BLOCK * MAX_BLOCKS
MAX_CANDIDATES = 200_000
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def block_rows(df: DataFrame) -> int:
    """Return the configured row count up to which a group is not split into blocks."""
    return int(df.sparkSession.conf.get(BLOCK_ROWS_CONF_KEY, str(DEFAULT_BLOCK_ROWS)))


@dataclass(frozen=True)
class TargetPartitioning:
    """The desired output partitioning, so that ordering and repartitioning can share one shuffle.

    Attributes:
        period: an integer that is non-decreasing in a group's sort order. Groups are split wherever it changes.
        task: computes a row's partition ID from its block's hash, scaled to [0, 1). It may otherwise depend only on
            the row's key and period.
        n_tasks: the number of output partitions.
    """

    period: Column
    task: Callable[[Column], Column]
    n_tasks: int


@dataclass(frozen=True)
class Ordering:
    """The sort order of rows within each value of ``key``, with the split points of large groups.

    ``key`` and ``order`` must be non-null and together uniquely identify a row. Every method leaves the column
    ``block`` on its result, which is partitioned by ``(key, block)``; chained calls therefore share one shuffle. There
    are at most about ``2 * MAX_BLOCKS`` block summaries, regardless of input size, so they are safe to broadcast.
    """

    key: str
    order: tuple[str, ...]
    long_keys: tuple = ()
    block: Column | None = None

    @classmethod
    def plan(cls, df: DataFrame, key: str, order: Sequence[str]) -> "Ordering":
        """Count the rows per group in ``df`` and choose evenly spaced split points for the large groups.

        The split points only affect load balancing: the ordering gives exact results on any rows with these columns.
        """
        split_threshold = block_rows(df)
        large_groups_df = (
            df.groupBy(key).count().filter(F.col("count") > split_threshold)
        )
        group_sizes = dict(
            large_groups_df.orderBy(F.desc("count"), key).limit(MAX_BLOCKS).collect()
        )
        target_rows = max(
            split_threshold // 2, sum(group_sizes.values()) // MAX_BLOCKS, 1
        )
        long_keys = tuple(
            key_value
            for key_value, size in group_sizes.items()
            if size > 2 * target_rows
        )
        if not long_keys:
            return cls(key, tuple(order))

        sort_keys_df = df.filter(F.col(key).isin(*long_keys)).select(key, *order)
        sample_interval = max(target_rows // SAMPLES_PER_BLOCK, 1)
        sort_key = F.struct(key, *order)
        sample_df = (
            sort_keys_df.sample(1 / sample_interval, seed=0)
            .orderBy(key, *order)
            .limit(MAX_SAMPLES)
        )
        # Embed the split points as one literal, so every plan branch and every retried task sees the same blocks.
        splits = [
            text
            for (text,) in sample_df.select(
                F.to_json(sort_key, MICROSECOND_TIMESTAMP_OPTIONS)
            ).collect()
        ][:: target_rows // sample_interval][1:]
        split_array = F.from_json(
            F.lit(f"[{','.join(splits)}]"),
            ArrayType(sort_keys_df.schema),
            MICROSECOND_TIMESTAMP_OPTIONS,
        )
        block = F.when(
            F.col(key).isin(*long_keys),
            _bisect(split_array, len(splits), sort_keys_df.columns),
        ).otherwise(0)
        return cls(key, tuple(order), long_keys, block)

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's zero-based position within its group."""
        df = self._with_block(df)
        numbered_df = df.withColumn(
            output_col, F.row_number().over(self._within).cast("bigint") - 1
        )
        if not self.long_keys:
            return numbered_df
        offsets_df = self._seams(
            df,
            F.count("*"),
            F.sum("summary").over(self._across.rowsBetween(*PRECEDING_FRAME)),
        )
        return self._mend(
            numbered_df,
            offsets_df,
            {output_col: F.col(output_col) + F.coalesce("carried", F.lit(0))},
        )

    def least_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the minimum of ``value`` over the preceding rows of the group."""
        df = self._with_block(df)
        running_min_df = df.withColumn(
            output_col, F.min(value).over(self._within.rowsBetween(*PRECEDING_FRAME))
        )
        if not self.long_keys:
            return running_min_df
        prior_min_df = self._seams(
            df,
            F.min(value),
            F.min("summary").over(self._across.rowsBetween(*PRECEDING_FRAME)),
        )
        return self._mend(
            running_min_df, prior_min_df, {output_col: F.least("carried", output_col)}
        )

    def locate(
        self,
        df: DataFrame,
        position_col: str,
        size_col: str,
        lead_input_cols: Sequence[str] = (),
        lead_output_cols: Sequence[str] = (),
        partitioning: TargetPartitioning | None = None,
    ) -> DataFrame:
        """Add each row's zero-based position within its group, the group size, and values from the following rows.

        The ``lead_input_cols`` of the next row become the struct ``lead_output_cols[0]``, those of the row after it
        ``lead_output_cols[1]``, and so on. One table of block summaries corrects all of these across block boundaries.
        If ``partitioning`` is given, the result is partitioned accordingly.
        """
        df = self._with_block(df)
        lead_value = F.struct(*lead_input_cols)
        n_leads = len(lead_output_cols)

        def build_window_columns(window: WindowSpec) -> dict[str, Column]:
            leads = {
                name: F.lead(lead_value, i + 1).over(window)
                for i, name in enumerate(lead_output_cols)
            }
            rank = F.row_number().over(window).cast("bigint")
            return {
                position_col: rank - 1,
                size_col: F.count("*").over(window.rowsBetween(*UNBOUNDED_FRAME)),
                **leads,
            }

        corrections = {
            position_col: F.col(position_col) + F.zeroifnull("carried.earlier"),
            size_col: F.coalesce("carried.total", size_col),
        }
        # Lead values that fall beyond the end of a row's block come from the first rows of the following blocks.
        n_local_leads = sum(
            F.col(name).isNotNull().cast("int") for name in lead_output_cols
        )
        corrections |= {
            name: F.coalesce(name, F.get("carried.next", i - n_local_leads))
            for i, name in enumerate(lead_output_cols)
        }
        if partitioning is None:
            windowed_df = df.withColumns(build_window_columns(self._within))
            if not self.long_keys:
                return windowed_df
            return self._mend(
                windowed_df,
                self._surroundings(self._long(df), lead_value, n_leads),
                corrections,
            )

        df = df.withColumn(
            BLOCK_COLUMN,
            F.shiftleft(partitioning.period.cast("bigint"), 32) + F.col(BLOCK_COLUMN),
        )
        df = df.withColumn(
            "task", partitioning.task(F.hash(self.key, BLOCK_COLUMN) / 2**32 + 0.5)
        )
        # With every group split, there are too many summaries to broadcast. Shuffle each as the first row of its block.
        summaries_df = self._surroundings(
            df, lead_value, n_leads, "task"
        ).withColumnRenamed("carried", "summary")
        repartitioned_df = df.unionByName(summaries_df, True).repartitionById(
            partitioning.n_tasks, F.col("task")
        )
        block_window = Window.partitionBy(self.key, BLOCK_COLUMN, "task").orderBy(
            *self.order
        )
        block_summary = F.nth_value("summary", 1).over(
            block_window.rowsBetween(*UNBOUNDED_FRAME)
        )
        windowed_df = repartitioned_df.withColumns(
            build_window_columns(block_window) | {"carried": block_summary}
        ).filter("summary IS NULL")
        return (
            windowed_df.withColumn(position_col, F.col(position_col) - 1)
            .withColumns(corrections)
            .drop("task", "summary", "carried")
        )

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(self.key, BLOCK_COLUMN).orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(BLOCK_COLUMN)

    def _with_block(self, df: DataFrame) -> DataFrame:
        if BLOCK_COLUMN in df.columns:
            return df
        return df.withColumn(BLOCK_COLUMN, self.block if self.long_keys else F.lit(0))

    def _long(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col(self.key).isin(*self.long_keys))

    def _seams(self, df: DataFrame, block_agg: Column, carry_expr: Column) -> DataFrame:
        """Aggregate each block of a split group as ``summary``, then evaluate ``carry_expr`` across the blocks."""
        summaries_df = (
            self._long(df)
            .groupBy(self.key, BLOCK_COLUMN)
            .agg(block_agg.alias("summary"))
        )
        return summaries_df.select(self.key, BLOCK_COLUMN, carry_expr.alias("carried"))

    def _surroundings(
        self, df: DataFrame, lead_value: Column, n_leads: int, *extra_keys: str
    ) -> DataFrame:
        """Return a ``carried`` struct per block: ``earlier`` and ``total`` row counts, and the ``next`` lead values."""
        block_keys = [self.key, BLOCK_COLUMN, *extra_keys]
        summaries_df = df.groupBy(*block_keys).agg(F.count("*").alias("length"))
        carry_fields = [
            F.sum("length")
            .over(self._across.rowsBetween(*PRECEDING_FRAME))
            .alias("earlier"),
            F.sum("length")
            .over(self._across.rowsBetween(*UNBOUNDED_FRAME))
            .alias("total"),
        ]
        if n_leads:
            head_rows_df = df.withColumn(
                "rank", F.row_number().over(self._within)
            ).filter(F.col("rank") <= n_leads)
            head_values = F.sort_array(
                F.collect_list(F.struct("rank", lead_value.alias("value")))
            )["value"]
            # An inner join would add a not-null filter that repeats the binary search for every row's block.
            summaries_df = summaries_df.join(
                head_rows_df.groupBy(*block_keys).agg(head_values.alias("head")),
                block_keys,
                "full",
            )
            carry_fields.append(
                F.flatten(
                    F.collect_list("head").over(self._across.rowsBetween(1, n_leads))
                ).alias("next")
            )
        return summaries_df.select(
            *block_keys, F.struct(*carry_fields).alias("carried")
        )

    def _mend(
        self, df: DataFrame, summaries_df: DataFrame, corrections: dict[str, Column]
    ) -> DataFrame:
        joined_df = df.join(F.broadcast(summaries_df), [self.key, BLOCK_COLUMN], "left")
        return joined_df.withColumns(corrections).selectExpr(*df.columns)


def _bisect(splits: Column, n_splits: int, columns: Sequence[str]) -> Column:
    """Count the structs in the sorted array ``splits`` that are at or before a row's ``columns``, by binary search."""
    strides = F.lit(
        [1 << bit for bit in reversed(range(max(n_splits.bit_length(), 1)))]
    )

    def advance(index: Column, stride: Column) -> Column:
        # Compare field by field, because comparing whole structs is slow inside a lambda.
        is_at_or_before = F.lit(True)
        for name in reversed(columns):
            split_value = F.get(splits[name], index + stride - 1)
            is_at_or_before = F.when(
                split_value == F.col(name), is_at_or_before
            ).otherwise(split_value < F.col(name))
        return F.when(is_at_or_before, index + stride).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def add_global_position(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the zero-based global ``position`` and the total row count ``n_rows``. ``df`` is read more than once."""
    df = df.withColumn("table", F.lit(0))
    return (
        Ordering.plan(df, "table", order)
        .locate(df, "position", "n_rows")
        .drop("table", BLOCK_COLUMN)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based ``rank``.

    For ``n`` up to 1000 Spark applies the limit in every map task, before the shuffle, so a huge group reaches its
    window as at most ``n`` rows per task. If the job has so many tasks that this is still too many rows, a salted
    top-N pass reduces them first.
    """

    def keep_top_n(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= n)

    n_salts = (
        n
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        // MAX_CANDIDATES
    )
    if n_salts > 1:
        df = keep_top_n(
            df.withColumn("salt", F.spark_partition_id() % n_salts), *keys, "salt"
        ).drop("salt", "rank")
    return keep_top_n(df, *keys)


def apply_lookback_window(
    df: DataFrame,
    lookback: int,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply window functions that read up to ``lookback`` preceding rows of a well. ``step`` must have no gaps.

    Wells are split into equal-length chunks, and each chunk also gets a copy of the last ``lookback`` rows of the
    previous one. ``window_fn`` receives these overlapping rows and their window spec.
    """
    chunk_size = max(block_rows(df) // 8, lookback, 1)
    chunked_df = df.selectExpr(
        "*",
        f"explode(sequence(step DIV {chunk_size}, (step + {lookback}) DIV {chunk_size})) AS stretch",
    )
    windowed_df = window_fn(
        chunked_df, Window.partitionBy("uwi", "stretch").orderBy("step")
    )
    return windowed_df.filter(f"stretch = step DIV {chunk_size}").drop("stretch")
