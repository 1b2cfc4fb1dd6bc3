"""Partition columns of stored tables, and filters on them for partition pruning."""

import json
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcycle.operators.ordering import TargetPartitioning

WELL_BUCKETS_CONF_KEY = "spark.wellcycle.wellBuckets"
PARTITION_COLUMNS = ("month", "bucket")
PARTITION_ROWS = 2_000_000
MAX_BUCKETS = 4096
MONTH_SPANS = (12, 6, 3, 2, 1)
# Sorting this many cycles takes about 150 MB.
ROWS_PER_WRITER = 200_000


@dataclass(frozen=True)
class Partitioning:
    """Partitions rows by the first ``month`` of each period of ``months``, and hashes ``key`` into ``buckets``.

    If the table has no ``time`` column, ``month`` is always 0.
    """

    key: str = "uwi"
    time: str | None = "start_time"
    buckets: int = 1
    months: int = 1

    def sized_for(self, rows: DataFrame) -> "Partitioning":
        """Return a copy sized for about ``PARTITION_ROWS`` per partition, based on the largest month in ``rows``.

        A small fleet gets one bucket and up to a year per partition. If set, ``WELL_BUCKETS_CONF_KEY`` overrides the
        sizing with a fixed number of buckets per month.
        """
        if buckets := rows.sparkSession.conf.get(WELL_BUCKETS_CONF_KEY, None):
            return replace(self, buckets=min(int(buckets), MAX_BUCKETS), months=1)
        _, max_month_rows = rows.groupBy(replace(self, months=1).month).count().orderBy(
            F.desc("count")
        ).first() or (0, 1)
        months = next(
            (span for span in MONTH_SPANS if span * max_month_rows <= PARTITION_ROWS), 1
        )
        return replace(
            self,
            buckets=min(math.ceil(max_month_rows / PARTITION_ROWS), MAX_BUCKETS),
            months=months,
        )

    def destination(self, rows: DataFrame) -> TargetPartitioning:
        """Plan balanced write tasks for data like ``rows``. Each task gets adjacent partitions or a slice of one.

        Partitions are ordered with the largest month first, and the cumulative row count is split into equal ranges.
        """
        month_counts = dict(
            rows.groupBy(self.month).count().orderBy(F.desc("count"), "month").collect()
        )
        n_rows = max(sum(month_counts.values()), 1)
        n_tasks = max(
            math.ceil(n_rows / ROWS_PER_WRITER),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        row_ranges = list(
            zip(accumulate(month_counts.values(), initial=0), month_counts.values())
        )
        range_by_month = F.map_from_arrays(
            _array_literal(list(month_counts), "int"),
            _array_literal(row_ranges, "array<bigint>"),
        )
        row_range = F.try_element_at(range_by_month, self.month)

        def assign_task(fraction: Column) -> Column:
            row_offset = (
                row_range[0] + row_range[1] * (self.bucket + fraction) / self.buckets
            )
            return F.least(
                (row_offset * n_tasks / n_rows).cast("int"), F.lit(n_tasks - 1)
            )

        return TargetPartitioning(self.month, assign_task, n_tasks)

    @property
    def month(self) -> Column:
        """The ``month`` partition column, as ``yyyymm``."""
        period_start = f"year({self.time}) * 100 + month({self.time}) - (month({self.time}) - 1) % {self.months}"
        return F.expr(f"coalesce({period_start}, 0)" if self.time else "0").alias(
            "month"
        )

    @property
    def bucket(self) -> Column:
        """The ``bucket`` partition column."""
        return F.expr(f"int(pmod(xxhash64({self.key}), {self.buckets}))").alias(
            "bucket"
        )

    def of_bucket(self, values: Mapping[int, object], kind: str) -> Column:
        """Look up a partition's bucket in ``values``, or null if absent. The values are inlined as a single literal."""
        return F.get(
            _array_literal(
                [values.get(bucket) for bucket in range(self.buckets)], kind
            ),
            "bucket",
        )


def _array_literal(values: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


# Builds a predicate on a table's partition columns. Each filter below collects one row per bucket (<= ``MAX_BUCKETS``).
PartitionFilter = Callable[[Partitioning], Column]


def partitions_containing(rows: DataFrame) -> PartitionFilter:
    """Return a filter for the partitions that ``rows`` map to."""
    return lambda partitioning: F.array_contains(
        _collect_bucket_months(rows, partitioning), F.col("month")
    )


def partitions_since(rows: DataFrame) -> PartitionFilter:
    """Return a filter for the partitions that ``rows`` map to, and later partitions in the same buckets."""
    return lambda partitioning: F.col("month") >= F.array_min(
        _collect_bucket_months(rows, partitioning)
    )


def partitions_for_wells(wells: DataFrame) -> PartitionFilter:
    """Return a filter for all partitions in the buckets that ``wells`` hash to."""

    def build_predicate(partitioning: Partitioning) -> Column:
        buckets = wells.select(partitioning.bucket, F.lit(True)).distinct().collect()
        return partitioning.of_bucket(dict(buckets), "boolean")

    return build_predicate


def _collect_bucket_months(rows: DataFrame, partitioning: Partitioning) -> Column:
    partitions_df = rows.select(partitioning.bucket, partitioning.month)
    return partitioning.of_bucket(
        dict(partitions_df.groupBy("bucket").agg(F.collect_set("month")).collect()),
        "array<int>",
    )
