"""Parquet tables that are written in batches and read through partition discovery under a single root.

Each batch is written to ``batch=<number>`` and then committed. The latest commit marker records the last complete batch
and any abandoned ones, so a reader opens just one marker regardless of the number of commits.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from itertools import takewhile

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wellcycle.files import NO_CHECKSUM_OPTIONS, HadoopFileSystem
from wellcycle.operators.ordering import TargetPartitioning
from wellcycle.scratch import materialize, scratch_scope
from wellcycle.sources.commits import Commit, CommitLog
from wellcycle.sources.listing import list_partition_files
from wellcycle.sources.partitions import (
    PARTITION_COLUMNS,
    PartitionFilter,
    Partitioning,
    partitions_containing,
)


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(_to_struct_type(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class AppendTable:
    """An append-only table. Its optional ``partitioning`` is sized on the first write and fixed from then on."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | StructType,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.schema = _to_struct_type(schema)
        self.log = CommitLog(spark, root)
        self._unsized = partitioning
        self._levels = PARTITION_COLUMNS if partitioning else ()

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` and return the rows as written."""
        return self.rows_of([self.add(df, label)])

    def add(
        self,
        df: DataFrame,
        label: str,
        sized_by: DataFrame | None = None,
        **facts: object,
    ) -> Commit:
        """Append ``df``. The first write sizes the partitions from ``sized_by`` if given, otherwise from ``df``."""
        layout = self._layout(df if sized_by is None else sized_by)
        return self._write(
            _repartition_for_write(self._placed(df, layout), layout),
            layout,
            label,
            **facts,
        )

    def add_built(
        self, transform: Callable[..., DataFrame], source_df: DataFrame, label: str
    ) -> Commit:
        """Append ``transform(source_df)``. The transform's own shuffle partitions the rows by its ``destination``."""
        layout = self._layout(source_df)
        df = transform(
            source_df,
            destination=(
                layout.destination(source_df) if _has_multiple_buckets(layout) else None
            ),
        )
        return self._write(self._placed(df, layout), layout, label)

    def rows_of(self, commits: Iterable[Commit]) -> DataFrame:
        """Read the rows added by the given commits."""
        return self._added(
            self._reader().parquet(*(commit.folder for commit in commits))
        )

    def added_since(self, commit_number: int) -> DataFrame:
        """Read the rows added from ``commit_number`` onwards, without opening earlier markers or files."""
        if not commit_number:
            return self.read()
        commits = list(
            takewhile(lambda commit: commit.number >= commit_number, self.log.commits())
        )
        return (
            self.rows_of(commits)
            if commits
            else empty_dataframe(self.spark, self.schema)
        )

    def read(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Read all rows, or only the partitions that match ``partition_filter``."""
        if not (latest_commit := self.log.latest()):
            return empty_dataframe(self.spark, self.schema)
        predicate = (F.col("batch") <= latest_commit.facts["batch"]) & ~F.col(
            "batch"
        ).isin(latest_commit.facts["abandoned"])
        if partition_filter:
            predicate &= partition_filter(_get_partitioning(latest_commit))
        is_current = self._current(latest_commit, predicate)
        return (
            self._reader()
            .parquet(self.log.root)
            .filter(is_current)
            .selectExpr(*self.schema.names)
        )

    def _current(self, latest_commit: Commit, predicate: Column) -> Column:
        return predicate

    def _added(self, written_df: DataFrame) -> DataFrame:
        return written_df.selectExpr(*self.schema.names)

    def _reader(self) -> DataFrameReader:
        partition_fields = [
            StructField(name, IntegerType()) for name in ("batch", *self._levels)
        ]
        return self.spark.read.schema(
            StructType([*self.schema, *partition_fields])
        ).option("basePath", self.log.root)

    def _layout(self, sized_by: DataFrame) -> Partitioning | None:
        if not self._unsized:
            return None
        return (
            _get_partitioning(latest_commit)
            if (latest_commit := self.log.latest())
            else self._unsized.sized_for(sized_by)
        )

    def _placed(self, df: DataFrame, layout: Partitioning | None) -> DataFrame:
        projected_df = df.selectExpr(*self.schema.names)
        return (
            projected_df.select("*", layout.month, layout.bucket)
            if layout
            else projected_df
        )

    def _write(
        self, df: DataFrame, layout: Partitioning | None, label: str, **facts: object
    ) -> Commit:
        latest_commit = self.log.latest()
        fs = HadoopFileSystem(self.spark, self.log.root)
        batch, abandoned = (
            (latest_commit.facts["batch"] + 1, latest_commit.facts["abandoned"])
            if latest_commit
            else (0, [])
        )
        while fs.exists(folder := f"{self.log.root}/batch={batch}"):
            batch, abandoned = batch + 1, [*abandoned, batch]
        df.write.options(**NO_CHECKSUM_OPTIONS).partitionBy(*self._levels).parquet(
            folder
        )
        table_metadata = {
            "batch": batch,
            "abandoned": abandoned,
            "partitioning": layout and asdict(layout),
        }
        return self.log.publish(
            label, folder, stamp=uuid.uuid4().hex, **table_metadata, **facts
        )


class UpsertTable(AppendTable):
    """A table with one row per ``key``. Key columns must not be null.

    New rows are appended. Deletes are copy-on-write: the partition's remaining rows are rewritten under ``carried=1``
    and readers ignore its older files. No files are deleted, so the overwrite is atomic.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | StructType,
        key: Sequence[str],
        partitioning: Partitioning,
    ):
        super().__init__(spark, root, schema, partitioning)
        self.key = list(key)
        self._levels = ("carried", *PARTITION_COLUMNS)

    def upsert(
        self, df: DataFrame, label: str, keys: DataFrame | None = None
    ) -> Commit:
        """Upsert ``df``. If given, ``keys`` must include every key in ``df``; rows for its other keys are deleted."""
        if not self.log.latest():
            return self.add(df, label, sized_by=keys)
        with scratch_scope(self.spark):
            if keys is None:
                df = keys = materialize(df, "upserted-rows")
            outdated_df = self.read(partitions_containing(keys)).join(
                keys.select(*self.key), self.key, "left_semi"
            )
            return self.exchange(outdated_df, df, label)

    def exchange(
        self,
        outdated_df: DataFrame,
        new_df: DataFrame,
        label: str,
        drop_outdated: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Commit:
        """Delete ``outdated_df`` and append ``new_df`` in one commit. The table must already have been written.

        ``drop_outdated`` optionally replaces the anti join with a shuffle-free way to drop the same rows. The retained
        rows are then copied from file to file without a shuffle.
        """
        layout = _get_partitioning(self.log.require())
        with scratch_scope(self.spark):
            lookup_columns = [
                name for name in self.schema.names if name in (*self.key, layout.time)
            ]
            outdated_df = materialize(
                outdated_df.select(*lookup_columns), "outdated-rows"
            )
            if outdated_df.isEmpty():
                return self.add(new_df, label)
            existing_df = self.read(partitions_containing(outdated_df))
            retained_df = (
                drop_outdated(existing_df)
                if drop_outdated
                else existing_df.join(outdated_df, self.key, "left_anti")
            )
            retained_df = self._placed(retained_df, layout).withColumn(
                "carried", F.lit(1)
            )
            # A null placeholder row, which readers skip, forces a partition rewrite even if all its rows were deleted.
            placeholders_df = (
                outdated_df.select(layout.month, layout.bucket)
                .distinct()
                .withColumn("carried", F.lit(1))
            )
            inserts_df = self._placed(new_df, layout).unionByName(placeholders_df, True)
            if drop_outdated:
                return self._write(
                    _repartition_for_write(inserts_df, layout).unionByName(retained_df),
                    layout,
                    label,
                )
            return self._write(
                _repartition_for_write(inserts_df.unionByName(retained_df), layout),
                layout,
                label,
            )

    def _placed(self, df: DataFrame, layout: Partitioning | None) -> DataFrame:
        return super()._placed(df, layout).withColumn("carried", F.lit(0))

    def _added(self, written_df: DataFrame) -> DataFrame:
        return super()._added(written_df.filter("carried = 0"))

    def _current(self, latest_commit: Commit, predicate: Column) -> Column:
        """Restrict each partition to its last rewrite and later batches. Rewrites are found from file paths alone."""
        if not latest_commit.number:
            return predicate
        files_df = list_partition_files(
            self.spark, self.log.root, "batch int, carried int, month int, bucket int"
        )
        rewrites_df = (
            files_df.filter(predicate & (F.col("carried") == 1))
            .groupBy(*PARTITION_COLUMNS)
            .max("batch")
        )
        by_bucket_df = rewrites_df.groupBy("bucket").agg(
            F.map_from_entries(F.collect_list(F.struct("month", "max(batch)")))
        )
        min_batch_by_month = _get_partitioning(latest_commit).of_bucket(
            dict(by_bucket_df.collect()), "map<string, int>"
        )
        min_batch = F.coalesce(
            F.try_element_at(min_batch_by_month, F.col("month").cast("string")),
            F.lit(0),
        )
        return (
            predicate & (F.col("batch") >= min_batch) & F.col(self.key[0]).isNotNull()
        )


def _has_multiple_buckets(layout: Partitioning | None) -> bool:
    return layout is not None and layout.buckets > 1


def _repartition_for_write(df: DataFrame, layout: Partitioning | None) -> DataFrame:
    """Rebalance so that tasks don't each write a file per bucket. One bucket yields few files, so skip the shuffle."""
    return (
        df.hint("rebalance", *PARTITION_COLUMNS)
        if _has_multiple_buckets(layout)
        else df
    )


def _get_partitioning(commit: Commit) -> Partitioning | None:
    return Partitioning(**spec) if (spec := commit.facts["partitioning"]) else None
