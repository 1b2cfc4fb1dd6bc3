"""Per-well CSV storage: one folder per well, with a header in each file and lines ordered across files by file name."""

import hashlib
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from wellcycle.files import NO_CHECKSUM_OPTIONS, HadoopFileSystem
from wellcycle.functions.dates import TIME_FORMAT
from wellcycle.functions.numeric import nan_to_null
from wellcycle.schema import (
    CSV_HEADER,
    CSV_SCHEMA,
    CYCLE_COLUMNS,
    CYCLE_SCHEMA,
    FEATURES,
    ID_COLUMNS,
)
from wellcycle.scratch import materialize
from wellcycle.sources import mounted_csv
from wellcycle.sources.commits import Commit
from wellcycle.sources.listing import FILE_SCHEMA, list_partition_files
from wellcycle.sources.parquet import AppendTable, empty_dataframe

LINES_PER_FILE = 100_000
SAFE_ID_PATTERN = "[0-9A-Za-z_-]{1,64}"
FOLDER_NAME_EXPR = (
    rf"IF(uwi RLIKE r'^{SAFE_ID_PATTERN}\z', uwi, concat('~', md5(uwi))) AS well"
)
FOLDER_PARTITION_SCHEMA = "portion string, well string"
LANDED_SCHEMA = (
    "pull string, pull_no bigint, portion string, uwi string, "
    "n_rows bigint, n_wellbores bigint, first_start timestamp_ntz, last_start timestamp_ntz"
)
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_well_folder(folder: str, uwi: str) -> str:
    """Return the path of a well's folder. An ID that is not safe as a file name is replaced by its MD5 hash."""
    name = (
        uwi
        if re.fullmatch(SAFE_ID_PATTERN, uwi)
        else f"~{hashlib.md5(uwi.encode()).hexdigest()}"
    )
    return f"{folder}/well={name}"


def write_well_csv(cycles_df: DataFrame, folder: str, order: Sequence[str]) -> None:
    """Write the 81 cycle columns to a new folder, with each well's lines sorted by ``order``.

    Rows are range partitioned, so a large well is written by multiple tasks while its file names preserve the order.
    Null and NaN are written as empty fields.
    """
    with_folder_df = cycles_df.selectExpr("*", FOLDER_NAME_EXPR)
    sorted_df = with_folder_df.repartitionByRange("well", *order).sortWithinPartitions(
        "well", *order
    )
    if mounted_path := HadoopFileSystem(cycles_df.sparkSession, folder).mounted(folder):
        id_csv = F.to_csv(
            F.struct(*ID_COLUMNS), CSV_OPTIONS | {"header": False, "emptyValue": ""}
        )
        mounted_csv.write_lines(
            sorted_df.withColumn("identity", id_csv), mounted_path, LINES_PER_FILE
        )
        return
    format_exprs = {
        name: f"replace(string({nan_to_null(name)}), 'Infinity', 'inf')"
        for name in FEATURES
    }
    select_exprs = (
        f"{format_exprs.get(name, name)} AS {header}"
        for name, header in zip(CYCLE_COLUMNS, CSV_HEADER)
    )
    writer = sorted_df.selectExpr(*select_exprs, "well").write.partitionBy("well")
    writer.options(
        **CSV_OPTIONS,
        **NO_CHECKSUM_OPTIONS,
        emptyValue="",
        maxRecordsPerFile=LINES_PER_FILE,
    ).csv(folder)


def _reader(
    spark: SparkSession, schema: str = CSV_SCHEMA, recursive: bool = True
) -> DataFrameReader:
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, positiveInf="inf", negativeInf="-inf"
    )
    return reader.options(
        mode="FAILFAST", multiLine=True, lineSep="\n", recursiveFileLookup=recursive
    )


def _to_cycle_schema(lines_df: DataFrame, *extra_exprs: str) -> DataFrame:
    rename_exprs = (
        f"{header} AS {name}" for header, name in zip(CSV_HEADER[1:], CYCLE_COLUMNS[1:])
    )
    return lines_df.selectExpr("coalesce(UWI, '') AS uwi", *rename_exprs, *extra_exprs)


def read_well_csv(
    spark: SparkSession, *folders: str, columns: Sequence[str] = CYCLE_COLUMNS
) -> DataFrame:
    """Read the output of ``write_well_csv``, or a folder from ``get_well_folder``. A malformed line fails the job.

    Only ``columns``, which must include ``uwi``, are converted from text.
    """
    if not folders:
        return empty_dataframe(spark, CYCLE_SCHEMA).select(*columns)
    if all(
        mounted_paths := [
            HadoopFileSystem(spark, folder).mounted(folder) for folder in folders
        ]
    ):
        files_df, n_tasks = mounted_csv.list_files(spark, mounted_paths)
        return mounted_csv.read_files(
            files_df.repartition(n_tasks, "path"), columns
        ).fillna("", ["uwi"])
    return _to_cycle_schema(_reader(spark).csv(list(folders))).select(*columns)


def _file_sort_keys(name: str) -> list[Column]:
    """Extract the task number and the file's index within that task from a part file name."""
    patterns = ("^part-([0-9]+)", "c([0-9]+)[.]csv$")
    return [
        F.expr(f"int(regexp_extract({name}, '{pattern}', 1))") for pattern in patterns
    ]


def _read_mounted_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Number lines as they are read, without shuffling them. All but each well's last file are read twice."""
    files_df, n_tasks = mounted_csv.list_files(spark, [folder])
    well_folder = F.expr("regexp_replace(path, '/[^/]*$', '')")
    file_name_expr = "substring_index(path, '/', -1)"
    well_window = Window.partitionBy(well_folder).orderBy(
        *_file_sort_keys(file_name_expr)
    )
    non_last_files_df = files_df.withColumn(
        "next", F.lead("path").over(well_window)
    ).filter("next IS NOT NULL")
    line_counts_df = mounted_csv.count_lines(
        non_last_files_df.repartition(n_tasks, "path")
    )
    offset = F.zeroifnull(
        F.sum("count").over(well_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    offsets_df = files_df.join(line_counts_df, "path", "left").select(
        "path", offset.alias("lines_before")
    )
    lines_df = mounted_csv.read_files_with_position(
        offsets_df.repartition(n_tasks, "path")
    )
    return lines_df.selectExpr("position", *CYCLE_COLUMNS).fillna("", ["uwi"])


def read_well_csv_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_well_csv``, but add each line's zero-based ``position`` within its well, in write order."""
    if mounted_path := HadoopFileSystem(spark, folder).mounted(folder):
        return _read_mounted_in_order(spark, mounted_path)
    lines_df = _to_cycle_schema(
        _reader(spark).csv(folder), "_metadata.file_name AS file"
    )
    well_window = Window.partitionBy("uwi").orderBy(*_file_sort_keys("file"))
    offset = F.sum("count").over(well_window) - F.col("count")
    offsets_df = (
        lines_df.groupBy("uwi", "file")
        .count()
        .select("uwi", "file", offset.alias("lines_before"))
    )
    line_index = (
        F.row_number().over(Window.partitionBy("uwi", "file").orderBy("read_order")) - 1
    )
    numbered_df = lines_df.withColumn(
        "read_order", F.monotonically_increasing_id()
    ).withColumn("line", line_index)
    return numbered_df.join(offsets_df, ["uwi", "file"]).selectExpr(
        "lines_before + line AS position", *CYCLE_COLUMNS
    )


class LandingZone:
    """Stores pulls as per-well CSV. A well's current output comes from the latest pull that landed rows for it.

    A pull is written in portions, each to ``lines/portion=<name>``. A portion is committed once its wells are listed in
    the Parquet table ``wells``, a manifest that answers queries about what has landed without scanning the CSV files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.wells = AppendTable(spark, f"{self.root}/wells", LANDED_SCHEMA)
        self.log, self._lines = self.wells.log, f"{self.root}/lines"

    def land(
        self,
        cycles_df: DataFrame,
        label: str,
        order: Sequence[str],
        continues: bool = False,
        unfinished: bool = False,
        **facts: object,
    ) -> Commit:
        """Write and commit one portion of a pull. ``cycles_df`` is evaluated more than once.

        Set ``continues`` to extend the latest pull with this label instead of starting a new one. Set ``unfinished``
        for every portion except the last.
        """
        portion = uuid.uuid4().hex
        previous_commit = continues and self.log.latest(label)
        pull_no = (
            previous_commit.facts["pull_no"]
            if previous_commit
            else self.log.next_number()
        )
        write_well_csv(cycles_df, self._folder(portion), order)
        n_wellbores_expr = (
            "size(collect_set(wellbore_id))"
            if "wellbore_id" in cycles_df.columns
            else "NULL"
        )
        well_stats_df = cycles_df.groupBy("uwi").agg(
            F.count("*").alias("n_rows"),
            F.expr(f"bigint({n_wellbores_expr}) AS n_wellbores"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
        pull_columns = {
            "pull": F.lit(label),
            "pull_no": F.lit(pull_no).cast("bigint"),
            "portion": F.lit(portion),
        }
        progress = {"portion": portion, "pull_no": pull_no, "unfinished": unfinished}
        return self.wells.add(
            well_stats_df.withColumns(pull_columns), label, **progress, **facts
        )

    def folder_of(self, commit: Commit) -> str:
        """Return the CSV folder of a committed portion."""
        return self._folder(commit.facts["portion"])

    def is_finished(self, label: str) -> bool:
        """Return whether the latest pull with this label has committed its last portion."""
        latest_commit = self.log.latest(label)
        return latest_commit is not None and not latest_commit.facts["unfinished"]

    def listed_as(self, label: str) -> DataFrame:
        """Return the ``wells`` manifest rows for the latest pull with this label, across all committed portions."""
        if not (latest_commit := self.log.latest(label)):
            return empty_dataframe(self.spark, LANDED_SCHEMA)
        pull_no = latest_commit.facts["pull_no"]
        return self.wells.read(lambda _: F.col("batch") >= pull_no).filter(
            F.col("pull_no") == pull_no
        )

    def landed_wells(self, label: str) -> DataFrame:
        """Return the distinct ``uwi`` values in ``listed_as``."""
        return self.listed_as(label).select("uwi").distinct()

    def landed_as(
        self, label: str, columns: Sequence[str] = CYCLE_COLUMNS
    ) -> DataFrame:
        """Read the cycles of the wells in ``listed_as``, without listing the folders of other pulls."""
        portions = self.listed_as(label).select("portion").distinct().collect()
        return read_well_csv(
            self.spark,
            *(self._folder(portion) for (portion,) in portions),
            columns=columns,
        )

    def inventory(self) -> DataFrame:
        """Return the row count, file count, size and last modified time per pull and well. No CSV file is opened."""
        if self.log.latest():
            files_df = list_partition_files(
                self.spark, self._lines, FOLDER_PARTITION_SCHEMA
            )
        else:
            files_df = empty_dataframe(
                self.spark, f"{FILE_SCHEMA}, {FOLDER_PARTITION_SCHEMA}"
            )
        modified_at_expr = "convert_timezone('UTC', CAST(max(modificationTime) AS timestamp_ntz)) AS modified_at"
        agg_exprs = (
            "count(*) AS n_files",
            "sum(length) AS size_bytes",
            modified_at_expr,
        )
        folder_stats_df = files_df.groupBy("portion", "well").agg(
            *map(F.expr, agg_exprs)
        )
        wells_df = (
            self.wells.read()
            .selectExpr("*", FOLDER_NAME_EXPR)
            .join(folder_stats_df, ["portion", "well"])
        )
        totals = (
            F.sum(name).alias(name) for name in ("n_rows", "n_files", "size_bytes")
        )
        return wells_df.groupBy("pull", "pull_no", "uwi").agg(
            *totals, F.max("modified_at").alias("modified_at")
        )

    def read(self) -> DataFrame:
        """Read each well's cycles from its latest pull."""
        if not self.log.latest():
            return empty_dataframe(self.spark, CYCLE_SCHEMA)
        manifest_df = self.wells.read().withColumn(
            "newest", F.max("pull_no").over(Window.partitionBy("uwi"))
        )
        current_folders_df = materialize(
            manifest_df.filter("pull_no = newest").selectExpr(
                "portion", FOLDER_NAME_EXPR
            ),
            "current-folders",
        )
        lines_df = _reader(
            self.spark, f"{CSV_SCHEMA}, {FOLDER_PARTITION_SCHEMA}", recursive=False
        ).csv(self._lines)
        lines_df = lines_df.filter(
            F.array_contains(
                current_folders_df.agg(F.collect_set("portion")).scalar(),
                F.col("portion"),
            )
        )
        return _to_cycle_schema(
            lines_df.join(current_folders_df, ["portion", "well"], "left_semi")
        )

    def _folder(self, portion: str) -> str:
        return f"{self._lines}/portion={portion}"
