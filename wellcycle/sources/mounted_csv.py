"""Read and write per-well CSV directly from tasks, in a folder that is mounted on every executor.

A fleet has very many wells, each with a small file. On a mounted folder, Spark's built-in writer spawns two processes
per file to set permissions and then moves the files sequentially, and its reader lists them all on the driver, with one
task per folder. Here Spark still sorts and distributes the work, but the tasks do the file I/O themselves.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellcycle.schema import CSV_HEADER, CYCLE_COLUMNS, CYCLE_SCHEMA, FEATURES
from wellcycle.tasks import rows_of

HEADER_LINE = f"{','.join(CSV_HEADER)}\n".encode()
BYTES_PER_TASK = 64 * 1024 * 1024
BYTES_PER_PARSE = 4 * 1024 * 1024
# Spark formats a number without an exponent if its magnitude is in this range.
PLAIN_NOTATION_RANGE = (1e-3, 1e7)


def write_lines(lines_df: DataFrame, folder: str, lines_per_file: int) -> None:
    """Write each row's ``identity`` (preformatted CSV) and features as one line in the folder for its ``well``.

    Every partition of ``lines_df`` must be sorted by ``well``.

    Files are written atomically and their names depend only on the partition, so task retries are safe.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        temp_name = f".{uuid.uuid4().hex}.pending"
        for well, rows in groupby(rows_of(map(_to_csv_lines, batches)), itemgetter(0)):
            well_folder = Path(folder, f"well={well}")
            lines = map(itemgetter(1), rows)
            well_folder.mkdir(exist_ok=True)
            for file_index, first_line in enumerate(lines):
                with open(well_folder / temp_name, "wb") as file:
                    file.writelines(
                        chain(
                            [HEADER_LINE, first_line], islice(lines, lines_per_file - 1)
                        )
                    )
                (well_folder / temp_name).replace(
                    well_folder / f"part-{partition_id:05d}-c{file_index:03d}.csv"
                )
        return iter(())

    Path(folder).mkdir(parents=True)
    write_df = lines_df.select("well", "identity", *FEATURES).mapInArrow(
        write_partition, "well string"
    )
    write_df.write.format("noop").mode("append").save()


def list_files(spark: SparkSession, folders: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the ``path`` of every file in ``folders`` and their subfolders, and the number of read tasks to use."""
    n_cores = spark.sparkContext.defaultParallelism
    paths_rdd = (
        spark.sparkContext.parallelize(folders, len(folders))
        .flatMap(_list_visible_entries)
        .repartition(n_cores)
        .flatMap(_list_visible_entries)
    )
    n_bytes = paths_rdd.map(lambda path: Path(path).stat().st_size).sum()
    # Use an RDD, which has no size estimate. Otherwise Spark would assume the lines are as small as the table of paths.
    return spark.createDataFrame(
        paths_rdd.map(lambda path: (path,)), "path string"
    ), max(n_cores, n_bytes // BYTES_PER_TASK)


def read_files(
    files_df: DataFrame, columns: Sequence[str] = CYCLE_COLUMNS
) -> DataFrame:
    """Read the given cycle ``columns`` from the file at each ``path``. Small files are parsed in batches."""
    spark_schema = StructType.fromDDL(CYCLE_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bodies in _batch_files(rows_of(batches)):
            yield from _parse_csv(b"".join(bodies), arrow_schema, columns).to_batches()

    return files_df.select("path").mapInArrow(
        read_partition, StructType([spark_schema[name] for name in columns])
    )


def read_files_with_position(files_df: DataFrame) -> DataFrame:
    """Like ``read_files``, but add each line's ``position``, offset by its file's ``lines_before``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(CYCLE_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_batch, bodies in _batch_files(rows_of(batches)):
            positions = [
                offset + np.arange(_count_records(body, arrow_schema))
                for (_, offset), body in zip(file_batch, bodies)
            ]
            yield from _parse_csv(b"".join(bodies), arrow_schema).append_column(
                "position", [np.concatenate(positions)]
            ).to_batches()

    return files_df.select("path", "lines_before").mapInArrow(
        read_partition, f"{CYCLE_SCHEMA}, position bigint"
    )


def count_lines(files_df: DataFrame) -> DataFrame:
    """Return the ``count`` of cycles in the file at each ``path``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(CYCLE_SCHEMA))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                _count_records(_read_body(path), arrow_schema)
                for path in batch["path"].to_pylist()
            ]
            yield batch.append_column("count", pa.array(counts, pa.int64()))

    return files_df.select("path").mapInArrow(
        count_partition, "path string, count bigint"
    )


def _to_csv_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    formatted_features = (
        _format_numbers(batch[name].to_numpy(zero_copy_only=False)) for name in FEATURES
    )
    records = pc.binary_join_element_wise(
        batch["identity"].cast(pa.string()),
        *formatted_features,
        ",",
        null_handling="replace",
    )
    lines = pc.binary_join_element_wise(records, "\n", "").cast(pa.binary())
    return pa.record_batch({"well": batch["well"], "line": lines})


def _format_numbers(values: np.ndarray) -> pa.Array:
    """Format numbers as Spark does, converting each distinct value once. NaN becomes null and infinity ``inf``."""
    encoded = pa.array(values.view(np.int64)).dictionary_encode()
    values = encoded.dictionary.to_numpy().view(np.float64)
    magnitude = np.abs(values)
    text = pa.array(values, mask=np.isnan(values)).cast(pa.string())
    is_plain = (magnitude == 0) | (
        (magnitude >= PLAIN_NOTATION_RANGE[0]) & (magnitude < PLAIN_NOTATION_RANGE[1])
    )
    if (is_integer := is_plain & (values == np.floor(values))).any():
        text = pc.binary_join_element_wise(text, pc.if_else(is_integer, ".0", ""), "")
    if (is_scientific := np.isfinite(values) & ~is_plain).any():
        formatted = (
            np.format_float_scientific(value, min_digits=1, exp_digits=1)
            for value in values[is_scientific]
        )
        text = pc.replace_with_mask(
            text,
            is_scientific,
            pa.array([number.upper().replace("+", "") for number in formatted]),
        )
    return text.take(encoded.indices)


def _list_visible_entries(path: str) -> Iterable[str]:
    """List the non-hidden entries of a folder, or the path itself if it is a file."""
    if Path(path).is_file():
        return [path]
    return (
        str(entry)
        for entry in Path(path).iterdir()
        if not entry.name.startswith((".", "_"))
    )


def _read_body(path: str) -> bytes:
    """Read a file's contents, skipping the header line."""
    body = Path(path).read_bytes().partition(b"\n")[2]
    return body if body.endswith(b"\n") else body + b"\n"


def _batch_files(
    file_rows: Iterable[tuple],
) -> Iterator[tuple[list[tuple], list[bytes]]]:
    """Yield rows and their file bodies in batches of about ``BYTES_PER_PARSE``. Each row's first field is the path."""
    file_batch, bodies, n_bytes = [], [], 0
    for row in file_rows:
        file_batch.append(row)
        bodies.append(_read_body(row[0]))
        if (n_bytes := n_bytes + len(bodies[-1])) >= BYTES_PER_PARSE:
            yield file_batch, bodies
            file_batch, bodies, n_bytes = [], [], 0
    if file_batch:
        yield file_batch, bodies


def _count_records(body: bytes, schema: pa.Schema) -> int:
    """Count the CSV records. Quoted fields may contain newlines and need parsing; otherwise count non-empty lines."""
    return (
        len(_parse_csv(body, schema, ["uwi"]))
        if b'"' in body
        else sum(map(bool, body.splitlines()))
    )


def _parse_csv(body: bytes, schema: pa.Schema, columns: Sequence[str] = ()) -> pa.Table:
    return csv.read_csv(
        pa.BufferReader(HEADER_LINE + body),
        csv.ReadOptions(
            use_threads=False,
            block_size=BYTES_PER_PARSE,
            skip_rows=1,
            column_names=schema.names,
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            column_types=schema,
            null_values=[""],
            strings_can_be_null=True,
            include_columns=columns,
        ),
    )
