"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wellcycle.files import HadoopFileSystem

# For rows of packed numeric data, which benefits from neither dictionary encoding nor compression.
NUMERIC_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 4 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}

_active_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "open_scopes", default=()
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a new temporary directory that is deleted when
    the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        folder = configured_dir or _get_process_temp_dir(sc.master)
        sc.setCheckpointDir(folder)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_process_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="wellcycle-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_scoped_path(
    spark: SparkSession, purpose: str, outlive_scope: bool = False
) -> str:
    """Return a new scratch path owned by the innermost ``scratch_scope``, or by its parent if ``outlive_scope``."""
    folder = new_scratch_path(spark, purpose)
    scopes = _active_scopes.get()[:-1] if outlive_scope else _active_scopes.get()
    if scopes:
        scopes[-1].append(folder)
    return folder


def materialize(
    rows: DataFrame,
    purpose: str,
    *partition_by: str,
    outlive_scope: bool = False,
    **options: object,
) -> DataFrame:
    """Write ``rows`` as Parquet to a path from ``new_scoped_path`` and read them back.

    Besides truncating lineage, this prepares a per-key table for a join with a skewed table. Spark then knows its
    actual size and broadcasts it only below the broadcast threshold. Above it, Spark plans a plain shuffle join whose
    skewed partitions adaptive execution can split, which is not possible while one side ends in an aggregation.
    """
    folder = new_scoped_path(rows.sparkSession, purpose, outlive_scope)
    rows.write.partitionBy(*partition_by).options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class StagingSlot:
    """Keeps only the latest of a series of staged tables, so that long loops do not accumulate scratch data."""

    def __init__(self, purpose: str, **options: object):
        self.purpose = purpose
        self.rows = None
        self._folder = None
        self._options = options

    def put(self, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` like ``materialize``. The previous table is deleted last, as ``rows`` may depend on it."""
        spark = rows.sparkSession
        folder = new_scoped_path(rows.sparkSession, self.purpose)
        rows.write.options(**self._options).parquet(folder)
        if self._folder:
            _delete_folder(spark, self._folder)
        self.rows, self._folder = spark.read.schema(rows.schema).parquet(folder), folder
        return self.rows


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch root. This outperforms Parquet for rows with long arrays."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scoped paths created in this block on exit. DataFrames backed by them must not be used afterwards."""
    scoped_paths: list[str] = []
    token = _active_scopes.set((*_active_scopes.get(), scoped_paths))
    try:
        yield
    finally:
        _active_scopes.reset(token)
        for folder in scoped_paths:
            _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs = HadoopFileSystem(spark, folder)
    fs.system.delete(fs.path(folder), True)
