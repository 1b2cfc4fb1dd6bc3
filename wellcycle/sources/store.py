"""Directory layout of the storage root shared by all jobs."""

from pyspark.sql import SparkSession

from wellcycle.sources.history import History
from wellcycle.sources.landed import REJECT_SCHEMA
from wellcycle.sources.model_store import ModelStore
from wellcycle.sources.parquet import AppendTable
from wellcycle.sources.reports import ReportStore
from wellcycle.sources.snapshots import SnapshotStore
from wellcycle.sources.well_csv import LandingZone

LOAD_SCHEMA = (
    "run_date date, uwi string, start_date date, skipped boolean, "
    "rows_pulled bigint, rows_added bigint, history_rows bigint, last_start timestamp_ntz"
)


class Store:
    """All datasets that the jobs write under ``root``. Each is created on its first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.landing = LandingZone(spark, f"{root}/landing")
        self.loads = AppendTable(spark, f"{root}/loads", LOAD_SCHEMA)
        self.rejects = AppendTable(spark, f"{root}/rejects", REJECT_SCHEMA)
        self.history = History(spark, f"{root}/history")
        self.snapshots = SnapshotStore(spark, f"{root}/snapshots")
        self.models = ModelStore(spark, f"{root}/models")
        self.recommendations = ReportStore(spark, f"{root}/recommendations")
