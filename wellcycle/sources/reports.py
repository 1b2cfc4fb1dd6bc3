"""Recommendation reports, stored by run date as CSV with headers."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wellcycle.operators.report import get_top_gain_wells
from wellcycle.schema import REPORT_SCHEMA
from wellcycle.session import run_concurrently
from wellcycle.sources.commits import CommitLog
from wellcycle.sources.well_csv import CSV_OPTIONS


class ReportStore:
    """Stores recommendations by run date. Republishing a date supersedes its previous output.

    Each run's folder contains ``settings`` (the 19 report columns) and any extra tables published with it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = CommitLog(spark, root)

    def publish(
        self,
        report_df: DataFrame,
        run_date: date,
        include_top_gains: bool = False,
        basis: str | None = None,
        **extra_tables: DataFrame,
    ) -> DataFrame:
        """Write the report, any ``extra_tables`` and optionally ``top_gains``. Return the report as written.

        ``basis`` identifies the report's inputs, so that a restarted job can tell its own output from another run's.
        """
        folder = self.log.draft(str(run_date))

        def write_csv(name: str, df: DataFrame) -> None:
            df.write.options(**CSV_OPTIONS).csv(f"{folder}/{name}")

        run_concurrently(
            self.spark,
            *(
                partial(write_csv, *entry)
                for entry in {"settings": report_df, **extra_tables}.items()
            ),
        )
        written_df = self._settings(folder)
        if include_top_gains:
            write_csv("top_gains", get_top_gain_wells(written_df))
        self.log.publish(str(run_date), folder, basis=basis)
        return written_df

    def on(self, run_date: date, basis: str | None = None) -> DataFrame | None:
        """Return the committed report for a date, or None if there is none or it doesn't match a given ``basis``."""
        commit = self.log.latest(str(run_date))
        return (
            self._settings(commit.folder)
            if commit and basis in (None, commit.facts.get("basis"))
            else None
        )

    def note(self, run_date: date, name: str) -> DataFrame:
        """Read an extra table published with a report, with all columns as strings."""
        folder = self.log.require(str(run_date)).folder
        return self.spark.read.options(**CSV_OPTIONS, multiLine=True).csv(
            f"{folder}/{name}"
        )

    def _settings(self, folder: str) -> DataFrame:
        reader = self.spark.read.schema(REPORT_SCHEMA).options(
            **CSV_OPTIONS, mode="FAILFAST", multiLine=True, lineSep="\n"
        )
        return reader.csv(f"{folder}/settings").fillna("", ["uwi"])
