"""Queries that read landed files and incremental extracts and merge them into the cycle history."""

from pyspark.sql import DataFrame, SparkSession

from wellcycle.operators import merge
from wellcycle.plans import ingest
from wellcycle.plans.extract import export_history
from wellcycle.queries.common import FEATURE_LIST, history, create_store_with_history
from wellcycle.schema import ID_COLUMNS, LABEL_COLUMNS, CONTROL_COLUMNS
from wellcycle.scratch import new_scratch_path
from wellcycle.session import run_concurrently
from wellcycle.sources import landed
from wellcycle.sources.history import History
from wellcycle.sources.tables import read_table


def cycle_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid lines of the landed files into typed cycles, and quarantine the rest with a rejection reason."""
    files_df = read_table(spark, folder, "landed_files")
    landed.rejects(files_df).write.parquet(new_scratch_path(spark, "rejects"))
    return landed.parse_valid_lines(files_df).selectExpr(
        "file_id", "line_no", *ID_COLUMNS, FEATURE_LIST
    )


def landed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed file's validation status and its valid and invalid line counts."""
    return landed.audit_files(read_table(spark, folder, "landed_files"))


def feature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the features in the landed file headers by position, and flag whether each matches the expected schema."""
    return landed.summarize_header_layouts(read_table(spark, folder, "landed_files"))


def ingest_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed files into a copy of the history, and summarize the rows added per well."""
    return ingest.ingest_files(
        read_table(spark, folder, "landed_files"),
        create_store_with_history(spark, folder),
    )


def merge_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delta rows into a copy of the history, and read back the merged table."""
    history_table = create_store_with_history(spark, folder).history
    history_table.merge(read_table(spark, folder, "cycle_deltas"), "deltas")
    return history_table.read().selectExpr(
        "origin", "row_id", *ID_COLUMNS, FEATURE_LIST
    )


def overlap_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return recalculated values in the delta rows, which a merge ignores because existing rows take precedence."""
    return merge.find_overlap_conflicts(
        read_table(spark, folder, "cycle_deltas"), history(spark, folder)
    )


def upsert_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Store the history's examples, merge the delta rows, and return the inserted and updated examples."""
    cycles_df = history(spark, folder)
    example_table = ingest.ExampleTable(spark, new_scratch_path(spark, "examples"))
    history_table = History(spark, new_scratch_path(spark, "history"), base=cycles_df)
    added, _ = run_concurrently(
        spark,
        lambda: history_table.merge(
            read_table(spark, folder, "cycle_deltas"), "deltas"
        ),
        lambda: ingest.store_examples(example_table, cycles_df),
    )
    changes_df = ingest.upsert_examples(example_table, history_table, added, "deltas")
    return changes_df.select(
        "uwi",
        "step",
        "action",
        "cycle_index",
        "start_time",
        *CONTROL_COLUMNS,
        *LABEL_COLUMNS
    )


def per_well_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the history as time-ordered CSV per well, and read it back."""
    exported_df = export_history(
        history(spark, folder), new_scratch_path(spark, "export")
    )
    return exported_df.selectExpr("position", *ID_COLUMNS, FEATURE_LIST)
