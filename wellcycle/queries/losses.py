"""Queries that monitor training using the loss history."""

from pyspark.sql import DataFrame, SparkSession

from wellcycle.operators import epochs
from wellcycle.queries.common import NOW
from wellcycle.sources.tables import read_table


def training_progress_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's last five epochs and the minutes since its loss history was updated."""
    return epochs.progress_report(read_table(spark, folder, "loss_history"), NOW)


def loss_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's training and validation curves in long format."""
    return epochs.loss_curves(read_table(spark, folder, "loss_history"))


def best_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the epochs that set a new best validation loss, and the checkpoint to keep."""
    return epochs.best_epochs(read_table(spark, folder, "loss_history"))
