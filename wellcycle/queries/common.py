"""Constants and helpers shared by the queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wellcycle.functions.numeric import array_of
from wellcycle.models.network import Network
from wellcycle.models.response import ResponseModel
from wellcycle.schema import FEATURES
from wellcycle.scratch import new_scratch_path
from wellcycle.sources.store import Store
from wellcycle.sources.tables import read_table

# Fixed as-of date and time for the queries. The jobs in ``wellcycle.plans`` take theirs as a parameter.
RUN_DATE = date(2024, 3, 1)
NOW = datetime(2024, 3, 1, 6)

FEATURE_LIST = f"{array_of(FEATURES)} AS features"


def history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the history of cycles loaded so far."""
    return read_table(spark, folder, "cycle_history")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived sequence records."""
    return read_table(spark, folder, "sequence_records")


def load_response_model(spark: SparkSession, folder: str) -> ResponseModel:
    """Load the stored quadratic response model."""
    return ResponseModel.from_table(read_table(spark, folder, "response_terms"))


def network(spark: SparkSession, folder: str) -> Network:
    """Load the network from its stored weights."""
    return Network.from_table(read_table(spark, folder, "network_weights"))


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in a new scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))


def create_store_with_history(spark: SparkSession, folder: str) -> Store:
    """Create a store populated with a copy of the cycle history."""
    store = create_empty_store(spark)
    store.history.load(history(spark, folder))
    return store
