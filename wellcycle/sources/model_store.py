"""Model storage: networks as tensor tables, response models as term tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcycle.models.network import NON_TRAINABLE_SUFFIXES, HeadConfig, Network
from wellcycle.models.response import ResponseModel
from wellcycle.schema import INPUT_COLUMNS, TABLE_SCHEMAS
from wellcycle.sources.commits import Commit, CommitLog

IS_TRAINABLE = " AND ".join(
    f"NOT endswith(tensor_name, '{suffix}')" for suffix in NON_TRAINABLE_SUFFIXES
)


def model_name(weights_df: DataFrame, run_date: date, description: str) -> str:
    """Build a network's published name from its run date, trainable parameter count and description."""
    (n_trainable,) = (
        weights_df.filter(IS_TRAINABLE).agg(F.sum(F.size("weights"))).first()
    )
    return f"{run_date}_{n_trainable or 0}-TrainableVars_{description}"


def describe_tensors(weights_df: DataFrame) -> DataFrame:
    """Return each tensor's shape, size, trainable flag and order-sensitive checksum."""
    return weights_df.selectExpr(
        "tensor_name",
        "array_join(dims, 'x') AS shape",
        "bigint(size(weights)) AS n_values",
        f"{IS_TRAINABLE} AS trainable",
        "aggregate(transform(weights, (w, i) -> (i + 1) * abs(double(w))), 0D, (sum, part) -> sum + part) AS checksum",
    )


class ModelStore:
    """Stores models by name. Reusing a name supersedes the previous model, and partial writes are never loaded."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self._errors = CommitLog(spark, f"{root}/errors")

    def save_table(
        self,
        model_df: DataFrame,
        name: str,
        inputs: Sequence[str] = INPUT_COLUMNS,
        **facts: object,
    ) -> Commit:
        """Save a model table along with its input names."""
        folder = self.log.draft(name)
        model_df.write.option("parquet.enable.dictionary", False).parquet(folder)
        return self.log.publish(name, folder, input_names=list(inputs), **facts)

    def load_weights(self, name: str | None = None) -> DataFrame:
        """Load a network's tensors (default: the last saved). Reading fails if a tensor's size doesn't match its dims."""
        commit = self.log.require(name)
        if tuple(commit.facts["input_names"]) != INPUT_COLUMNS:
            raise ValueError(f"model {commit.label} was built for other inputs")
        size_check = "size(weights) = aggregate(dims, 1L, (n, dim) -> n * dim)"
        weights_df = self.spark.read.schema(TABLE_SCHEMAS["network_weights"]).parquet(
            commit.folder
        )
        return weights_df.filter(
            f"assert_true({size_check}, concat('tensor ', tensor_name, ' has the wrong size')) IS NULL"
        )

    def save_network(self, network: Network, name: str, **facts: object) -> Commit:
        """Save a network and its head sizes. The weights are only a few megabytes, so they go into a single file."""
        heads = [vars(head) for head in network.heads]
        return self.save_table(
            network.to_table(self.spark).coalesce(1), name, heads=heads, **facts
        )

    def load_network(self, name: str | None = None) -> Network:
        """Load and validate a network."""
        heads = self.log.require(name).facts.get("heads")
        weights_df = self.load_weights(name)
        return (
            Network.from_table(weights_df, tuple(HeadConfig(**h) for h in heads))
            if heads
            else Network.from_table(weights_df)
        )

    def save_response(
        self,
        model: ResponseModel,
        name: str,
        inputs: Sequence[str] = INPUT_COLUMNS,
        **facts: object,
    ) -> Commit:
        """Save a response model's terms and input limits."""
        padded_factors = [(*term.factors, None, None) for term in model.terms]
        columns = {
            "term_id": pa.array(range(len(padded_factors)), pa.int64()),
            "outcome": pa.array([term.outcome for term in model.terms], pa.string()),
            "input_a": pa.array(
                [factors[0] for factors in padded_factors], pa.string()
            ),
            "input_b": pa.array(
                [factors[1] for factors in padded_factors], pa.string()
            ),
            "coefficient": pa.array(
                [term.coefficient for term in model.terms], pa.float64()
            ),
        }
        terms_df = self.spark.createDataFrame(
            pa.table(columns), TABLE_SCHEMAS["response_terms"]
        )
        return self.save_table(
            terms_df.coalesce(1), name, inputs, limits=dict(model.limits), **facts
        )

    def load_response(self, name: str | None = None) -> ResponseModel:
        """Load a response model."""
        commit = self.log.require(name)
        terms_df = self.spark.read.schema(TABLE_SCHEMAS["response_terms"]).parquet(
            commit.folder
        )
        limits = {
            input_name: tuple(bounds)
            for input_name, bounds in commit.facts.get("limits", {}).items()
        }
        return replace(
            ResponseModel.from_table(terms_df, commit.facts["input_names"]),
            limits=limits,
        )

    def save_errors(self, errors_df: DataFrame, name: str) -> None:
        """Save a model's error table alongside the model."""
        folder = self._errors.draft(name)
        errors_df.write.parquet(folder)
        self._errors.publish(name, folder)

    def load_errors(self, name: str | None = None) -> DataFrame:
        """Load the table written by ``save_errors``."""
        return self.spark.read.parquet(self._errors.require(name).folder)
