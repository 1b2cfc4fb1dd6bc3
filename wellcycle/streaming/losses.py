"""Monitor training loss histories with a streaming query as epochs are appended."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wellcycle.operators.epochs import summarize_models, summarize_runs
from wellcycle.scratch import materialize, scratch_scope
from wellcycle.sources.parquet import UpsertTable
from wellcycle.sources.partitions import Partitioning
from wellcycle.streaming.cycles import start_stream

RUN_SCHEMA = (
    "model_name string, run_id bigint, n_epochs bigint, diverged boolean, last_val_loss double, "
    "last_logged_at timestamp_ntz, best struct<val_loss: double, run_id: bigint, epoch: int>"
)


class LossMonitor:
    """Track each model's training progress. Spark's state store holds the epochs seen and one aggregate per run."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        partitioning = Partitioning("model_name", time=None)
        self.runs = UpsertTable(
            spark, f"{root}/runs", RUN_SCHEMA, ["model_name", "run_id"], partitioning
        )

    def follow(
        self, epochs_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start upserting run summaries from a stream of epochs. Replays are idempotent: they write the same rows."""

        def process_batch(changed_runs_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.runs.spark):
                runs_df = materialize(changed_runs_df, "changed-runs")
                self.runs.upsert(runs_df, f"epochs-{batch_id}", keys=runs_df)

        return start_stream(
            summarize_runs(epochs_df),
            f"{self.root}/checkpoint",
            process_batch,
            interval,
            "update",
        )

    def read(self) -> DataFrame:
        """Return one row per model with its epoch and run counts, latest validation loss and best checkpoint."""
        return summarize_models(self.runs.read())
