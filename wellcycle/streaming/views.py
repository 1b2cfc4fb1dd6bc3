"""Incremental materialized views over the history. Each recomputes only the rows that changed cycles may affect."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcycle.functions.policy import GradientDescentConfig
from wellcycle.models.network import Network
from wellcycle.models.response import ResponseModel
from wellcycle.operators.examples import build_examples, rebuild_examples
from wellcycle.operators.metrics import masked_errors
from wellcycle.operators.profiling import CYCLE_DAY, aggregate_daily_production
from wellcycle.operators.recurrent import resume_points, score_onwards
from wellcycle.operators.search import recommend
from wellcycle.plans.ingest import ExampleTable, changed_from, since_points
from wellcycle.schema import (
    EXAMPLE_SCHEMA,
    LABEL_COLUMNS,
    REPORT_VALUE_COLUMNS,
    double_fields_ddl,
)
from wellcycle.scratch import materialize, scratch_scope
from wellcycle.sources.commits import CommitLog
from wellcycle.sources.history import History, HistoryOffset
from wellcycle.sources.parquet import UpsertTable
from wellcycle.sources.partitions import (
    PartitionFilter,
    Partitioning,
    partitions_containing,
    partitions_for_wells,
)

COUNT_COLUMNS = ["n_streamed"]
SCORE_FIELDS_DDL = double_fields_ddl((*LABEL_COLUMNS, "pred_rate", "pred_speed"))


class MaterializedView(ABC):
    """A keyed table that is derived from the history."""

    table: UpsertTable

    @abstractmethod
    def update(self, history: History, changes_df: DataFrame, label: str) -> None:
        """Apply the changed history rows in ``changes_df`` to the view as a single commit named ``label``."""

    def refresh(self, history: History, label: str = "refresh") -> None:
        """Apply all history changes since the last refresh, regardless of which job wrote them.

        This includes merges and backfills between stream runs, and streams that ran without this view. The first
        refresh treats all streamed cycles as new. An interrupted refresh is safe to retry, and refreshing an up-to-date
        view is a no-op.
        """
        progress_log = CommitLog(history.spark, f"{self.table.log.root}/_progress")
        current_offset = history.position()
        last_commit = progress_log.latest() or progress_log.publish(
            "start", history.root, position=current_offset._replace(batches=0)
        )
        if (
            last_offset := HistoryOffset(*last_commit.facts["position"])
        ) != current_offset or not self.table.log.latest():
            with scratch_scope(history.spark):
                self.update(history, history.changed_since(last_offset), label)
            progress_log.publish(label, history.root, position=current_offset)

    def read(self) -> DataFrame:
        """Return the view's current rows."""
        return self.table.read()


def _read_cycles(
    history: History, partition_filter: PartitionFilter | None = None
) -> DataFrame:
    return history.read(partition_filter).selectExpr(
        "*", "int(origin = 'stream') AS n_streamed"
    )


class ExamplesView(MaterializedView):
    """All training examples, each with ``n_streamed``: how many of its three cycles came from a stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = ExampleTable(spark, root, f"{EXAMPLE_SCHEMA}, n_streamed int")

    def update(self, history: History, changes_df: DataFrame, label: str) -> None:
        if not self.table.log.latest():
            self.table.add_built(
                partial(build_examples, tally=COUNT_COLUMNS),
                _read_cycles(history),
                label,
            )
            return
        change_points_df = changed_from(history, changes_df)
        examples_df = rebuild_examples(
            _read_cycles(history, since_points(change_points_df)),
            change_points_df,
            tally=COUNT_COLUMNS,
        )
        self.table.replace_from(change_points_df, examples_df, label)


class PredictionsView(MaterializedView):
    """A response model's predictions for the examples that contain a streamed cycle."""

    def __init__(self, spark: SparkSession, root: str, model: ResponseModel):
        self.model = model
        self.table = ExampleTable(
            spark,
            root,
            f"uwi string, step bigint, start_time timestamp_ntz, {SCORE_FIELDS_DDL}",
        )

    def update(self, history: History, changes_df: DataFrame, label: str) -> None:
        change_points_df = changed_from(history, changes_df)
        cycles_df = _read_cycles(history, since_points(change_points_df))
        examples_df = rebuild_examples(
            cycles_df, change_points_df, self.model.inputs, tally=COUNT_COLUMNS
        )
        scored_df = self.model.score(examples_df.filter("n_streamed > 0"))
        if self.table.log.latest():
            self.table.replace_from(change_points_df, scored_df, label)
        else:
            self.table.add(scored_df, label, sized_by=cycles_df)

    def daily_errors(self) -> DataFrame:
        """Return masked errors across all wells, grouped by the examples' start date."""
        return masked_errors(self.read().selectExpr("*", CYCLE_DAY), "cycle_day")


class NetworkScoresView(MaterializedView):
    """Network predictions for all examples, with ``n_streamed``. Recurrent state spans each well's full history.

    The state is checkpointed in each well's last row and in one row of every earlier segment. Appended cycles are
    scored from the last checkpoint. A late-arriving cycle triggers rescoring from the nearest checkpoint before it.
    """

    def __init__(self, spark: SparkSession, root: str, network: Network):
        index_fields_ddl = "uwi string, step bigint, start_time timestamp_ntz, cycle_index bigint, row_id bigint"
        # Recurrent states are only valid for the weights that produced them, so each network gets its own table.
        self.network = network
        table_path = f"{root}/{network.digest()[:16]}"
        self.table = ExampleTable(
            spark,
            table_path,
            f"{index_fields_ddl}, n_streamed int, {SCORE_FIELDS_DDL}, state array<double>",
        )

    def update(self, history: History, changes_df: DataFrame, label: str) -> None:
        if not self.table.log.latest():
            cycles_df = _read_cycles(history)
            self.table.add(
                score_onwards(cycles_df, self.network, tally=COUNT_COLUMNS),
                label,
                sized_by=cycles_df,
            )
            return
        resume_points_df = resume_points(
            self.table.read(partitions_for_wells(changes_df)),
            changed_from(history, changes_df),
        )
        scored_df = score_onwards(
            _read_cycles(history, since_points(resume_points_df)),
            self.network,
            resume_points_df,
            COUNT_COLUMNS,
        )
        self.table.replace_from(resume_points_df, scored_df, label)

    def since_streamed(self) -> DataFrame:
        """Return all rows added or changed by streams: per well, from the first row with a streamed cycle onward."""
        first_steps_df = (
            self.read()
            .filter("n_streamed > 0")
            .groupBy("uwi")
            .agg(F.min("step").alias("first_step"))
        )
        return (
            self.read()
            .join(materialize(first_steps_df, "first-streamed"), "uwi")
            .filter("step >= first_step")
        )


class RecommendationsView(MaterializedView):
    """The recommended settings for each well with streamed cycles, and the count of those cycles as ``rows_added``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: ResponseModel,
        config: GradientDescentConfig = GradientDescentConfig(),
    ):
        self.model = model
        self.rule = config
        schema = (
            f"uwi string, rows_added bigint, {double_fields_ddl(REPORT_VALUE_COLUMNS)}"
        )
        self.table = UpsertTable(spark, root, schema, ["uwi"], Partitioning(time=None))

    def update(self, history: History, changes_df: DataFrame, label: str) -> None:
        cycles_df = history.read(partitions_for_wells(changes_df))
        streamed_counts_df = (
            cycles_df.filter("origin = 'stream'")
            .groupBy("uwi")
            .agg(F.count("*").alias("rows_added"))
        )
        affected_wells_df = materialize(
            streamed_counts_df.join(
                changes_df.select("uwi").distinct(), "uwi", "left_semi"
            ),
            "touched-wells",
        )
        report_df = recommend(
            cycles_df.join(affected_wells_df, "uwi", "left_semi"), self.model, self.rule
        )
        self.table.upsert(
            report_df.join(affected_wells_df, "uwi"), label, keys=affected_wells_df
        )


class DailyProductionView(MaterializedView):
    """Daily cycle, gas and plunger arrival totals per well, for days with streamed or newly merged cycles."""

    def __init__(self, spark: SparkSession, root: str):
        schema = "uwi string, cycle_day date, n_cycles bigint, gas_total double, n_arrivals bigint, avg_speed double"
        self.table = UpsertTable(
            spark, root, schema, ["uwi", "cycle_day"], Partitioning(time="cycle_day")
        )

    def update(self, history: History, changes_df: DataFrame, label: str) -> None:
        cycles_df = history.read(partitions_containing(changes_df))
        changed_days_df = changes_df.selectExpr("uwi", CYCLE_DAY).distinct()
        affected_cycles_df = (
            cycles_df.selectExpr("*", CYCLE_DAY)
            .join(changed_days_df, self.table.key, "left_semi")
            .drop("cycle_day")
        )
        self.table.upsert(
            aggregate_daily_production(affected_cycles_df), label, keys=changed_days_df
        )
