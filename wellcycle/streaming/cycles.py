"""Stream cycles into the history and refresh the materialized views derived from it.

State is kept in tables rather than in a state store, because the state is the history itself. Every write is committed
under its batch ID, so replaying a batch after a failure is idempotent: only the missing writes are applied.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wellcycle.sources.history import ARRIVAL_ORDER, History
from wellcycle.sources.landed import parse_valid_lines, rejects
from wellcycle.sources.store import Store
from wellcycle.streaming.views import MaterializedView


def start_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on all available input or, given a trigger ``interval`` like '5 minutes', indefinitely."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def merge_batch(
    cycles_df: DataFrame,
    history: History,
    views: Sequence[MaterializedView],
    label: str,
    dedup_order: Sequence[str] = ARRIVAL_ORDER,
    staged: bool = False,
) -> None:
    """Merge one batch into the history and refresh the ``views``, including any earlier changes they have missed."""
    history.absorb(cycles_df, label, dedup_order, staged)
    for view in views:
        view.refresh(history, label)


def start_cycle_stream(
    cycles_df: DataFrame,
    history: History,
    views: Sequence[MaterializedView] = (),
    name: str = "cycles",
    interval: str | None = None,
) -> StreamingQuery:
    """Merge a stream of extracted cycles into the history and refresh ``views``. ``name`` identifies the checkpoint."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(batch_df, history, views, f"{name}-{batch_id}")

    return start_stream(
        cycles_df, f"{history.root}/checkpoints/{name}", process_batch, interval
    )


def start_file_stream(
    files_df: DataFrame,
    store: Store,
    views: Sequence[MaterializedView] = (),
    name: str = "files",
    interval: str | None = None,
) -> StreamingQuery:
    """Like ``start_cycle_stream``, for landed files. Rejected files and invalid lines are quarantined in the store."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{name}-{batch_id}"
        if not store.rejects.log.latest(label):
            store.rejects.append(rejects(batch_df), label)
        merge_batch(parse_valid_lines(batch_df), store.history, views, label)

    return start_stream(
        files_df, f"{store.history.root}/checkpoints/{name}", process_batch, interval
    )
