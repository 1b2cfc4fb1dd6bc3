"""Saving, scoring, training and searching with the recurrent network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcycle.models.replicas import Replicas
from wellcycle.models.training import Schedule
from wellcycle.operators import drift, recurrent, reliance
from wellcycle.operators.search import summarize_fleet_iterations
from wellcycle.operators.sequences import RECORD_KEY, get_current_sequences
from wellcycle.operators.splits import TRAIN, VALIDATION
from wellcycle.plans import recommend, train
from wellcycle.plans.train import Training
from wellcycle.queries.common import (
    RUN_DATE,
    history,
    network,
    create_empty_store,
    read_records,
    create_store_with_history,
)
from wellcycle.schema import REPORT_VALUE_COLUMNS
from wellcycle.scratch import new_scratch_path
from wellcycle.sources.database import SourceTables
from wellcycle.sources.listing import get_last_load_times
from wellcycle.sources.model_store import describe_tensors, model_name
from wellcycle.sources.tables import read_table

SHORT_SCHEDULE = Schedule(epochs=3)
# Random weights need many updates and larger steps than trained ones.
FROM_SCRATCH_SCHEDULE = Schedule(
    epochs=8, learning_rate=0.003, batch_wells=4, replicas=Replicas(averagings=4)
)


def model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored network under its dated name, load it back, and summarise its tensors."""
    weights = read_table(spark, folder, "network_weights")
    models = create_empty_store(spark).models
    name = model_name(weights, RUN_DATE, "value_network")
    models.save_table(weights, name)
    return describe_tensors(models.load_weights(name)).select(
        F.lit(name).alias("model_name"), "*"
    )


def score_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The network's rate and speed at every step of the newest snapshot."""
    scored = recurrent.score_sequences(
        get_current_sequences(read_records(spark, folder)),
        network(spark, folder),
        RECORD_KEY,
    )
    return scored.select(*RECORD_KEY, "step", "pred_rate", "pred_speed")


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    """The network's rate and speed along every well's whole history, beside the true outcomes."""
    return recurrent.score_history(history(spark, folder), network(spark, folder))


def masked_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The network's errors on the training and validation wells of the newest snapshot."""
    return recurrent.evaluate(
        get_current_sequences(read_records(spark, folder)), network(spark, folder)
    )


def input_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """How each well's predicted rate, speed and policy loss respond to each input of its latest step."""
    return recurrent.input_sensitivity(
        get_current_sequences(read_records(spark, folder)), network(spark, folder)
    )


def input_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much the network's error on the validation wells grows when each input is withheld."""
    held_out = get_current_sequences(read_records(spark, folder)).in_split(VALIDATION)
    return reliance.compute_input_importance(held_out, network(spark, folder))


def input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each input of the history's examples has moved, month by month, from the snapshot's training wells."""
    return drift.compute_input_drift(
        history(spark, folder),
        get_current_sequences(read_records(spark, folder)).in_split(TRAIN),
    )


def recommend_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Search the wells of the newest snapshot with the network, and publish the day's report."""
    reports = create_empty_store(spark).recommendations
    return recommend.recommend_from_archive(
        read_records(spark, folder), network(spark, folder), RUN_DATE, reports
    )


def network_search_trace(spark: SparkSession, folder: str) -> DataFrame:
    """The fleet's loss and gain over the iterations of the search with the network."""
    return summarize_fleet_iterations(
        recurrent.iterations(
            get_current_sequences(read_records(spark, folder)), network(spark, folder)
        )
    )


def prepare_and_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a snapshot of the history, then recommend settings from it."""
    return recommend.prepare_and_recommend(
        history(spark, folder),
        network(spark, folder),
        RUN_DATE,
        create_empty_store(spark),
    )


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole day on a copy of the history: extract, merge, prepare and search."""
    source = SourceTables.from_parquet(spark, folder)
    stored = read_table(spark, folder, "stored_objects")
    store = create_store_with_history(spark, folder)
    return recommend.daily_refresh(
        source, get_last_load_times(stored), network(spark, folder), RUN_DATE, store
    )


def _retrain_network(spark: SparkSession, folder: str) -> Training:
    training = Training(spark, new_scratch_path(spark, "training"))
    training.run(
        get_current_sequences(read_records(spark, folder)),
        network(spark, folder),
        SHORT_SCHEDULE,
        log_start=True,
    )
    return training


def _get_epoch_errors(training: Training) -> DataFrame:
    return training.history().selectExpr(
        "epoch",
        "train_wells",
        "val_wells",
        "loss AS train_mse",
        "val_loss AS val_mse",
        "val_mcf_metric AS val_rate_mse",
        "val_plunger_speed_metric AS val_speed_mse",
        "penalty",
        "is_best",
    )


def train_value_network(spark: SparkSession, folder: str) -> DataFrame:
    """Train the stored network for three epochs on the newest snapshot. Epoch 0 is the weights it starts from."""
    return _get_epoch_errors(_retrain_network(spark, folder))


def train_fresh_network(
    spark: SparkSession, folder: str, schedule: Schedule = FROM_SCRATCH_SCHEDULE
) -> DataFrame:
    """Train random weights on the newest snapshot, by default for eight epochs in batches of four wells.

    Replicas share the batches, so that an epoch is at most four Spark jobs however large the fleet.
    """
    training = Training(spark, new_scratch_path(spark, "training"))
    training.run(
        get_current_sequences(read_records(spark, folder)),
        schedule=schedule,
        log_start=True,
    )
    return _get_epoch_errors(training)


def resume_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train for two epochs and stop; then train one more from what was saved, and return the joint loss history."""
    sequences = get_current_sequences(read_records(spark, folder))
    saved = new_scratch_path(spark, "training")
    Training(spark, saved).run(sequences, network(spark, folder), Schedule(epochs=2))
    restarted = Training(spark, saved)
    restarted.run(sequences, schedule=Schedule(epochs=1))
    return restarted.history().selectExpr(
        "int(epoch_no) AS epoch_no",
        "int(run_id) AS run_no",
        "epoch AS run_epoch",
        "train_wells",
        "start_val_loss AS start_val_mse",
        "val_loss AS val_mse",
        "is_best",
    )


def retrain_and_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Train for three epochs, and publish the day's report with the weights that validated best."""
    training = _retrain_network(spark, folder)
    reports = create_empty_store(spark).recommendations
    best = training.best_epoch()
    report = recommend.recommend_from_archive(
        read_records(spark, folder), training.best.load_network(), RUN_DATE, reports
    )
    chosen = (
        F.lit(best["epoch"]).alias("chosen_epoch"),
        F.lit(best["val_loss"]).alias("val_mse"),
    )
    return report.select("uwi", *chosen, *REPORT_VALUE_COLUMNS)


def prepare_and_train(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a snapshot of the history, hold out a fifth of its wells, and train the stored network three epochs."""
    schedule = Schedule(epochs=3, validation_share=0.2)
    return train.prepare_and_train(
        history(spark, folder),
        network(spark, folder),
        RUN_DATE,
        create_empty_store(spark),
        schedule,
    )


def fit_network_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The means and variances that the training wells' histories give each normalisation, saved as a new model."""
    name = model_name(
        read_table(spark, folder, "network_weights"), RUN_DATE, "refitted_statistics"
    )
    return train.refit_statistics(
        history(spark, folder),
        network(spark, folder),
        create_empty_store(spark).models,
        name,
    )
