"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcycle.scratch import materialize

MAX_BITMAP_WORDS = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def select_document_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_cols`` from rows with a non-null ID."""
    return documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), sanitized_text(), *extra_cols
    )


def stage(df: DataFrame, label: str, outlive_scope: bool = False) -> DataFrame:
    """Write ``df`` to the shared scratch directory with ``materialize`` and clean up its upstream shuffle files.

    Spark would otherwise keep those files until garbage collection, letting a job's shuffle data accumulate on disk.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label, outlive_scope=outlive_scope, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def bitmap_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df`` without shuffling ``df``. There are no false negatives.

    Keys are hashed into a bitmap of at most ``MAX_BITMAP_WORDS`` words, which bounds the broadcast size. The false
    positive rate grows with the number of keys, so this must be followed by an exact join.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(MAX_BITMAP_WORDS))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col("sieve_word"))
    return joined.where(F.bit_get("sieve_bits", bit_index) == 1).drop(
        "sieve_word", "sieve_bits"
    )


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, filtering out most other rows before the shuffle."""
    # Use an inner join: the optimiser would push a left semi join below the prefilter and shuffle every row.
    return bitmap_prefilter(df, keys_df, key).join(keys_df.select(key).distinct(), key)


def with_prefix_sums(
    df: DataFrame,
    value_cols: dict[str, Column],
    bucket: Column,
    order: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum within each group for each entry in ``value_cols``.

    ``bucket`` must be non-decreasing in ``order``. Each window partition holds either one bucket of a group or one row
    per bucket, so no task has to hold an entire group. ``df`` is scanned twice.
    """
    df = df.withColumn("bucket", bucket)
    bucket_keys = [*group_cols, "bucket"]
    preceding_buckets = (
        Window.partitionBy(*group_cols)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals = df.groupBy(*bucket_keys).agg(
        *(F.sum(value).alias(name) for name, value in value_cols.items())
    )
    bucket_offsets = bucket_totals.withColumns(
        {name: F.zeroifnull(F.sum(name).over(preceding_buckets)) for name in value_cols}
    )
    return (
        df.join(bucket_offsets, bucket_keys)
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(F.sum(value).over(preceding_rows))
                for name, value in value_cols.items()
            }
        )
        .drop("bucket")
    )
