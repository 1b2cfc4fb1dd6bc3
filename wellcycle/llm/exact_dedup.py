"""Exact deduplication that avoids data skew when a single text makes up much of the corpus.

Duplicates are aggregated in three stages: within each batch of a task, within each (digest, salt) group, and across
salts. Digests are only used to co-locate texts; every stage compares full content, so hash collisions are harmless.
"""

import hashlib
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcycle.llm.batches import iter_chunks
from wellcycle.llm.frames import bitmap_prefilter, stage
from wellcycle.scratch import scratch_scope

NUM_SALTS = 256
LOCAL_CHUNK_BYTES = 1 << 24


def sha256(content: bytes) -> str:
    """Return the SHA-256 digest as a lowercase hex string."""
    return hashlib.sha256(content).hexdigest()


def group_exact_duplicates(
    documents: DataFrame,
    num_salts: int = NUM_SALTS,
    digest_fn: Callable[[bytes], str] = sha256,
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, marking the row with the largest ID in each as kept.

    Returns one row per input row with a non-null ID: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    ``digest`` of the lowercased UTF-8 text. Null text is treated as empty, and texts are compared in full regardless of
    length. Repeated rows are treated like any other duplicate: each counts towards ``group_size``, and only one is
    ``kept``. Extra columns are ignored, and empty input returns no rows.
    """
    texts = documents.where(F.col("doc_id").isNotNull())
    texts = texts.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )

    def compute_digests(contents: pa.Array) -> pa.Array:
        return pa.array(
            map(digest_fn, contents.to_numpy(zero_copy_only=False)), pa.string()
        )

    def hash_documents(batches):
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": compute_digests(_normalize_content(chunk)),
                }
            )

    def pre_aggregate(batches):
        for chunk in iter_chunks(batches, LOCAL_CHUNK_BYTES):
            table = pa.table(
                {"content": _normalize_content(chunk), "doc_id": chunk["doc_id"]}
            )
            groups = table.group_by("content", use_threads=False).aggregate(
                [("doc_id", "list")]
            )
            for batch in groups.rename_columns(["content", "members"]).to_batches():
                yield batch.append_column("digest", compute_digests(batch["content"]))

    with scratch_scope(documents.sparkSession):
        doc_digests = stage(
            texts.mapInArrow(hash_documents, "doc_id long, digest string"),
            "digests",
            outlive_scope=True,
        )
        # A text with a unique digest has no duplicates, so its content does not need to be shuffled.
        digest_counts = doc_digests.groupBy(
            "digest", _salt(F.col("doc_id"), num_salts)
        ).count()
        digest_counts = digest_counts.withColumn(
            "count", F.sum("count").over(Window.partitionBy("digest"))
        )
        duplicate_digests = stage(
            digest_counts.where("count > 1").drop("count"), "contested-digests"
        )
        local_groups = texts.mapInArrow(
            pre_aggregate, "content binary, members array<long>, digest string"
        )
        salted_groups = stage(
            _merge_within_salts(
                bitmap_prefilter(local_groups, duplicate_digests, "digest"),
                duplicate_digests,
                num_salts,
            ),
            "salted-groups",
        )
        duplicates = stage(
            _merge_across_salts(salted_groups), "copies", outlive_scope=True
        )
    unique_docs = doc_digests.join(duplicates, ["doc_id", "digest"], "left_anti")
    return unique_docs.selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest"
    ).union(duplicates)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows kept by ``group_exact_duplicates``, one per ID, preserving all columns."""
    retained_ids = group_exact_duplicates(documents).where("kept").select("doc_id")
    return documents.join(retained_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )


def _normalize_content(chunk: pa.RecordBatch) -> pa.Array:
    return pc.ascii_lower(chunk["text"]).cast(pa.binary())


def _salt(doc_id: Column, num_salts: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(num_salts)).alias("salt")


def _merge_within_salts(
    local_groups: DataFrame, duplicate_digests: DataFrame, num_salts: int
) -> DataFrame:
    """Merge local groups with identical content within each salt. Only one row per merged group retains the content.

    Rows are salted first so that a single shuffle serves both the join with ``duplicate_digests`` and the merge.
    """
    salted = local_groups.withColumn("winner", F.array_max("members")).select(
        "*", _salt(F.col("winner"), num_salts)
    )
    salted = salted.repartition("digest", "salt").join(
        duplicate_digests, ["digest", "salt"]
    )
    content_window = Window.partitionBy("digest", "salt", "content").orderBy(
        F.desc("winner")
    )
    unbounded_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return salted.withColumn("row", F.monotonically_increasing_id()).select(
        "digest",
        "members",
        F.min("row").over(unbounded_window).alias("salt_group"),
        F.max("winner").over(unbounded_window).alias("salt_winner"),
        F.sum(F.size("members")).over(unbounded_window).alias("salt_size"),
        F.when(F.row_number().over(content_window) == 1, F.col("content")).alias(
            "content"
        ),
    )


def _merge_across_salts(salted_groups: DataFrame) -> DataFrame:
    """Merge representatives with identical content (at most one per salt) and propagate the result to all members."""
    content_window = Window.partitionBy("digest", "content")
    representatives = salted_groups.where(F.col("content").isNotNull()).repartition(
        "digest"
    )
    agg_cols = [
        F.max("salt_winner").over(content_window).alias("keep_id"),
        F.sum("salt_size").over(content_window).alias("group_size"),
    ]
    merged_groups = salted_groups.drop("content").join(
        representatives.select("salt_group", *agg_cols), "salt_group"
    )
    members = merged_groups.select(
        F.explode("members").alias("doc_id"), "keep_id", "group_size", "digest"
    )
    numbered_members = (
        members.groupBy(*members.columns)
        .count()
        .selectExpr("*", "explode(sequence(1, count)) AS repeat")
    )
    return numbered_members.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AND repeat = 1 AS kept",
        "digest",
    )
