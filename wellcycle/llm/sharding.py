"""Assign records to weighted shards by rendezvous hashing (Thaler and Ravishankar, 1998), without UDFs.

Each shard scores a record from a hash of the record key and the shard id, and the lowest score wins. Scores are
exponentially distributed with the shard's weight as the rate, so a shard is chosen with probability proportional to its
weight (Schindelhauer and Schomaker, 2005). Scores are independent across shards. Adding a shard or raising its weight
therefore only moves records to it, removing a shard or lowering its weight only moves records off it, and no records
move between the other shards.
"""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Either a count of equally weighted shards or a mapping from shard id to weight.
ShardSpec = int | Mapping[int, float]
UNIFORM_BITS = 52


def rendezvous_shard(key: Column | str, shards: ShardSpec, seed: int = 0) -> Column:
    """Return the shard id for a key, computing one hash per shard.

    Keys are hashed as strings, so 7 and '7' map to the same shard and changing the column type moves no records. Null
    is a valid key. Shards with weight 0 receive no records, and ties go to the lower shard id.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "give finite weights of 0 or more, and at least one shard with a weight"
        )
    shards_json = json.dumps(
        [
            {"number": shard_id, "weight": weight}
            for shard_id, weight in weights.items()
            if weight
        ]
    )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column) -> Column:
            hash_bits = F.shiftrightunsigned(
                F.xxhash64(key_hash, shard["number"]), 64 - UNIFORM_BITS
            )
            score = -F.log((hash_bits + 0.5) / 2.0**UNIFORM_BITS) / shard["weight"]
            return F.struct(score.alias("time"), shard["number"].alias("number"))

        scores = F.transform(
            F.from_json(
                F.lit(shards_json), "array<struct<number: int, weight: double>>"
            ),
            score_shard,
        )
        return F.array_min(scores)["number"]

    # Bind the key hash to a lambda argument so it is evaluated once instead of once per shard.
    return F.transform(F.array(_hash_key(key, seed)), select_shard)[0]


def find_moved_records(
    df: DataFrame,
    old_shards: ShardSpec,
    new_shards: ShardSpec,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows that move when resharding, with their ``old_shard`` and new ``shard``.

    Existing columns with those names are overwritten.
    """
    shard_cols = {
        "old_shard": rendezvous_shard(key, old_shards, seed),
        "shard": rendezvous_shard(key, new_shards, seed),
    }
    return df.withColumns(shard_cols).where("old_shard != shard")


def write_shards(
    df: DataFrame, folder: str, shards: ShardSpec, key: str = "doc_id", seed: int = 0
) -> None:
    """Write all rows and columns as Parquet to ``<folder>/records/shard=<number>`` in a new folder.

    Rows within a shard are sorted by key hash, so a sequential loader reads them in shuffled order. Large shards and
    skewed keys are split across multiple tasks. ``<folder>/manifest`` is written last and lists each file's ``shard``,
    ``n_records`` and ``first_slot``.

    Rows with duplicate keys, including null, are all written, contiguously and in unspecified order. Values are never
    truncated. Existing ``shard`` and ``slot`` columns are replaced, so the output of ``read_shards`` can be written
    again. Empty input produces an empty manifest, and empty shards have no partition directory.
    """
    spark = df.sparkSession
    data_df = df.drop("shard", "slot")
    sharded_df = data_df.select(
        rendezvous_shard(key, shards, seed).alias("shard"),
        _hash_key(key, seed).alias("lot"),
        F.col(key).alias("key"),
        F.monotonically_increasing_id().alias("copy"),
        F.struct("*").alias("record"),
    )
    sort_cols = sharded_df.columns[:-1]
    sorted_df = (
        sharded_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("record.*", "shard")
    )
    sorted_df.write.partitionBy("shard").parquet(
        f"{folder}/records", compression="zstd"
    )
    data_df.limit(0).write.parquet(f"{folder}/columns")

    file_counts_df = (
        _scan_shard_files(spark, folder)
        .groupBy("shard", "file")
        .agg(F.count("*").alias("n_records"))
    )
    # Sort by name length first, since part numbers can exceed 99999.
    file_window = Window.partitionBy("shard").orderBy(F.length("file"), "file")
    manifest_df = file_counts_df.withColumn(
        "first_slot", F.sum("n_records").over(file_window) - F.col("n_records")
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_shards``, adding ``shard`` and ``slot``, a contiguous 0-based index per shard."""
    joined_df = _scan_shard_files(spark, folder).join(
        spark.read.parquet(f"{folder}/manifest"), ["shard", "file"]
    )
    return joined_df.select(
        "record.*", "shard", (F.col("first_slot") + F.col("row")).alias("slot")
    )


def _hash_key(key: Column | str, seed: int) -> Column:
    return F.xxhash64(
        F.lit(seed), (F.col(key) if isinstance(key, str) else key).cast("string")
    )


def _scan_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored ``record`` with its ``shard``, ``file`` name and ``row`` index within that file."""
    schema = spark.read.parquet(f"{folder}/columns").schema
    records_df = spark.read.schema(schema.add("shard", "integer")).parquet(
        f"{folder}/records"
    )
    metadata = records_df.metadataColumn("_metadata")
    record = F.struct("*").dropFields("shard").alias("record")
    return records_df.select(
        record,
        "shard",
        metadata["file_name"].alias("file"),
        metadata["row_index"].alias("row"),
    )
