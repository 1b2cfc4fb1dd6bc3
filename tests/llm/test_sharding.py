import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import make_df, random_text, write_corpus_tables
from wellcycle.llm.queries import document_shards
from wellcycle.llm.sharding import (
    find_moved_records,
    read_shards,
    rendezvous_shard,
    write_shards,
)

WEIGHTS = {0: 1, 1: 1, 2: 2, 5: 4, 7: 0, 9: 0.5}


def spark_hash(*parts):
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value


def reference_shard(key, weights):
    key_hash = spark_hash(
        bytes(4), *([] if key is None else [str(key).encode()])
    ).to_bytes(8, "little")
    shard_hashes = {
        shard: (spark_hash(key_hash, shard.to_bytes(4, "little")) >> 12) + 0.5
        for shard in weights
    }
    return max(
        weights,
        key=lambda shard: weights[shard] / -math.log(shard_hashes[shard] / 2**52),
    )


def test_assignments_match_reference_and_shard_sizes_follow_weights(spark):
    assignments = (
        spark.range(20_000).select("id", rendezvous_shard("id", WEIGHTS)).collect()
    )
    assert all(shard == reference_shard(key, WEIGHTS) for key, shard in assignments)
    sizes = Counter(shard for _, shard in assignments)
    for shard, weight in WEIGHTS.items():
        expected = len(assignments) * weight / sum(WEIGHTS.values())
        assert abs(sizes[shard] - expected) <= 4 * math.sqrt(expected)


@pytest.mark.parametrize(
    ("before", "after", "side", "shard", "share"),
    [
        (40, 41, "shard", 40, 1 / 41),
        (WEIGHTS, WEIGHTS | {1: 3}, "shard", 1, 3 / 10.5 - 1 / 8.5),
        (WEIGHTS, WEIGHTS | {2: 0}, "old_shard", 2, 2 / 8.5),
    ],
)
def test_resharding_minimizes_moved_records(spark, before, after, side, shard, share):
    moved_counts_df = (
        find_moved_records(spark.range(50_000), before, after, key="id")
        .groupBy(side)
        .count()
    )
    assert moved_counts_df.collect() == [
        (shard, pytest.approx(50_000 * share, abs=4 * math.sqrt(50_000 * share)))
    ]


def test_edge_case_rows_round_trip_and_hot_key_spans_files(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 12})
    rows = [(i, random_text(i % 7, i), "en") for i in range(400)] + [(3, "hot")] * 200
    rows += [(None, "no id"), (None, None), (500, ""), (501, random_text(100_000, 0))]
    documents_df = make_df(spark, rows)
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    write_shards(documents_df, first_path, WEIGHTS)
    stored_df = read_shards(spark, first_path)
    assert stored_df.columns == [*documents_df.columns, "shard", "slot"]
    actual = stored_df.orderBy("shard", "slot").collect()
    assert Counter(row[:-2] for row in actual) == Counter(
        map(tuple, documents_df.collect())
    )
    assert all(row.shard == reference_shard(row.doc_id, WEIGHTS) for row in actual)
    for shard in WEIGHTS:
        files = sorted((tmp_path / f"first/records/shard={shard}").glob("*.parquet"))
        ids_by_file = [
            pq.ParquetFile(file).read()["doc_id"].to_pylist() for file in files
        ]
        assert [(row.slot, row.doc_id) for row in actual if row.shard == shard] == list(
            enumerate(sum(ids_by_file, []))
        )
        assert all(len(file_ids) < 100 for file_ids in ids_by_file)

    configure({"spark.sql.shuffle.partitions": 2})
    write_shards(stored_df, second_path, WEIGHTS)
    assignments = [
        Counter(read_shards(spark, path).select("doc_id", "shard", "slot").collect())
        for path in (first_path, second_path)
    ]
    assert assignments[0] == assignments[1]


def test_document_shards_reports_sizes_checksums_and_assignments(spark, tmp_path):
    rows = [(i, random_text(i % 5, i, "ru") or None) for i in range(300)]
    result_df = document_shards(spark, write_corpus_tables(tmp_path, rows)).drop("slot")
    shards = [
        [reference_shard(doc_id, dict.fromkeys(range(n), 1)) for n in (40, 41)]
        for doc_id, _ in rows
    ]
    contents = [(text or "").encode() for _, text in rows]
    expected = [
        (i, len(data) + 16, zlib.crc32(data), "key", *shards[i])
        for i, data in enumerate(contents)
    ]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize(
    "shards", [0, {}, {0: 0}, {0: 1, 1: -1}, {0: math.nan}, {0: math.inf}]
)
def test_rejects_invalid_shard_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard("doc_id", shards)
