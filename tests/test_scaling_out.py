"""Scalability tests for large and skewed inputs: few shuffles, column pruning and large wells split across tasks."""

import re
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wellcycle.operators.examples import build_examples
from wellcycle.operators.ordering import (
    BLOCK_COLUMN,
    BLOCK_ROWS_CONF_KEY,
    Ordering,
    top_n_per_group,
)
from wellcycle.operators.sequences import pack_sequences
from wellcycle.queries import common, ingest, policy


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("aaab"), st.integers(0, 3), st.none() | st.integers(0, 99)
        ),
        min_size=20,
    ),
    st.integers(1, 12),
)
def test_blockwise_windows_match_whole_group_results(
    spark, configure, rows, block_rows
):
    configure({BLOCK_ROWS_CONF_KEY: block_rows})
    rows = [
        {"k": key, "t": time, "i": i, "v": value}
        for i, (key, time, value) in enumerate(rows)
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(rows), "k string, t bigint, i bigint, v bigint"
    )
    ordering = Ordering.plan(df, "k", ["t", "i"])
    result_df = ordering.locate(
        ordering.number(df, "number"), "position", "n", ["i"], ["a", "b", "c"]
    )
    result_df = ordering.least_before(result_df, F.col("v"), "least")
    result_df = result_df.select(
        "i", "number", "position", "n", "a.i", "b.i", "c.i", "least"
    )

    expected = set()
    for _, group_iter in groupby(
        sorted(rows, key=lambda row: (row["k"], row["t"], row["i"])),
        lambda row: row["k"],
    ):
        group = list(group_iter)
        ids = [row["i"] for row in group] + [None] * 3
        for pos in range(len(group)):
            preceding_min = min(
                (row["v"] for row in group[:pos] if row["v"] is not None), default=None
            )
            expected.add(
                (ids[pos], pos, pos, len(group), *ids[pos + 1 : pos + 4], preceding_min)
            )
    assert set(map(tuple, result_df.collect())) == expected


def test_skewed_wells_and_duplicate_rows_are_split_into_blocks(
    spark, odd_folder, as_if_huge
):
    cycles_df = common.history(spark, odd_folder)
    block_sizes_df = (
        build_examples(cycles_df, keep=[BLOCK_COLUMN])
        .groupBy("uwi", BLOCK_COLUMN)
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 40
    max_segment_steps, max_well_steps = (
        pack_sequences(cycles_df).agg(F.max(F.size("x")), F.max("num_steps")).first()
    )
    assert max_segment_steps <= 40 and max_well_steps > 400


def test_top_n_per_group_uses_two_stages_with_many_partitions(spark, monkeypatch):
    monkeypatch.setattr("wellcycle.operators.ordering.MAX_CANDIDATES", 8)
    top_df = top_n_per_group(
        spark.range(1000, numPartitions=9).selectExpr("id DIV 998 AS k", "-id AS v"),
        ["k"],
        ["v"],
        3,
    )
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", get_executed_plan(top_df))) == 2
    )
    assert sorted(top_df.collect()) == [
        (0, -997, 1),
        (0, -996, 2),
        (0, -995, 3),
        (1, -999, 1),
        (1, -998, 2),
    ]


@pytest.mark.parametrize(
    "query",
    [
        policy.well_errors,
        policy.policy_search,
        policy.settings_grid_search,
        policy.policy_backtest,
        lambda spark, table_dir: pack_sequences(common.history(spark, table_dir)),
    ],
)
def test_plan_has_one_shuffle_and_no_python_udfs(spark, odd_folder, query):
    plan = get_executed_plan(query(spark, odd_folder))
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_splitting_wells_into_blocks_does_not_reshuffle_features(
    spark, odd_folder, as_if_huge, configure
):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 200,
        }
    )
    plan = get_executed_plan(pack_sequences(common.history(spark, odd_folder)))
    assert len(re.findall(r"ReadSchema: .*avg_bhp", plan)) == 1
    feature_branch_plan = plan[: plan.index("FileScan")]
    assert len(re.findall(r"\bExchange ", feature_branch_plan)) == 1


def test_single_block_summary_join_corrects_steps_lengths_and_labels(
    spark, odd_folder, as_if_huge
):
    plan = get_executed_plan(pack_sequences(common.history(spark, odd_folder)))
    assert len(re.findall(r"\bBroadcastHashJoin ", plan)) == 1
    # One scan for the cycles, plus two for the long wells: their block sizes and the first rows of each block.
    assert len(re.findall(r"\bFileScan ", plan)) == 3


def test_recent_outcomes_pushes_down_limit_filter_and_projection(
    spark, odd_folder, configure
):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    pre_shuffle_plan = get_executed_plan(
        policy.recent_outcomes(spark, odd_folder)
    ).partition("Exchange ")[2]
    assert re.search(r"WindowGroupLimit .* 24, Partial", pre_shuffle_plan)
    assert "GreaterThan(plunger_speed,1.0)" in pre_shuffle_plan
    assert pre_shuffle_plan.partition("ReadSchema")[2].count(":double") == 7


def test_overlap_conflicts_avoids_broadcast_join(spark, odd_folder):
    plan = get_executed_plan(ingest.overlap_conflicts(spark, odd_folder))
    assert "Join" in plan and "Broadcast" not in plan
