import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import make_df
from wellcycle.llm.mixing import (
    compute_capped_weights,
    mix_sources,
    build_pfair_schedule,
)
from wellcycle.llm.pfair import PfairStream


def make_source_rows(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [(doc_id, None, None, source) for doc_id, source in enumerate(sources)]


def normalize_weights(weights):
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items() if weight
    }
    total = sum(exact_weights.values())
    return {source: weight / total for source, weight in exact_weights.items()}


def reference_schedule(source_sizes, weights, block_size):
    """Return the source at each position, using a brute-force earliest-deadline scan of every source's next block."""
    shares = normalize_weights(weights)
    length = min(
        math.floor(source_sizes[source] / share) for source, share in shares.items()
    )
    sources = sorted(
        shares, key=lambda source: (-shares[source], source is None, source)
    )

    def get_window(source, n_emitted):
        block_start = n_emitted - n_emitted % block_size
        quota = math.ceil(length * shares[source])
        release = (
            math.floor(block_start / shares[source]) if n_emitted < quota else math.inf
        )
        return release, math.ceil(min(block_start + block_size, quota) / shares[source])

    emitted = Counter()
    stream = []
    windows = np.array([get_window(source, 0) for source in sources], float)
    for position in range(length):
        source_index = np.where(
            windows[:, 0] <= position, windows[:, 1], math.inf
        ).argmin()
        stream.append(sources[source_index])
        emitted[stream[-1]] += 1
        windows[source_index] = get_window(stream[-1], emitted[stream[-1]])
    return stream


def max_deviation(stream, weights):
    """Return the largest deviation of any source's count from its target, over all prefixes of the stream.

    A source's lag peaks just before it is scheduled, and its lead just after.
    """
    shares = normalize_weights(weights)
    emitted = Counter()
    deviation = 0
    for position, source in enumerate(stream):
        emitted[source] += 1
        lead = emitted[source] - (position + 1) * shares[source]
        deviation = max(deviation, lead, 1 - shares[source] - lead)
    return max(
        deviation,
        *(len(stream) * share - emitted[source] for source, share in shares.items()),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 4) | st.integers(1, 200), min_size=1, max_size=12),
    st.integers(1, 300),
    st.integers(1, 5),
    st.integers(1, 9),
)
def test_chunked_schedule_matches_sequential_reference(
    int_weights, length, block_size, stretch_blocks
):
    stream = PfairStream(sum(int_weights), length, block_size, stretch_blocks)
    weights = dict(enumerate(int_weights))
    weight_groups = [
        dict(part=weight, n_seats=n, quota=-(-length * weight // sum(int_weights)))
        for weight, n in Counter(int_weights).items()
    ]
    actual, running_minima = [], {}
    for chunk in range(math.ceil(length / block_size / stretch_blocks)):
        for weight, *_, width, offset, n_units, _ in stream._runs(chunk, weight_groups):
            group_sources = [
                source for source in weights if int_weights[source] == weight
            ]
            actual += [
                group_sources[unit // width] for unit in range(offset, offset + n_units)
            ]
        for group, (weight, *_, minimum, block) in zip(
            weight_groups, list(stream._lows(chunk, weight_groups))
        ):
            group["low"] = running_minima[weight, block] = min(
                minimum, running_minima.get((weight, block), minimum)
            )
    source_sizes = {
        source: length * share for source, share in normalize_weights(weights).items()
    }
    assert actual == reference_schedule(source_sizes, weights, block_size)
    assert max_deviation(actual, weights) < block_size


PAIRS = {f"pair-{i}": 2 for i in range(200)}
TAIL = {f"site-{i}": 1 + i * i % 23 // 5 for i in range(3000)}


@pytest.mark.parametrize(
    ("stocks", "weights"),
    [
        ({"large": 2000} | PAIRS, {"large": 0.5} | dict.fromkeys(PAIRS, 0.0025)),
        (
            {"hot": 9000, "b": 700, None: 31} | TAIL,
            {"hot": 4001, "b": 333.3, None: 30} | TAIL,
        ),
        (
            {"hot": 3000} | TAIL,
            {"hot": 1_000_003} | {name: 100 + i % 500 for i, name in enumerate(TAIL)},
        ),
    ],
    ids=[
        "half beside tiny sources",
        "thousands of tiny sources",
        "shares of less than a document",
    ],
)
def test_every_source_stays_within_one_block_of_target_share(spark, stocks, weights):
    documents = make_df(spark, make_source_rows(stocks))
    weight_rows = [(source, float(weight)) for source, weight in weights.items()]
    schedule = build_pfair_schedule(documents, weights, stretch_blocks=37).collect()
    stream = sorted(
        (row for row in schedule if row.selected), key=lambda row: row.position
    )
    assert [row.position for row in stream] == list(range(len(stream))) and len(
        schedule
    ) == sum(stocks.values())
    assert all(row.release <= row.position < row.deadline for row in stream)
    assert [row.source for row in stream] == reference_schedule(stocks, weights, 8)
    assert max_deviation([row.source for row in stream], weights) < 8
    single_chunk_df = build_pfair_schedule(
        documents.repartition(5),
        spark.createDataFrame(weight_rows, ["source", "weight"]),
    )
    assert Counter(single_chunk_df.collect()) == Counter(schedule)


def test_schedule_stops_at_first_exhausted_source_and_handles_edge_case_rows(spark):
    rows = make_source_rows(
        {"web": 900, "code": 100, "books": 200, "banned": 5, "misc": 30, None: 30}
    )
    documents = make_df(spark, [*rows, rows[0], (None, None, None, "web")])
    weights = {"web": 0.6, "code": 0.2, "books": 0.15, None: 0.05, "banned": 0}
    schedule = build_pfair_schedule(
        documents, weights | {"absent": 0.5}, block_size=4
    ).collect()
    assert len(schedule) == len(rows) + 1
    assert {row[2:] for row in schedule if row.source == "banned"} == {
        (0.0, None, None, None, None, False)
    }
    stream = sorted(
        (row for row in schedule if row.selected), key=lambda row: row.position
    )
    source_keys = [row.source if row.source in weights else None for row in stream]
    assert Counter(source_keys) == {"web": 300, "code": 100, "books": 75, None: 25}
    assert max_deviation(source_keys, weights) < 4
    assert build_pfair_schedule(documents, {"absent": 1}).where("selected").isEmpty()


@pytest.mark.parametrize(
    ("sizes", "cut"),
    [
        (
            {f"big-{i}": 1000 for i in range(10)}
            | {f"page-{i}": 1 for i in range(1000)},
            {},
        ),
        ({"hot": 380, "a": 300, "b": 312, "tiny": 7, None: 1}, {"hot": 310}),
        ({"hot": 8000} | PAIRS, {"hot": 6000}),
    ],
)
def test_default_weights_downsample_only_dominant_source_within_limit(
    spark, sizes, cut
):
    documents = make_df(spark, make_source_rows(sizes))
    mixed_df = mix_sources(documents, compute_capped_weights(documents))
    sources = [row.source for row in mixed_df.collect()]
    assert mixed_df.columns == documents.columns and Counter(sources) == sizes | cut
    assert max_deviation(sources, sizes | cut) < 8


def test_size_weighted_shares_hold_with_skewed_document_lengths(spark):
    rows = [(i, "x" * (50 + i % 50), None, "books") for i in range(200)]
    rows += [(i, "x" * (i % 10) or None, None, "chat") for i in range(200, 1200)]
    documents = make_df(spark, rows)
    sizes = {doc_id: len(text or "x") for doc_id, text, *_ in rows}
    schedule_df = build_pfair_schedule(
        documents, {"books": 1, "chat": 1}, block_size=200, size=F.length("text")
    )
    emitted = Counter()
    for row in schedule_df.where("selected").orderBy("position").collect():
        emitted[row.source] += sizes[row.doc_id]
        assert abs(emitted["books"] - emitted.total() / 2) < 200
    assert emitted["chat"] == 4600
    weights_df = compute_capped_weights(documents, max_cut=0, size=F.length("text"))
    assert dict(weights_df.collect()) == {"books": 14_900, "chat": 4600}


def test_scheduling_windows_are_exact_at_large_positions(spark):
    weights = {"a": 1_000_003, "b": 700_001, "c": 2_003, "d": 1}
    size = 10**13
    documents = make_df(spark, make_source_rows(dict.fromkeys(weights, 50)))
    schedule = (
        build_pfair_schedule(documents, weights, block_size=size, size=F.lit(size))
        .where("selected")
        .collect()
    )
    assert Counter(row.source for row in schedule) >= Counter({"a": 50, "b": 35})
    for row in schedule:
        assert (
            row.release
            == math.floor(row.block * size / normalize_weights(weights)[row.source])
            <= row.position
        )


def test_large_schedule_with_few_sources_is_not_broadcast(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "32k"})
    documents = spark.range(60_000).selectExpr(
        "id AS doc_id", "IF(id % 7 < 3, 'a', 'b') AS source"
    )
    build_pfair_schedule(documents, {"a": 3, "b": 4}, block_size=1).explain()
    joins = [
        line for line in capsys.readouterr().out.splitlines() if "LeftOuter" in line
    ]
    assert len(joins) == 1 and "Broadcast" not in joins[0]


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        build_pfair_schedule(make_df(spark, []), {"web": -1})
