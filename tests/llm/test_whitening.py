import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EMBEDDINGS_SCHEMA, make_df, write_corpus_tables
from wellcycle.llm import whitening
from wellcycle.llm.queries import whitened_embeddings
from wellcycle.llm.whitening import apply_whitening, identity_error, whiten

INVALID_EMBEDDINGS = [
    None,
    [],
    *(
        [invalid_value, *[0.0] * 11]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ),
    [1.0, 2.0],
]


def make_correlated_vectors(n, seed):
    mixing_matrix = np.random.default_rng(0).normal(size=(12, 12))
    return (
        (np.random.default_rng(seed).normal(size=(n, 12)) @ mixing_matrix)
        .astype(np.float32)
        .astype(float)
    )


def whiten_with_svd(train_vectors, vectors, n_components):
    """Return whitened vectors and explained variance ratios, using SVD instead of a covariance matrix."""
    _, singular_values, components = np.linalg.svd(
        train_vectors - train_vectors.mean(0), full_matrices=False
    )
    whitened = (
        (vectors - train_vectors.mean(0))
        @ components[:n_components].T
        / singular_values[:n_components]
        * math.sqrt(len(train_vectors))
    )
    return (
        whitened,
        (singular_values**2 / np.square(singular_values).sum())[:n_components],
    )


def assert_equal_up_to_sign(actual, expected):
    assert np.array(actual) * np.sign((actual * expected).sum(0)) == pytest.approx(
        expected, abs=1e-8
    )


def test_whitening_matches_svd_across_multiple_blocks_and_slabs(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 12 * 17)
    monkeypatch.setattr(whitening, "SLAB_BLOCKS", 16)
    vectors = np.vstack(
        [
            make_correlated_vectors(300, 1),
            np.repeat(make_correlated_vectors(1, 2), 150, axis=0),
        ]
    )
    unseen_vectors = make_correlated_vectors(20, 3)
    rows = [(min(i, 400) or None, vector) for i, vector in enumerate(vectors.tolist())]
    embeddings_df = make_df(
        spark,
        [*rows, *((-1, vector) for vector in INVALID_EMBEDDINGS)],
        EMBEDDINGS_SCHEMA,
    ).repartition(5)
    embeddings_df = embeddings_df.withColumns(
        dict.fromkeys(("whitened", "record", "index", "id", "col"), F.lit("extra"))
    )
    model, result_df = whiten(embeddings_df)
    assert result_df.columns == embeddings_df.columns and model.n == 450
    actual, (expected, explained_ratios) = result_df.orderBy(
        "vec_id"
    ).collect(), whiten_with_svd(vectors, vectors, 12)
    assert [row[:2] for row in actual] == rows
    assert_equal_up_to_sign([row.whitened for row in actual], expected)
    assert (
        model.explained == pytest.approx(explained_ratios)
        and identity_error(result_df, 12) < 1e-9
    )

    unseen_result_df = apply_whitening(
        make_df(
            spark,
            list(enumerate([*unseen_vectors.tolist(), *INVALID_EMBEDDINGS])),
            EMBEDDINGS_SCHEMA,
        ),
        model,
    )
    assert_equal_up_to_sign(
        [row.whitened for row in sorted(unseen_result_df.collect())],
        whiten_with_svd(vectors, unseen_vectors, 12)[0],
    )


def test_scatter_matrix_limits_blocks_per_task(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 12)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 4)
    indexed_vectors = whitening._index_vectors(
        make_df(
            spark,
            list(enumerate(make_correlated_vectors(200, 1).tolist())),
            EMBEDDINGS_SCHEMA,
        ),
        "embedding",
        12,
    )
    centred_matrix = whitening._CentredBlockMatrix(indexed_vectors, 200, np.zeros(12))
    tracker = spark.sparkContext.statusTracker()
    centred_matrix._slab(0, 200).validate()
    spark.sparkContext.setJobGroup("scatter", "")
    centred_matrix.scatter()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = tracker.getJobInfo(max(tracker.getJobIdsForGroup("scatter"))).stageIds
    assert max(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids) >= 50


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[1.0, 5.0, 2.0], [3.0, 5.0, 6.0]], [[-1], [1]]),
        ([[2.0], [4.0], [None]], [[-1], [1]]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    _, result_df = whiten(
        make_df(spark, list(enumerate(vectors)), EMBEDDINGS_SCHEMA), n_components=8
    )
    assert [row.whitened for row in sorted(result_df.collect())] == [
        pytest.approx(vector) for vector in expected
    ]


def test_whitens_components_with_equal_variance(spark):
    corners = [[1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]]
    model, result_df = whiten(
        make_df(spark, list(enumerate(corners)), EMBEDDINGS_SCHEMA)
    )
    assert (
        model.variances == pytest.approx([1, 1])
        and identity_error(result_df, 2) < 1e-12
    )


def test_query_is_exact_on_quantized_vectors(spark, tmp_path):
    vectors = make_correlated_vectors(200, 4) / 10
    folder = write_corpus_tables(
        tmp_path, embeddings=list(enumerate([*vectors.tolist(), *INVALID_EMBEDDINGS]))
    )
    actual = np.array(
        sorted(whitened_embeddings(spark, folder).collect()), object
    ).reshape(200, 8, 7)
    quantized = np.floor(1024 * vectors).astype(np.int64) + 100_000
    squared_deviations = np.square(200 * quantized - quantized.sum(0)).sum(1)
    assert actual[:, :, :4].tolist() == [
        [[i, k + 1, 200, squared_deviations[i]] for k in range(8)] for i in range(200)
    ]
    expected, explained_ratios = whiten_with_svd(quantized, quantized, 8)
    assert_equal_up_to_sign(actual[:, :, 4].astype(float), expected)
    assert (
        actual[0, :, 5].tolist() == pytest.approx(explained_ratios)
        and actual[:, :, 6].max() < 1e-9
    )
