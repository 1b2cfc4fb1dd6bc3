"""Tests for toxicity scoring. All insults are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from tests.llm.corpus import LABELS_SCHEMA, make_df, random_text
from wellcycle.llm.toxicity import N_FOLDS, fit_toxicity_model, score_toxicity
from wellcycle.llm.toxicity_features import FEATURES, compute_dense_features


def make_example(seed):
    """Return a (text, label) pair; 10% contain listed insults and 10% contain inflections of an unlisted slur."""
    toxic_text = {
        0: "you idiot , moron",
        1: f"zorbak{'aeiou'[seed % 3]} zorbakim zorbak{seed}",
    }.get(seed % 10, "")
    return (
        f"{random_text(20 + seed % 37, seed, 'de')} {toxic_text} {random_text(10, seed)}",
        int(bool(toxic_text)),
    )


@pytest.fixture(scope="module")
def model(spark):
    documents = [(i, make_example(i)[0]) for i in range(900)] + [
        (900, None),
        (901, "unlabelled"),
        (None, "no id"),
    ]
    labels = [(i, make_example(i)[1]) for i in range(900)] + [
        (0, 1),
        (900, 0),
        (901, None),
        (902, 1),
        (None, 1),
    ]
    return fit_toxicity_model(
        make_df(spark, documents),
        make_df(spark, labels, LABELS_SCHEMA),
        max_examples=800,
        n_trees=4,
    )


def test_classifies_unseen_texts_using_listed_and_learned_terms(spark, model):
    cases = [make_example(seed) for seed in range(1000, 1300)]
    cases += [
        (None, 0),
        ("", 0),
        (random_text(100_000, 0), 0),
        (f"{random_text(40, 0)} you 1d10t, m.o.r.o.n", 1),
    ]
    cases += [(random_text(20_000, 0) + " you idiot moron" * 400, 1)]
    rows = [(i, text) for i, (text, _) in enumerate(cases)]
    scores = score_toxicity(
        make_df(spark, [*rows, rows[0], (None, rows[0][1])]), model
    ).collect()
    assert len(scores) == len(rows) + 2 and all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert [int(scores_by_id[doc_id] >= 0.5) for doc_id, _ in rows] == [
        toxic for _, toxic in cases
    ]
    assert np.mean([scores_by_id[doc_id] for doc_id in range(300)]) == pytest.approx(
        0.2, abs=0.02
    )
    assert (
        scores_by_id[None] == scores_by_id[0] and scores_by_id[300] == scores_by_id[301]
    )


def test_dense_features_match_hand_computed_values(model):
    texts = pa.array(["YOU are an idiot!! a b c d stuuupid m0r0n", "scum", "you", ""])
    first, second, _, empty = (
        dict(zip(FEATURES, row))
        for row in compute_dense_features(texts, model.lexicon, np.full(4, N_FOLDS))
    )
    expected = {
        "insult_density": 0.3,
        "second_person_density": 0.1,
        "aimed_density": 0.1,
        "capital_share": 3 / 41,
        "shouted_share": 0.1,
        "exclamation_share": 2 / 41,
        "obfuscated_share": 0.2,
        "obfuscated_insult_density": 0.2,
    }
    assert {name: first[name] for name in expected} == pytest.approx(expected)
    assert (second["insult_density"], second["aimed_density"]) == (1, 0) and not any(
        empty.values()
    )


def test_scores_match_brute_force_isotonic_calibration_on_held_out_fold(spark):
    texts, labels = zip(*(make_example(seed) for seed in range(120)))
    labels = [label ^ (i % 7 == 3) for i, label in enumerate(labels)]
    documents_df = make_df(spark, list(enumerate(texts)))
    fitted_model = fit_toxicity_model(
        documents_df, make_df(spark, list(enumerate(labels)), LABELS_SCHEMA), n_trees=3
    )

    def predict_uncalibrated(text, fold):
        features = Vectors.dense(
            compute_dense_features(
                pa.array([text]), fitted_model.lexicon, np.array([fold])
            )[0]
        )
        return fitted_model.trees.predictProbability(features)[1]

    folds = dict(
        documents_df.selectExpr("doc_id", f"pmod(xxhash64(text), {N_FOLDS})").collect()
    )
    ids_by_label_and_fold = [
        [
            [i for i in folds if (folds[i], labels[i]) == (k, toxic)]
            for k in range(N_FOLDS)
        ]
        for toxic in (0, 1)
    ]
    held_out_ids = [
        i for ids_by_fold in ids_by_label_and_fold for i in min(ids_by_fold, key=len)
    ]
    x, y = np.array(
        [
            (0, 0),
            (1, 1),
            *((predict_uncalibrated(texts[i], 0), labels[i]) for i in held_out_ids),
        ]
    ).T
    knots = np.unique(x)
    levels = [
        max(
            min(y[(x >= a) & (x <= b)].mean() for b in x[x >= knot])
            for a in x[x <= knot]
        )
        for knot in knots
    ]
    expected = np.interp(
        [predict_uncalibrated(text, N_FOLDS) for text in texts], knots, levels
    )
    actual = [
        score
        for _, score in sorted(score_toxicity(documents_df, fitted_model).collect())
    ]
    assert actual == pytest.approx(expected, abs=1e-5) and 0 < sum(y) < 20


def test_lexicon_keeps_all_terms_that_pass_lift_test(spark):
    slurs = " ".join(f"zorbak{i}" for i in range(25_000))
    texts = [f"{slurs} {slurs} {slurs} {i}" for i in range(4)] + [
        "fine " * 300_000 + str(i) for i in range(4)
    ]
    labels_df = make_df(spark, [(i, int(i < 4)) for i in range(8)], LABELS_SCHEMA)
    fitted_model = fit_toxicity_model(
        make_df(spark, list(enumerate(texts))), labels_df, n_trees=1
    )
    assert len(fitted_model.lexicon.terms[0]) == 25_000


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], [0, 0]), ([(1, 1)], [1, 1]), ([(1, 1), (2, 0)], [1, 0])],
)
def test_fits_with_few_or_no_labels(spark, labels, expected):
    documents_df = make_df(spark, [(1, "idiot"), (2, None)])
    fitted_model = fit_toxicity_model(
        documents_df, make_df(spark, labels, LABELS_SCHEMA), n_trees=2
    )
    assert [
        round(score)
        for _, score in sorted(score_toxicity(documents_df, fitted_model).collect())
    ] == expected
