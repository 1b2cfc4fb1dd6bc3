"""Score texts for toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon density features use a fixed list of insults plus terms learned from the labels. Training features are
computed out-of-fold to avoid target leakage, so the trees see how the lexicon performs on unseen text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcycle.llm.batches import (
    normalize_words,
    iter_chunks,
    offsets_to_segment_ids,
    split_words,
    unique_counts,
)
from wellcycle.llm.frames import select_document_texts, sanitized_text, stage
from wellcycle.llm.toxicity_features import (
    INSULTS,
    STEM_LENGTHS,
    Lexicon,
    compute_dense_features,
    extract_terms,
)
from wellcycle.scratch import scratch_scope
from wellcycle.tasks import to_list_array, to_matrix

MAX_EXAMPLES = 50_000
N_FOLDS = 5
# The cap on a term's count per text, and the minimum toxic-to-clean lift for a term to enter the lexicon.
COUNTED_USES, MIN_LIFT = 3, 5
EXAMPLES_PER_TASK = 20_000
# Weight of the uncalibrated probability in the score. It breaks ties where the calibration curve is flat.
TIE_BREAK_WEIGHT = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If either class has no examples, ``trees`` is None and all texts score ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    insults: tuple[str, ...] = INSULTS,
    n_trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses the full texts of a uniform sample of at most ``max_examples``, which also bounds the lexicon size.
    Regardless of sample size, the trees are trained on four folds and calibrated on the fifth. The calibration is
    anchored at 0 and 1, so it interpolates where the holdout fold has no data.

    Null labels and labels with no matching document are ignored. Duplicate texts are merged into one example, which is
    toxic if any duplicate is labeled toxic.
    """
    with scratch_scope(documents.sparkSession):
        examples_df = stage(
            _sample_training_examples(
                select_document_texts(documents), labels, max_examples
            ),
            "toxicity-examples",
        )
        class_counts = np.zeros((N_FOLDS, 2), int)
        for fold, toxic, count in (
            examples_df.groupBy("fold", "toxic").count().collect()
        ):
            class_counts[fold, toxic] = count
        base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
        if not class_counts.sum(axis=0).all():
            return ToxicityModel(base_rate)
        # Hold out each class's smallest fold for calibration, so even a single-example class stays in the training set.
        smallest_fold = F.get(F.lit(class_counts.argmin(axis=0).tolist()), "toxic")
        examples_df = examples_df.withColumn(
            "fold", F.pmod(F.col("fold") - smallest_fold, F.lit(N_FOLDS))
        )
        lexicon = _fit_lexicon(examples_df, insults)
        features_df = stage(_with_features(examples_df, lexicon), "toxicity-features")
        features_df = features_df.coalesce(
            math.ceil(class_counts.sum() / EXAMPLES_PER_TASK)
        )
        features_df = features_df.withColumn("features", array_to_vector("features"))
        gbt = GBTClassifier(
            labelCol="toxic",
            maxIter=n_trees,
            maxDepth=depth,
            maxBins=256,
            stepSize=0.3,
            seed=0,
        )
        gbt_model = gbt.fit(features_df.where("fold > 0"))
        anchors_df = documents.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id) AS raw", "int(id) AS toxic"
        )
        holdout_df = _with_raw_score(features_df.where("fold = 0"), gbt_model).select(
            "raw", "toxic"
        )
        calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(
            holdout_df.union(anchors_df)
        )
        return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the calibrated toxicity probability, for every row.

    Each row is scored independently on its full text, including duplicate rows and rows with a null id. A null text is
    treated as empty, with all features 0. Texts with the same calibrated probability are ranked by their uncalibrated
    score, and identical texts tie. Extra columns are not read, and empty input returns no rows.
    """
    if model.trees is None:
        return documents.select("doc_id", F.lit(model.base_rate).alias("score"))
    features_df = _with_features(
        documents.select("doc_id", sanitized_text(), F.lit(N_FOLDS).alias("fold")),
        model.lexicon,
    )
    raw_scores_df = _with_raw_score(
        features_df.withColumn("features", array_to_vector("features")), model.trees
    )
    score = (1 - TIE_BREAK_WEIGHT) * F.col("prediction") + TIE_BREAK_WEIGHT * F.col(
        "raw"
    )
    return model.calibration.transform(raw_scores_df).select(
        "doc_id", score.alias("score")
    )


def _sample_training_examples(
    texts_df: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample at most ``sample_size`` distinct labeled texts, returning ``text``, ``toxic`` and ``fold``."""
    labels_df = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).where("toxic IN (0, 1)")
    labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts_df.select("doc_id"), "doc_id", "left_semi")
    )
    labels_df = stage(
        labels_df.withColumn("lot", F.xxhash64("doc_id") / 2.0**64 + 0.5),
        "toxicity-labels",
    )
    # Filter before sorting: rows with a sampling key (``lot``) above this cutoff are practically never selected.
    candidates_df = labels_df.where(
        F.col("lot") * labels_df.count() <= 2 * sample_size + 20
    )
    sample_df = stage(
        candidates_df.orderBy("lot", "doc_id").limit(sample_size).drop("lot"),
        "toxicity-sample",
    )
    examples_df = (
        texts_df.join(F.broadcast(sample_df), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    with_folds_df = examples_df.withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(N_FOLDS)).cast("int")
    )
    return with_folds_df.sortWithinPartitions("fold", "toxic", "text")


def _count_terms(batches):
    """Yield term counts per cell (``2 * fold + label``). Rows with stem length -1 hold the total word counts."""
    for chunk in iter_chunks(batches):
        words = normalize_words(split_words(chunk["text"]))
        cells = 2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy()
        text_indices = offsets_to_segment_ids(words.bounds)
        n_words = np.bincount(cells[text_indices], minlength=2 * N_FOLDS)
        yield _build_term_count_batch(
            -1, pa.array([""] * len(n_words)), np.arange(len(n_words)), n_words
        )
        for length in STEM_LENGTHS:
            terms = extract_terms(words.vocabulary, length).dictionary_encode()
            codes = terms.indices.fill_null(-1).to_numpy().astype(np.int64)[words.codes]
            pairs, counts = unique_counts(
                (codes * chunk.num_rows + text_indices)[codes >= 0]
            )
            keys = pairs // chunk.num_rows * 2 * N_FOLDS + cells[pairs % chunk.num_rows]
            keys, counts = unique_counts(keys.repeat(np.minimum(counts, COUNTED_USES)))
            yield _build_term_count_batch(
                length,
                terms.dictionary.take(keys // (2 * N_FOLDS)),
                keys % (2 * N_FOLDS),
                counts,
            )


def _build_term_count_batch(
    stem_length: int, terms: pa.Array, cells: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    lengths = np.full(len(terms), stem_length)
    return pa.record_batch(
        {
            "stem_length": lengths,
            "term": terms.cast(pa.string()),
            "cell": cells,
            "uses": counts,
        }
    )


def _fit_lexicon(examples_df: DataFrame, insults: tuple[str, ...]) -> Lexicon:
    """Weight each term by its log lift: its count in toxic texts over the count expected from clean texts."""
    partial_counts_df = examples_df.mapInArrow(
        _count_terms, "stem_length long, term string, cell long, uses long"
    )
    cell_counts = F.array(
        *(
            F.sum(F.when(F.col("cell") == cell, F.col("uses")).otherwise(0))
            for cell in range(2 * N_FOLDS)
        )
    )
    counts_df = (
        partial_counts_df.repartition("stem_length", "term")
        .groupBy("stem_length", "term")
        .agg(cell_counts.alias("uses"))
    )

    def sum_counts(toxic: int, excluded_fold: int):
        return sum(
            F.col("uses")[2 * fold + toxic]
            for fold in range(N_FOLDS)
            if fold != excluded_fold
        )

    counts_df = stage(
        counts_df.where(
            (F.col("stem_length") < 0) | (sum_counts(1, N_FOLDS) + 1 >= MIN_LIFT)
        ),
        "term-uses",
    )
    exposures = [
        (sum_counts(1, fold) + 1) / (sum_counts(0, fold) + 1)
        for fold in range(N_FOLDS + 1)
    ]
    exposures = counts_df.where("stem_length < 0").select(*exposures).first()
    lifts = [
        (sum_counts(1, fold) + 1) / ((sum_counts(0, fold) + 1) * exposure + 1)
        for fold, exposure in enumerate(exposures)
    ]
    weights = F.array(
        *(
            F.when(lift >= MIN_LIFT, F.log(lift)).otherwise(0).cast("float")
            for lift in lifts
        )
    )
    weighted_df = (
        counts_df.where("stem_length >= 0")
        .withColumn("weights", weights)
        .where(F.array_max("weights") > 0)
    )
    learned_terms = weighted_df.drop("uses").toArrow()
    by_length = {
        length: learned_terms.filter(pc.equal(learned_terms["stem_length"], length))
        for length in STEM_LENGTHS
    }
    return Lexicon(
        tuple(insults),
        {length: table["term"].combine_chunks() for length, table in by_length.items()},
        {
            length: to_matrix(table["weights"], N_FOLDS + 1)
            for length, table in by_length.items()
        },
    )


def _with_features(texts_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with ``features``, computed using the lexicon weights for the row's ``fold``."""
    lexicon_bc = texts_df.sparkSession.sparkContext.broadcast(tuple(lexicon))

    def featurize(batches):
        for chunk in iter_chunks(batches):
            features = compute_dense_features(
                chunk["text"], Lexicon(*lexicon_bc.value), chunk["fold"].to_numpy()
            )
            yield chunk.drop_columns("text").append_column(
                "features", to_list_array(features)
            )

    return texts_df.mapInArrow(
        featurize, f"{texts_df.drop('text').schema.toDDL()}, features array<double>"
    )


def _with_raw_score(
    features_df: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    """Replace ``features`` with ``raw``, the model's uncalibrated probability."""
    passthrough_cols = [name for name in features_df.columns if name != "features"]
    return gbt_model.transform(features_df).select(
        *passthrough_cols, vector_to_array("probability")[1].alias("raw")
    )
