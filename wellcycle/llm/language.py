"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The features are the hashed character 1- to 3-grams of each lower-cased word, including word boundaries. The weights
are trained by follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan et al., 2013): each epoch runs
on all shards in parallel, and the optimiser states are averaged. Temperature scaling then calibrates the probabilities.
"""

import math
import unicodedata
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcycle.llm.batches import (
    lengths_to_offsets,
    iter_chunks,
    offsets_to_segment_ids,
    to_python_strings,
    unique_counts,
)
from wellcycle.llm.frames import select_document_texts, sanitized_text, stage
from wellcycle.scratch import scratch_scope
from wellcycle.tasks import to_list_array, to_matrix

UNDETERMINED = "und"
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
MAX_EXAMPLES = 10_000
EXAMPLES_PER_SHARD = 1000
CALIBRATION_MODULUS = 5
# Small enough that sorting a chunk's n-grams fits in the CPU cache.
CHUNK_BYTES = 1 << 17
# A multi-text chunk fits in one window; only a single long text spans several.
WINDOW_CHARACTERS = 1 << 18


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute weights from the FTRL accumulators. A weight is exactly 0 where ``abs(z) <= l1``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


class _SparseVectors(NamedTuple):
    """Sparse vectors for a batch of texts in coordinate (COO) format, sorted by ``rows``."""

    n_texts: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. ``weights`` has a column per language and a row per non-zero feature in ``features``."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predictor(self, spark: SparkSession) -> Column:
        """Return a struct column of ``lang_pred`` and its probability ``score``, computed from ``text`` only."""
        class_names = pa.array([*self.languages, UNDETERMINED])
        temperature = self.temperature
        broadcast_model = spark.sparkContext.broadcast(
            (self.idf, self.weight_rows(), self.weights)
        )

        def predict_chunk(texts: pa.Array) -> pa.StructArray:
            idf, weight_rows, weights = broadcast_model.value
            counts, has_letter = _count_ngrams(texts)
            probs = _softmax(
                _compute_logits(_tf_idf(counts, idf), weight_rows, weights)
                / temperature
            )
            class_ids = np.where(has_letter, probs.argmax(axis=1), len(class_names) - 1)
            scores = pa.array(probs.max(axis=1) * has_letter)
            return pa.StructArray.from_arrays(
                [class_names.take(class_ids), scores], ["lang_pred", "score"]
            )

        @F.arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks(pa.table({"text": texts}).to_batches(), CHUNK_BYTES)
            return pa.concat_arrays([predict_chunk(chunk["text"]) for chunk in chunks])

        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        return predict(sanitized_text()) if self.languages else undetermined

    def weight_rows(self) -> np.ndarray:
        """Return a lookup array from feature id to its row in ``weights``, or -1 if it has none."""
        rows = np.full(N_FEATURES, -1, np.int32)
        rows[self.features] = np.arange(len(self.features))
        return rows


def fit_language_model(
    documents: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of the documents that have an id, a text and a language.

    Document frequencies are computed over all of them. The classifier is fitted on the full texts of at most
    ``max_examples``, sampled as evenly across languages as their sizes allow; a fifth of these are held out for
    temperature calibration. Duplicate rows count as one example. With no examples, the model has no languages.
    """
    spark = documents.sparkSession
    labelled = select_document_texts(documents, F.col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    idf = _compute_idf(labelled)
    with scratch_scope(spark):
        examples = stage(
            _vectorise(_balanced_sample(labelled, max_examples), idf),
            "language-examples",
        )
        lang_counts = (
            examples.groupBy("lang")
            .agg(F.count("*"), F.count_if(~F.col("calibrates")))
            .orderBy("lang")
            .collect()
        )
        languages = tuple(lang for lang, _, _ in lang_counts)
        if not languages:
            return LanguageModel(
                (), idf, np.empty(0, np.int64), np.empty((0, 0), np.float32)
            )
        label = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
        # Only hold out calibration examples if the language still has training examples left.
        is_holdout = F.col("calibrates") & F.col("lang").isin(
            [lang for lang, _, n_training in lang_counts if n_training]
        )
        examples = examples.withColumns({"label": label, "calibrates": is_holdout})
        n_shards = math.ceil(
            sum(size for _, size, _ in lang_counts) / EXAMPLES_PER_SHARD
        )
        model_params = _train(
            examples.where("NOT calibrates"), len(languages), n_shards, ftrl
        )
        model = LanguageModel(languages, idf, *model_params)
        return replace(
            model,
            temperature=fit_temperature(
                *_collect_logits_and_labels(examples.where("calibrates"), model)
            ),
        )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its calibrated probability ``score`` for each row.

    Each row is classified independently on its full text, including duplicates and rows with a null id. The result is
    ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties are broken by
    language name. Texts may have any length. Extra columns are not read, and empty input returns no rows.
    """
    predictions = documents.select(
        "doc_id", model.predictor(documents.sparkSession).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows that score at least ``min_score`` in one of ``languages`` (default: all of the model's languages).

    All columns are preserved. A model with no languages has no basis for rejecting a text, so unless ``languages`` is
    given, every text that contains a letter is kept.
    """
    if not model.languages and languages is None:
        return documents.where(sanitized_text().rlike(r"\p{L}"))
    predictions = documents.select(
        F.struct("*").alias("document"),
        model.predictor(documents.sparkSession).alias("found"),
    )
    is_allowed = F.col("found.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.where(is_allowed & (F.col("found.score") >= min_score)).select(
        "document.*"
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimises cross-entropy.

    The targets are smoothed as in Platt scaling, so a perfectly classified sample does not cause overconfidence.
    """
    n_examples, n_classes = logits.shape
    if not n_examples or n_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (n_examples + n_classes))
    targets[np.arange(n_examples), labels] = (n_examples + 1) / (n_examples + n_classes)
    low, high = 0.01, 100.0
    for _ in range(40):
        temperature = math.sqrt(low * high)
        is_overconfident = (
            (_softmax(logits / temperature) - targets) * logits
        ).sum() > 0
        low, high = (temperature, high) if is_overconfident else (low, temperature)
    return temperature


def _count_ngrams(texts: pa.Array) -> tuple[_SparseVectors, np.ndarray]:
    """Return each text's feature counts, and a mask of the texts that contain a letter.

    Characters are processed one window at a time, so array sizes do not grow with text length.
    """
    strings = to_python_strings(texts)
    joined = " ".join(["", *strings, " "])
    offsets = lengths_to_offsets([len(text) + 1 for text in strings])
    windows = (
        _count_window_ngrams(
            joined[start : start + WINDOW_CHARACTERS + 2],
            np.clip(offsets - start, 0, WINDOW_CHARACTERS),
        )
        for start in range(0, offsets[-1], WINDOW_CHARACTERS)
    )
    keys, counts, has_letter = next(windows)
    for window_keys, window_counts, window_has_letter in windows:
        keys, inverse = np.unique(
            np.concatenate([keys, window_keys]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, window_counts])).astype(
            np.int64
        )
        has_letter |= window_has_letter
    rows = (keys >> FEATURE_BITS).astype(np.int64)
    features = (keys & N_FEATURES - 1).astype(np.int64)
    return _SparseVectors(len(strings), rows, features, counts), has_letter


def _count_window_ngrams(
    window: str, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the n-grams starting within ``offsets``. Return packed (text, feature) keys, counts and ``has_letter``."""
    code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
    lengths = np.diff(offsets)
    lowercase_map = np.zeros(code_points.max() + 1, np.uint32)
    is_letter = np.zeros(code_points.max() + 1, bool)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            lowercase_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    characters = lowercase_map.take(code_points)
    multiplier = np.uint32(0x9E3779B1)
    first = characters[:-2]
    second = characters[1:-1]
    third = characters[2:]
    unigrams = first * multiplier
    bigrams = ((unigrams ^ unigrams >> 15) + second + np.uint32(0x200000)) * multiplier
    trigrams = ((bigrams ^ bigrams >> 15) + third) * multiplier
    text_bits = np.repeat(
        np.arange(len(lengths), dtype=np.uint32) << FEATURE_BITS, lengths
    )
    hashes_and_masks = (
        (unigrams, first > 0),
        (bigrams, (first | second) > 0),
        (trigrams, second > 0),
    )
    keys = np.concatenate(
        [
            (text_bits | hashes >> 32 - FEATURE_BITS)[in_word]
            for hashes, in_word in hashes_and_masks
        ]
    )
    has_letter = lengths > 0
    has_letter[lengths > 0] = np.logical_or.reduceat(
        is_letter.take(code_points[:-2]), offsets[:-1][lengths > 0]
    )
    return *unique_counts(keys), has_letter


def _tf_idf(counts: _SparseVectors, idf: np.ndarray) -> _SparseVectors:
    """Return L2-normalised TF-IDF vectors with sublinear term frequencies."""
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    norms = np.sqrt(np.bincount(counts.rows, values * values, counts.n_texts))
    return counts._replace(values=values / norms[counts.rows])


def _compute_logits(
    vectors: _SparseVectors, weight_rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    weight_indices = weight_rows[vectors.features]
    active = np.flatnonzero(weight_indices >= 0)
    rows, values, weight_indices = (
        vectors.rows[active],
        vectors.values[active],
        weight_indices[active],
    )
    return np.column_stack(
        [
            np.bincount(rows, values * column[weight_indices], vectors.n_texts)
            for column in weights.T
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed inverse document frequency. Sentinel feature -1 holds the document count."""

    def count_partition(batches):
        doc_freqs = np.zeros(N_FEATURES + 1, np.int64)
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            np.add.at(doc_freqs, _count_ngrams(chunk["text"])[0].features + 1, 1)
            doc_freqs[0] += chunk.num_rows
        nonzero = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": nonzero - 1, "texts": doc_freqs[nonzero]})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "feature long, texts long"
    )
    aggregated = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(N_FEATURES + 1)
    doc_freqs[aggregated["feature"].to_numpy()] = aggregated["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _balanced_sample(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` distinct rows, each with a pseudo-random key ``lot``.

    Languages are sampled roughly round-robin, with the larger ones filling in once the smaller ones are exhausted.
    """
    keyed = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("lot"))
    lang_counts = stage(keyed.groupBy("lang").count(), "language-sizes")
    ranked = keyed.join(lang_counts, "lang").withColumn(
        "turn", (F.col("lot") / 2.0**64 + 0.5) * F.col("count")
    )
    # ``turn`` approximates the rank within a language. Rows past this cutoff cannot be sampled, so skip sorting them.
    candidates = ranked.where(F.col("turn") <= 2 * sample_size + 20).distinct()
    sampled = stage(
        candidates.orderBy("turn", "doc_id", "lang")
        .limit(sample_size)
        .drop("turn", "count"),
        "language-sample",
    )
    return (
        labelled.join(F.broadcast(sampled), ["doc_id", "lang"])
        .groupBy("lot", "lang")
        .agg(F.max("text").alias("text"))
    )


def _vectorise(sample: DataFrame, idf: np.ndarray) -> DataFrame:
    """Convert examples that contain a letter to sparse vectors, flagging the calibration holdout in ``calibrates``."""
    broadcast_idf = sample.sparkSession.sparkContext.broadcast(idf)

    def vectorise_partition(batches):
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            counts, has_letter = _count_ngrams(chunk["text"])
            vectors = _tf_idf(counts, broadcast_idf.value)
            offsets = np.searchsorted(
                vectors.rows, np.arange(chunk.num_rows + 1)
            ).astype(np.int32)
            features = pa.ListArray.from_arrays(
                offsets, vectors.features.astype(np.int32)
            )
            values = pa.ListArray.from_arrays(
                offsets, vectors.values.astype(np.float32)
            )
            columns = {
                "lot": chunk["lot"],
                "lang": chunk["lang"],
                "features": features,
                "values": values,
            }
            yield pa.record_batch(columns).filter(has_letter)

    examples = sample.mapInArrow(
        vectorise_partition,
        "lot long, lang string, features array<int>, values array<float>",
    )
    # The sampled keys of a large language are all small, so rehash them to get an unbiased ordering.
    examples = examples.withColumn("lot", F.xxhash64("lot"))
    return examples.withColumn(
        "calibrates", F.pmod(F.hash("lot"), F.lit(CALIBRATION_MODULUS)) == 0
    )


def _load_vectors(examples: pa.Table) -> tuple[_SparseVectors, np.ndarray]:
    """Return the sparse vectors produced by ``_vectorise`` and their row offsets."""
    features = examples["features"].combine_chunks()
    values = examples["values"].combine_chunks()
    offsets = lengths_to_offsets(features.value_lengths().to_numpy())
    return (
        _SparseVectors(
            len(features),
            offsets_to_segment_ids(offsets),
            features.flatten().to_numpy(),
            values.flatten().to_numpy(),
        ),
        offsets,
    )


def _train(
    examples: DataFrame, n_classes: int, n_shards: int, ftrl: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-zero features and their weights. A feature's state is averaged over the shards containing it."""
    sc = examples.sparkSession.sparkContext
    shards = examples.withColumn("shard", F.pmod("lot", F.lit(n_shards))).groupBy(
        "shard"
    )
    features = np.empty(0, np.int64)
    state = np.empty((0, 2, n_classes))
    mean_state = F.array(
        *(F.avg(F.col("state")[i]) for i in range(2 * n_classes))
    ).alias("state")
    for _ in range(ftrl.epochs):
        broadcast_state = sc.broadcast((features, state))

        def train_shard(shard: pa.Table) -> pa.Table:
            return _run_ftrl_epoch(shard, *broadcast_state.value, ftrl)

        shard_states = shards.applyInArrow(
            train_shard, "feature int, state array<double>"
        )
        averaged = (
            shard_states.groupBy("feature").agg(mean_state).toArrow().sort_by("feature")
        )
        features = averaged["feature"].to_numpy()
        state = to_matrix(averaged["state"], n_classes).reshape(-1, 2, n_classes)
        broadcast_state.destroy()
    weights = ftrl.weights(state[:, 0], state[:, 1]).astype(np.float32)
    return features[weights.any(axis=1)], weights[weights.any(axis=1)]


def _run_ftrl_epoch(
    shard: pa.Table,
    known_features: np.ndarray,
    initial_state: np.ndarray,
    ftrl: FtrlConfig,
) -> pa.Table:
    """Run one FTRL pass over a shard in ``lot`` order, starting from the ``initial_state`` of ``known_features``."""
    shard = shard.sort_by([("lot", "ascending"), ("label", "ascending")])
    vectors, offsets = _load_vectors(shard)
    features, local_ids = np.unique(vectors.features, return_inverse=True)
    state = (
        initial_state[np.searchsorted(known_features, features)]
        if len(known_features)
        else np.zeros((len(features), *initial_state.shape[1:]))
    )
    for label, start, end in zip(shard["label"].to_pylist(), offsets, offsets[1:]):
        indices = local_ids[start:end]
        values = vectors.values[start:end, None]
        z, grad_sq_sum = state[indices].transpose(1, 0, 2)
        weights = ftrl.weights(z, grad_sq_sum)
        errors = _softmax((values * weights).sum(axis=0))
        errors[label] -= 1
        gradient = values * errors
        new_grad_sq_sum = grad_sq_sum + gradient * gradient
        state[indices, 0] = (
            z
            + gradient
            - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / ftrl.alpha * weights
        )
        state[indices, 1] = new_grad_sq_sum
    return pa.table(
        {"feature": features, "state": to_list_array(state.reshape(len(features), -1))}
    )


def _collect_logits_and_labels(
    examples: DataFrame, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the examples' logits and labels to the driver. The row count is bounded by the sample size."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(
        (model.weight_rows(), model.weights)
    )

    def score_partition(batches):
        for batch in batches:
            vectors, _ = _load_vectors(pa.Table.from_batches([batch]))
            logits = _compute_logits(vectors, *broadcast_model.value).astype(np.float64)
            yield pa.record_batch(
                {"logits": to_list_array(logits), "label": batch["label"]}
            )

    scored = examples.mapInArrow(
        score_partition, "logits array<double>, label long"
    ).toArrow()
    return to_matrix(scored["logits"], len(model.languages)), scored["label"].to_numpy()
