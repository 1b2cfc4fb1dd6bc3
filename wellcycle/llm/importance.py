"""Sample documents that resemble a target corpus using importance resampling on hashed n-grams (Xie et al., 2023).

Both corpora are modelled as bags of unigrams and bigrams, hashed into buckets. A document's weight is the mean log
ratio of the two models over its features. Adding Gumbel noise and taking the top scores then samples without
replacement, in proportion to the exponential of the weight. Logarithms are stored as fixed-point integers
(thousandths), so results do not depend on summation order.

A-Z is lower-cased, and a word is a run of digits, letters from a to z and non-ASCII characters.
"""

import string
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcycle.llm.batches import (
    lengths_to_offsets,
    to_byte_buffer,
    iter_chunks,
    split_words,
    from_byte_buffer,
)
from wellcycle.llm.crc_matrices import crc32_by_length
from wellcycle.llm.frames import (
    select_document_texts,
    sanitized_text,
    stage,
    with_prefix_sums,
)

N_BUCKETS = 10_000
MAX_BUCKETS = 1 << 22
MIN_WORDS = 20
WEIGHT_SCALE = 1000
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class HashedFeatures(NamedTuple):
    """Hashed unigrams or bigrams for a batch of texts. Text ``i`` maps to ``buckets[bounds[i]:bounds[i + 1]]``."""

    buckets: np.ndarray
    bounds: np.ndarray


def extract_hashed_features(
    texts: pa.Array, n_buckets: int
) -> tuple[HashedFeatures, HashedFeatures]:
    """Return the hashed unigrams and space-joined bigrams. Each distinct n-gram is hashed once with CRC-32."""
    data, offsets = to_byte_buffer(texts)
    vocabulary, codes, offsets = split_words(
        from_byte_buffer(data.tobytes().translate(_NORMALIZATION_TABLE), offsets)
    )
    has_next = np.ones(len(codes), bool)
    has_next[offsets[offsets > 0] - 1] = False
    bigrams = pa.array(
        (codes[:-1].astype(np.int64) << 32 | codes[1:])[has_next[:-1]]
    ).dictionary_encode()
    left_words, right_words = (
        vocabulary.take(word_codes)
        for word_codes in np.divmod(bigrams.dictionary.to_numpy(), 1 << 32)
    )
    bigram_strings = pc.binary_join_element_wise(
        left_words, right_words, pa.scalar(" ", vocabulary.type)
    )
    buckets = (
        crc32_by_length(pa.concat_arrays([vocabulary, bigram_strings])) % n_buckets
    )
    bigram_offsets = lengths_to_offsets(np.maximum(np.diff(offsets) - 1, 0))
    return HashedFeatures(buckets[codes], offsets), HashedFeatures(
        buckets[len(vocabulary) :][bigrams.indices.to_numpy()], bigram_offsets
    )


def count_features_by_bucket(
    corpus: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Count the features of the ``text`` column per hash bucket. Each task pre-aggregates to one count per bucket."""
    if not 1 <= n_buckets <= MAX_BUCKETS:
        raise ValueError(f"give from 1 to {MAX_BUCKETS} buckets")

    def count_partition(batches):
        counts = np.zeros(n_buckets, np.int64)
        for chunk in iter_chunks(batches):
            for features in extract_hashed_features(chunk["text"], n_buckets):
                counts += np.bincount(features.buckets, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    bucket_counts = (
        corpus.select(sanitized_text())
        .mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()
    return totals


def compute_log_ratios(
    documents: DataFrame, target: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Return each bucket's log probability ratio of ``target`` to ``documents``, with add-one smoothing."""
    source_counts, target_counts = (
        count_features_by_bucket(corpus, n_buckets) + 1
        for corpus in (documents, target)
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return np.floor(WEIGHT_SCALE * np.log(ratios)).astype(np.int64)


def compute_importance_weights(
    documents: DataFrame, log_ratios: np.ndarray
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio) per row with an id."""

    def compute_weights(batches):
        for chunk in iter_chunks(batches):
            unigrams, bigrams = extract_hashed_features(chunk["text"], len(log_ratios))
            totals = sum(
                np.diff(lengths_to_offsets(log_ratios[buckets])[offsets])
                for buckets, offsets in (unigrams, bigrams)
            )
            n_words = np.diff(unigrams.bounds).astype(np.int64)
            n_features = n_words + np.diff(bigrams.bounds)
            columns = {
                "n_words": n_words,
                "n_features": n_features,
                "weight": totals // np.maximum(n_features, 1),
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    return select_document_texts(documents).mapInArrow(
        compute_weights, "doc_id long, n_words long, n_features long, weight long"
    )


def sample_by_importance(
    documents: DataFrame,
    target: DataFrame,
    share: float,
    seed: int = 0,
    min_words: int = MIN_WORDS,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Sample ``share`` (rounded down) of the documents with at least ``min_words``, favouring those like ``target``.

    Returns one row per input row with a non-null id: the columns of ``compute_importance_weights``, ``score``, and
    ``rank``, the 1-based sampling order or null if the row was not sampled. Ties are broken by the smaller id.

    Texts are never truncated or shuffled. A text that is null or has no words has no features and weight 0. Rows with
    a null id only contribute to the corpus statistics. Duplicate rows are counted and ranked separately. An empty
    target is treated as a uniform distribution, empty input returns no rows, and extra columns are ignored.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share lies between 0 and 1")
    weights = compute_importance_weights(
        documents, compute_log_ratios(documents, target, n_buckets)
    )
    scored = stage(
        weights.withColumn("score", F.col("weight") + _gumbel_noise(seed)),
        "importance-scores",
    )
    is_eligible = F.col("n_words") >= min_words
    sample_size = int(Fraction(str(share)) * scored.where(is_eligible).count())
    # Noise spreads even identical texts over thousands of scores, and the log scale bounds the score cardinality.
    ranked = with_prefix_sums(
        scored.where(is_eligible),
        {"rank": F.lit(1)},
        -F.col("score"),
        ["doc_id", "n_features"],
    )
    sampled = ranked.withColumn(
        "rank", F.when(F.col("rank") < sample_size, F.col("rank") + 1)
    )
    return scored.where(~is_eligible).unionByName(sampled, allowMissingColumns=True)


def resample(
    documents: DataFrame, target: DataFrame, share: float, **sample_kwargs: int
) -> DataFrame:
    """Filter to the ids that ``sample_by_importance`` selects, keeping all columns and every row with such an id."""
    sampled_ids = (
        sample_by_importance(documents, target, share, **sample_kwargs)
        .where("rank IS NOT NULL")
        .select("doc_id")
    )
    return documents.join(stage(sampled_ids, "drawn-documents"), "doc_id", "left_semi")


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise derived only from the seed and ``doc_id``, so task retries are deterministic."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-WEIGHT_SCALE * F.log(-F.log(uniform)))
