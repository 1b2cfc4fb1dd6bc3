"""Detect benchmark items in training documents using size-partitioned MinHash containment search.

A short item has very low Jaccard similarity with a long document that contains it, so no single signature length suits
all pairs. As in LSH Ensemble (Zhu et al., VLDB 2016), documents and items are partitioned by size, here in powers of
two. The size bounds of two partitions convert the containment threshold to a Jaccard threshold, which determines how
many MinHash slots to compare. Pairs with enough matching slots become candidates and are verified against the actual
shingles. Only built-in DataFrame functions are used.

Signatures use one-permutation hashing: the leading bits of a hash select its slot, and each slot keeps its minimum.
Shorter signatures are therefore subsets of longer ones, so one signature per text covers all partitions. Each minimum
is stored with its ``gap``, its XOR with the next smaller hash, which identifies the signatures it belongs to.

Shingles shared by many items, such as a question template, would pair every document containing them with all of those
items. Items are therefore probed using only their rarer shingles, and signatures are sized for the remaining overlap.

Words are lowercased sequences of letters, marks and digits, so matching ignores punctuation and formatting.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcycle.llm.frames import (
    select_document_texts,
    semi_join,
    sanitized_text,
    bitmap_prefilter,
    stage,
)
from wellcycle.scratch import scratch_scope

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A shingle is considered frequent if it appears in more than this many items.
RARE_SHINGLE_MAX_FREQUENCY = 4
# Regardless of item length, a document containing the item matches it in a small multiple of this many slots.
TARGET_MATCHING_SLOTS = 128
HASH_BITS = 64
# An array holds fewer than 2 ** NUM_SIZE_PARTITIONS shingles.
NUM_SIZE_PARTITIONS = 31


def find_contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Find document-item pairs where the document contains at least ``threshold`` of the item's shingles.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``n_shared``, ``n_item_shingles`` and
    ``containment``. There are no false positives. The false negative probability is at most ``miss_rate``, with the
    worst case being an item exactly at the threshold.

    An item shorter than one shingle is matched as a single phrase. Null texts and texts without words match nothing,
    and long texts are never truncated. Duplicate rows in either input count once. A null ``item_id`` is preserved.
    Extra columns are ignored, and the result is empty if either input is empty.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and shingle_words >= 1):
        raise ValueError(
            "the threshold and the miss rate must lie between 0 and 1, and a shingle needs a word"
        )
    texts = select_document_texts(documents)
    with scratch_scope(documents.sparkSession):
        item_shingles = stage(
            _item_shingles(benchmark, shingle_words, threshold), "item-shingles"
        )
        item_index = stage(
            _item_signatures(_select_probes(item_shingles), threshold, miss_rate),
            "item-slots",
        )
        widths, max_extra_bits = item_index.agg(
            F.collect_set("width"), F.max("extra_bits")
        ).first()
        widths = sorted(widths) or [shingle_words]
        doc_slots = stage(
            bitmap_prefilter(
                _document_signatures(texts, widths, max_extra_bits or 0),
                item_index,
                "minimum",
            ),
            "document-slots",
        )
        match_counts = (
            _match_slots(doc_slots, item_index)
            .groupBy("doc_id", "item", "equal_slots")
            .count()
        )
        candidates = stage(
            match_counts.where("count >= equal_slots").select("doc_id", "item"),
            "candidates",
        )
        return stage(
            _verify_candidates(candidates, texts, item_shingles, widths),
            "contained-items",
            outlive_scope=True,
        )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, **search_options: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``containment`` for each row with a non-null ID.

    ``containment`` is 0 if no items match. ``search_options`` are passed to ``find_contained_items``.
    """
    matches = find_contained_items(documents, benchmark, **search_options).groupBy(
        "doc_id"
    )
    matches = matches.agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    report = (
        select_document_texts(documents)
        .select("doc_id")
        .join(matches, "doc_id", "left")
        .fillna(0)
    )
    return report.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "containment"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **search_options: float
) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null ID, preserving all columns."""
    contaminated_ids = find_contained_items(
        documents, benchmark, **search_options
    ).select("doc_id")
    return documents.where(F.col("doc_id").isNotNull()).join(
        contaminated_ids, "doc_id", "left_anti"
    )


def max_slot_load(n_shared: int, miss_rate: float) -> float:
    """Find the maximum shingles per slot with P(no shared shingle is a slot minimum) <= ``miss_rate``."""
    low, high = 0.0, float(n_shared)
    for _ in range(60):
        load = (low + high) / 2
        low, high = (
            (load, high)
            if (1 - _slot_min_probability(load)) ** n_shared <= miss_rate
            else (low, load)
        )
    return low


def _plan_slots(n_shared: int, threshold: float, miss_rate: float) -> tuple[int, float]:
    """For items requiring ``n_shared`` shared shingles, return the number of slot index bits to add to a document's
    size partition and the probability that a shared shingle is its slot's minimum.
    """
    load = min(max_slot_load(n_shared, miss_rate), n_shared / TARGET_MATCHING_SLOTS)
    # The union of a document and an item it contains has at most size / threshold shingles.
    extra_bits = math.ceil(-math.log2(max(threshold * load, 2.0**-HASH_BITS)))
    return extra_bits, _slot_min_probability(2.0**-extra_bits / threshold)


def _slot_min_probability(load: float) -> float:
    """Return the probability that a shingle is the minimum of its slot."""
    return -math.expm1(-load) / load


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0).alias("words")


def _shingles(width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` words in the ``words`` column."""
    words = F.col("words")
    start_words = F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))
    return F.transform(
        start_words,
        lambda word, i: combine(
            word, *(F.get(words, i + offset) for offset in range(1, width))
        ),
    )


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _hash_gap(previous_hash: Column) -> Column:
    """XOR ``minimum`` with the next smaller hash in the same text. All bits are set if there is no smaller hash."""
    return F.coalesce(F.col("minimum").bitwiseXOR(previous_hash), F.lit(-1))


def _is_slot_minimum(gap_col: str, extra_bits: Column | int) -> Column:
    """Check whether a hash is its slot's minimum, with slots indexed by ``size_partition`` + ``extra_bits`` bits."""
    unused_bits = F.greatest(HASH_BITS - F.col("size_partition") - extra_bits, F.lit(0))
    return F.call_function("shiftrightunsigned", F.col(gap_col), unused_bits) != 0


def _document_signatures(
    texts: DataFrame, widths: list[int], extra_bits: int
) -> DataFrame:
    """Return ``doc_id``, ``size_partition``, ``minimum`` and ``gap`` for each non-empty slot of each document."""
    hashes = F.sort_array(F.concat(*(_shingles(width, F.xxhash64) for width in widths)))
    doc_hashes = texts.select("doc_id", _words()).select(
        "doc_id", hashes.alias("hashes")
    )
    doc_hashes = doc_hashes.withColumn(
        "size_partition",
        F.ceil(F.log2(F.greatest(F.size("hashes"), F.lit(1)))).cast("int"),
    )
    adjacent_hashes = F.arrays_zip(
        "hashes", F.concat(F.array(F.lit(None).cast("long")), "hashes")
    )
    slots = doc_hashes.select(
        "doc_id",
        "size_partition",
        F.inline(adjacent_hashes).alias("minimum", "previous"),
    )
    slots = (
        slots.where("minimum IS NOT NULL")
        .withColumn("gap", _hash_gap(F.col("previous")))
        .drop("previous")
    )
    return slots.where(_is_slot_minimum("gap", extra_bits))


def _item_shingles(
    benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return one row per item and distinct shingle, with its hash (``minimum``) and required overlap (``needed``)."""
    items = benchmark.select("item_id", sanitized_text()).distinct()
    items = items.select(
        "item_id", F.monotonically_increasing_id().alias("item"), _words()
    )
    items = items.withColumn(
        "width", F.least(F.size("words"), F.lit(shingle_words))
    ).where("width > 0")
    starts = F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)
    # Join the words first: Spark deduplicates strings by hashing, but arrays by pairwise comparison.
    shingles = F.transform(
        starts, lambda start: _join_words(F.slice("words", start, "width"))
    )
    items = items.withColumn("runs", F.array_distinct(shingles))
    items_with_counts = items.select(
        "item",
        "item_id",
        "width",
        "runs",
        F.size("runs").cast("long").alias("n_item_shingles"),
    )
    min_overlap = F.greatest(
        F.ceil(F.col("n_item_shingles") * threshold - 1e-9), F.lit(1)
    )
    return items_with_counts.withColumn("shingle", F.explode_outer("runs")).select(
        "item",
        "item_id",
        "width",
        "n_item_shingles",
        min_overlap.alias("needed"),
        "shingle",
        F.xxhash64(F.split("shingle", " ")).alias("minimum"),
    )


def _select_probes(item_shingles: DataFrame) -> DataFrame:
    """Prune each item's frequent shingles and add ``needed_probes``, the overlap required among the remaining ones.

    The most frequent are pruned first. Enough are retained that any document reaching the threshold must contain one.
    """
    frequent_shingles = stage(
        item_shingles.groupBy("minimum")
        .count()
        .where(F.col("count") > RARE_SHINGLE_MAX_FREQUENCY),
        "common-wording",
    )
    item_window = Window.partitionBy("item")
    frequency_rank = F.row_number().over(
        item_window.orderBy(F.desc_nulls_last("count"), "minimum")
    )
    is_pruned = F.isnotnull("count") & (frequency_rank < F.col("needed"))
    ranked = (
        item_shingles.drop("shingle")
        .join(frequent_shingles, "minimum", "left")
        .withColumn("spent", is_pruned)
    )
    probes = ranked.withColumn(
        "needed_probes", F.col("needed") - F.count_if("spent").over(item_window)
    ).where("NOT spent")
    return probes.select("item", "width", "needed", "needed_probes", "minimum")


def _item_signatures(
    probes: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return the probes with ``item_gap``, their partition's ``extra_bits`` and the candidate cutoff ``equal_slots``.

    ``equal_slots`` is a high-probability lower bound on a true pair's matching slots, using the tighter of the
    Hoeffding and Chernoff bounds. Hoeffding is tighter for short items, where nearly every shingle is a slot minimum.
    """
    plans = [
        _plan_slots(1 << partition, threshold, miss_rate)
        for partition in range(NUM_SIZE_PARTITIONS)
    ]
    extra_bits, match_probability = (
        F.get(F.lit(list(values)), F.length(F.bin("needed_probes")) - 1)
        for values in zip(*plans)
    )
    expected_matches = F.col("needed_probes") * match_probability
    margin = F.sqrt(
        F.least(F.col("needed_probes") / 2, 2 * expected_matches) * -math.log(miss_rate)
    )
    return probes.select(
        "item",
        "width",
        "needed",
        "minimum",
        _hash_gap(
            F.lag("minimum").over(Window.partitionBy("item").orderBy("minimum"))
        ).alias("item_gap"),
        extra_bits.alias("extra_bits"),
        F.greatest(F.floor(expected_matches - margin), F.lit(1)).alias("equal_slots"),
    )


def _match_slots(doc_slots: DataFrame, item_index: DataFrame) -> DataFrame:
    """Return one row per matching slot between an item and a document large enough to contain it."""
    in_both_signatures = _is_slot_minimum(
        "gap", F.col("extra_bits")
    ) & _is_slot_minimum("item_gap", F.col("extra_bits"))
    return doc_slots.join(item_index, "minimum").where(
        F.expr("pow(2, size_partition) >= needed") & in_both_signatures
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, item_shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the candidates whose exact overlap, computed on shingle text rather than hashes, meets the threshold."""
    shingles = F.concat(*(_shingles(width, _join_words) for width in widths))
    candidate_docs = semi_join(texts, candidates, "doc_id").select("doc_id", _words())
    doc_shingles = bitmap_prefilter(
        candidate_docs.select("doc_id", F.explode(shingles).alias("shingle")),
        item_shingles,
        "shingle",
    )
    shared_shingles = candidates.join(item_shingles, "item").join(
        doc_shingles, ["doc_id", "shingle"], "left_semi"
    )
    overlaps = (
        shared_shingles.groupBy(
            "doc_id", "item", "item_id", "n_item_shingles", "needed"
        )
        .count()
        .where("count >= needed")
    )
    return overlaps.selectExpr(
        "doc_id",
        "item_id",
        "count AS n_shared",
        "n_item_shingles",
        "count / n_item_shingles AS containment",
    )
