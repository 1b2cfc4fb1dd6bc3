"""Exact Jaccard similarity self-join on word shingles, and clustering of the resulting near-duplicates.

A-Z is lower-cased and words are split on ASCII whitespace. A document's set is its distinct runs of ``shingle_words``
words, or its whole word sequence if that is shorter. Shingles are compared by 64-bit hashes.

1. Identical sets are deduplicated, and sets with too many unique shingles to match any other are pruned. This removes
   most of a corpus and only requires counting a sample of the shingles.
2. Each remaining set is sorted rarest shingle first for prefix filtering: similar sets must share a prefix shingle.
3. Each prefix shingle is assigned to a leader, the smallest set id with that shingle in its prefix. A set is shuffled
   once per leader rather than once per shingle. The sets sent to a leader (its followers) form a block, which is
   hashed into splits of bounded size (the ``side`` column). A tile is a pair of splits.
4. Each tile is joined with set-relation skipping (``set_relations.Tile``).

Counting or listing the links in a large near-duplicate cluster requires every tile of its block. ``jaccard_components``
only needs the connected components, so it skips tiles whose sets are already known to be connected.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wellcycle.llm.batches import (
    lengths_to_offsets,
    iter_chunks,
    hash_shingles,
    split_words,
    unique_counts,
    hash_words,
)
from wellcycle.llm.components import connected_components
from wellcycle.llm.frames import select_document_texts, bitmap_prefilter, stage
from wellcycle.llm.set_relations import Tile
from wellcycle.scratch import scratch_scope

TILE_SHINGLES = 200_000
# When connecting a large cluster, work scales with the tile size and iterations with the depth of the tile tree.
FIRST_PASS_SHINGLES = 20_000
FAN_OUT = 64
# Fixed weight added to each set's shingle count, which bounds the number of tiny sets per tile.
SET_OVERHEAD = 100
# Schema of a set as a node in the similarity graph. Nodes sort by the set's smallest document id.
NODE_SCHEMA = "struct<doc_id: long, set_id: long>"


class _JoinIndex(NamedTuple):
    """Intermediate tables built before any sets are compared.

    Attributes:
        rows: every row with the size and digest of its shingle set.
        classes: every distinct set with its smallest document id and its number of copies.
        sets: the candidate sets that may match another, with their shared shingles.
        followers: per leader and set, the positions in the set's prefix that are assigned to that leader.
        crowded: the leaders whose block is too large for one tile, with its number of splits.
    """

    rows: DataFrame
    classes: DataFrame
    sets: DataFrame
    followers: DataFrame
    crowded: DataFrame


def jaccard_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Link documents with a Jaccard similarity of at least ``threshold`` and group them into connected components.

    Returns one row per input row with a non-null id: ``doc_id``; ``n_shingles``; ``component_id``, the smallest id in
    its component; ``n_links``, the number of other rows linked to it; and ``representative_id``, the smallest id with
    an identical set. Links are counted within each tile and never materialised.

    A null, empty or blank text has no shingles and no links. Texts are never truncated. Duplicate rows count as copies
    of each other, and rows with the same id but different texts are separate documents. The threshold is inclusive.
    Extra columns are not read, and empty input returns no rows.
    """
    ratio = _threshold_to_fraction(threshold, shingle_words)
    with scratch_scope(documents.sparkSession):
        index = _build_index(documents, shingle_words, ratio, tile_shingles)
        edges = _find_tile_edges(_group_by_tile(index, _assign_all_tiles(index)), ratio)
        roots = connected_components(edges.select("node", "root")).selectExpr(
            "node.set_id", "root.doc_id AS root"
        )
        degrees = edges.groupBy(F.col("node.set_id").alias("set_id")).agg(
            F.sum("n_links").alias("n_links")
        )
        linked = index.classes.join(degrees, "set_id", "left").join(
            roots, "set_id", "left"
        )
        linked = linked.selectExpr(
            "digest",
            "doc_id AS first",
            "root",
            "copies - 1 + zeroifnull(n_links) AS n_links",
        )
        groups = index.rows.join(
            stage(linked.where("n_links > 0"), "linked-sets"), "digest", "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "first", "doc_id").alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("first", "doc_id").alias("representative_id"),
        )
        return stage(groups, "jaccard-groups", outlive_scope=True)


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the same ``doc_id``, ``n_shingles`` and ``component_id`` as ``jaccard_groups``, including edge cases.

    The first pass joins each small split of a block with itself and its parent in a tree, which connects a large
    near-duplicate cluster. The second joins the outliers, the sets outside the block's largest component, with each
    other and with that component. Only pairs already in the same component are skipped, so a block costs its size
    times its number of outliers.
    """
    ratio = _threshold_to_fraction(threshold, shingle_words)
    with scratch_scope(documents.sparkSession):
        index = _build_index(
            documents, shingle_words, ratio, min(tile_shingles, FIRST_PASS_SHINGLES)
        )
        roots = connected_components(
            _find_tile_edges(
                _group_by_tile(index, _assign_tree_tiles(index)), ratio
            ).drop("n_links")
        )
        if not (
            assignments := _assign_remaining_tiles(index, roots, tile_shingles)
        ).isEmpty():
            roots = connected_components(
                roots.union(
                    _find_tile_edges(_group_by_tile(index, assignments), ratio).drop(
                        "n_links"
                    )
                )
            )
        linked = index.classes.join(
            roots.selectExpr("node.set_id", "root.doc_id AS root"), "set_id", "left"
        )
        linked = linked.where("copies > 1 OR root IS NOT NULL").selectExpr(
            "digest", "coalesce(root, doc_id) AS root"
        )
        members = index.rows.join(stage(linked, "linked-sets"), "digest", "left")
        components = members.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(root, doc_id) AS component_id"
        )
        return stage(components, "jaccard-components", outlive_scope=True)


def jaccard_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each pair of distinct sets linked by ``jaccard_groups`` once, identified by their representative ids.

    The columns are ``doc_a``, ``doc_b`` (``doc_a <= doc_b``), ``n_shared`` and ``jaccard``.
    """
    ratio = _threshold_to_fraction(threshold, shingle_words)

    def find_pairs(key: tuple[pa.Scalar, ...], sets: pa.Table) -> pa.Table:
        tile = Tile(sets, ratio, two_sided=key[1] != key[2])
        matches = [np.stack(np.broadcast_arrays(*link)) for link in tile.links()]
        left, right, n_shared = np.hstack([np.empty((3, 0), np.int64), *matches])
        doc_ids = tile.sets["doc_id"].to_numpy()
        union_sizes = tile.sizes[left] + tile.sizes[right] - n_shared
        doc_a, doc_b = np.sort([doc_ids[left], doc_ids[right]], axis=0)
        return pa.table(
            {
                "doc_a": doc_a,
                "doc_b": doc_b,
                "n_shared": n_shared,
                "jaccard": n_shared / union_sizes,
            }
        )

    with scratch_scope(documents.sparkSession):
        index = _build_index(documents, shingle_words, ratio, tile_shingles)
        tiles = _group_by_tile(index, _assign_all_tiles(index))
        pairs = tiles.applyInArrow(
            find_pairs, "doc_a long, doc_b long, n_shared long, jaccard double"
        )
        return stage(pairs, "jaccard-pairs", outlive_scope=True)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component of ``jaccard_components``, the one with the smallest id, with all its columns."""
    components = jaccard_components(documents, shingle_words, threshold)
    representatives = documents.join(
        components.where("doc_id = component_id").select("doc_id"),
        "doc_id",
        "left_semi",
    )
    return representatives.dropDuplicates(["doc_id"])


def _threshold_to_fraction(threshold: float, shingle_words: int) -> Fraction:
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < ratio <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    return ratio


def _min_overlap(ratio: Fraction) -> Column:
    """Return ``ceil(ratio * size)`` using integer arithmetic."""
    return F.expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words)
    shingles = hash_shingles(word_hashes, shingle_words)
    offsets = words.bounds.tolist()
    return [
        (
            unique_counts(shingles[start : end - shingle_words + 1])[0]
            if end - start >= shingle_words
            else _whole_text_shingle(word_hashes[start:end])
        )
        for start, end in zip(offsets, offsets[1:])
    ]


def _whole_text_shingle(word_hashes: np.ndarray) -> np.ndarray:
    return hash_shingles(word_hashes, max(len(word_hashes), 1))


def _to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(shingles) for shingles in sets]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))


def _hash_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )


def _build_index(
    documents: DataFrame, shingle_words: int, ratio: Fraction, tile_shingles: int
) -> _JoinIndex:
    texts = select_document_texts(documents)
    rows = stage(_summarize_sets(texts, shingle_words, ratio), "shingle-samples")
    distinct_sets = rows.where("size > 0").groupBy("digest", "size")
    distinct_sets = distinct_sets.agg(
        F.min("row").alias("set_id"),
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
    )
    distinct_sets = stage(distinct_sets, "distinct-sets")
    candidates = stage(_filter_candidates(rows, distinct_sets, ratio), "contenders")
    sets = stage(
        _sort_shingles_by_frequency(
            _build_postings(texts, candidates, shingle_words), candidates, ratio
        ),
        "ordered-sets",
    )
    followers = stage(_assign_leaders(sets, ratio), "followers")
    split_counts = followers.groupBy("leader").agg(
        _num_splits(F.sum("weight"), F.count("*"), tile_shingles).alias("n_sides")
    )
    return _JoinIndex(
        rows,
        distinct_sets,
        sets,
        followers,
        stage(split_counts.where("n_sides > 1"), "crowded-leaders"),
    )


def _group_by_tile(index: _JoinIndex, assignments: DataFrame) -> GroupedData:
    return assignments.join(index.sets, "set_id").groupBy(
        "leader", "first_side", "second_side"
    )


def _find_tile_edges(tiles: GroupedData, ratio: Fraction) -> DataFrame:
    """Return a row per tile and linked set: its ``node``, and its component ``root`` and ``n_links`` in that tile."""

    def find_local_components(key: tuple[pa.Scalar, ...], sets: pa.Table) -> pa.Table:
        tile = Tile(sets, ratio, two_sided=key[1] != key[2])
        copies = tile.sets["copies"].to_numpy()
        nodes = tile.sets.select(["doc_id", "set_id"]).to_struct_array()
        id_order = np.lexsort(
            (tile.sets["set_id"].to_numpy(), tile.sets["doc_id"].to_numpy())
        )
        roots = id_order.argsort()
        n_links = np.zeros(len(id_order), np.int64)
        for probe, matches, _ in tile.links():
            n_links[probe] += copies[matches].sum()
            n_links[matches] += copies[probe]
            if (roots[matches] != roots[probe]).any():
                roots_to_merge = np.append(roots[matches], roots[probe])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table(
            {"node": nodes, "root": nodes.take(id_order[roots]), "n_links": n_links}
        ).filter(n_links > 0)

    return stage(
        tiles.applyInArrow(
            find_local_components,
            f"node {NODE_SCHEMA}, root {NODE_SCHEMA}, n_links long",
        ),
        "tile-links",
    )


def _summarize_sets(texts: DataFrame, shingle_words: int, ratio: Fraction) -> DataFrame:
    """Return each row's set size and digest, and a sample of its shingles: those with a hash up to a cutoff.

    The sample is two thirds larger than the number of shingles a similar set may lack, which is nearly always enough
    to prune a unique text.
    """
    max_hash = np.uint64(
        min((1 - ratio) * Fraction(5, 3) + Fraction(1, 100), 1) * (2**64 - 1) // 1
    )

    def summarize_partition(batches):
        for chunk in iter_chunks(batches):
            sets = _shingle_sets(chunk["text"], shingle_words)
            sample = _to_list_array(
                [
                    shingles[: shingles.searchsorted(max_hash, "right")]
                    for shingles in sets
                ]
            )
            sizes = [len(shingles) for shingles in sets]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": sizes,
                    "digest": _hash_sets(sets),
                    "sample": sample,
                }
            )

    summaries = texts.mapInArrow(
        summarize_partition, "doc_id long, size long, digest binary, sample array<long>"
    )
    return summaries.withColumn("row", F.monotonically_increasing_id())


def _filter_candidates(
    rows: DataFrame, distinct_sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Drop sets whose sample already contains too many unique shingles to reach the threshold."""
    by_shingle = rows.select("row", F.explode("sample").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("row").alias("set_id"), F.count("*").alias("holders")
    ).where("holders = 1")
    with_counts = distinct_sets.join(
        unique_shingles.groupBy("set_id").count(), "set_id", "left"
    )
    return with_counts.where(
        F.col("size") - F.zeroifnull("count") >= _min_overlap(ratio)
    ).drop("count")


def _build_postings(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Return a (``set_id``, ``shingle``) row for every shingle of every candidate set."""

    def compute_shingles(batches):
        for chunk in iter_chunks(batches):
            sets = _shingle_sets(chunk["text"], shingle_words)
            digest_matches = pc.equal(
                _hash_sets(sets), chunk["digest"].cast(pa.binary())
            )
            yield pa.record_batch(
                {"set_id": chunk["set_id"], "shingles": _to_list_array(sets)}
            ).filter(digest_matches)

    candidate_texts = bitmap_prefilter(texts, candidates, "doc_id").join(
        candidates.select("doc_id", "set_id", "digest"), "doc_id"
    )
    sets = stage(
        candidate_texts.distinct().mapInArrow(
            compute_shingles, "set_id long, shingles array<long>"
        ),
        "shingle-sets",
    )
    return sets.select("set_id", F.explode("shingles").alias("shingle"))


def _sort_shingles_by_frequency(
    postings: DataFrame, candidates: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the candidates with enough shared ``shingles``, with those shingles sorted by ascending frequency."""
    frequencies = stage(
        postings.groupBy("shingle").count().where("count > 1"), "shingle-frequencies"
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    shared_shingles = (
        postings.join(frequencies, "shingle")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(sorted_shingles.alias("shingles"))
    )
    return (
        candidates.drop("digest")
        .join(shared_shingles, "set_id")
        .where(F.size("shingles") >= _min_overlap(ratio))
    )


def _assign_leaders(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return a row per leader and set, with the set's ``weight`` and that leader's prefix positions (``charge``)."""
    n_shared = F.size("shingles")
    prefix = F.slice("shingles", 1, (n_shared - _min_overlap(ratio) + 1).cast("int"))
    # The smaller set of a pair needs a larger overlap, so a shorter prefix is enough to index it.
    last_indexed = (n_shared - _min_overlap(2 * ratio / (1 + ratio))).alias(
        "last_indexed"
    )
    postings = sets.select(
        "set_id",
        (n_shared + SET_OVERHEAD).alias("weight"),
        last_indexed,
        prefix.alias("prefix"),
    )
    postings = postings.select(
        "set_id",
        "weight",
        "last_indexed",
        F.posexplode("prefix").alias("place", "shingle"),
    )
    can_pair = (F.count("*") > 1) & F.max(F.col("place") <= F.col("last_indexed"))
    leaders = postings.groupBy("shingle").agg(
        F.min("set_id").alias("leader"), can_pair.alias("can_pair")
    )
    leaders = stage(leaders.where("can_pair").drop("can_pair"), "leaders")
    followers = postings.join(leaders, "shingle").groupBy("leader", "set_id", "weight")
    return followers.agg(F.collect_list("place").alias("charge"))


def _num_splits(weight: Column, n_sets: Column, tile_shingles: int) -> Column:
    return F.least(F.ceil(weight / tile_shingles), n_sets)


def _split_id(n_splits_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), n_splits_col)


def _with_splits(index: _JoinIndex) -> DataFrame:
    with_split_counts = index.followers.join(index.crowded, "leader", "left").fillna(
        {"n_sides": 1}
    )
    return with_split_counts.withColumn("side", _split_id("n_sides"))


def _assign_all_tiles(index: _JoinIndex) -> DataFrame:
    """Pair each split with every split in its block, including itself."""
    return _replicate_to_tiles(_with_splits(index), F.expr("sequence(0, n_sides - 1)"))


def _assign_tree_tiles(index: _JoinIndex) -> DataFrame:
    """Pair each split with itself and its neighbours in a tree of the block's splits: about three tiles per set."""
    first_child = f"{FAN_OUT} * side"
    last_child = f"least({FAN_OUT} * (side + 1), n_sides) - 1"
    children = (
        f"IF({first_child} < n_sides, sequence({first_child}, {last_child}), array())"
    )
    return _replicate_to_tiles(
        _with_splits(index),
        F.expr(f"array_union(array(side, side DIV {FAN_OUT}), {children})"),
    )


def _assign_remaining_tiles(
    index: _JoinIndex, roots: DataFrame, tile_shingles: int
) -> DataFrame:
    """Assign tiles for pairs ``_assign_tree_tiles`` may have missed, except within a block's largest component."""
    # With only two splits, the tree pass has already compared every pair.
    members = index.followers.join(
        index.crowded.where("n_sides > 2"), "leader", "left_semi"
    )
    members = members.join(
        roots.selectExpr("node.set_id", "root.set_id AS root"), "set_id", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "set_id"))
    components = members.groupBy("leader", "root").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n_sets")
    )
    totals = (F.sum(name).alias(name) for name in ("weight", "n_sets"))
    blocks = components.groupBy("leader").agg(
        F.max(F.struct("weight", "n_sets", "root")).alias("core"), *totals
    )
    blocks = blocks.where("n_sets > core.n_sets").select(
        "leader",
        F.col("core.root").alias("core_root"),
        _num_splits(F.col("core.weight"), F.col("core.n_sets"), tile_shingles).alias(
            "core_sides"
        ),
        _num_splits(
            F.expr("weight - core.weight"),
            F.expr("n_sets - core.n_sets"),
            tile_shingles,
        ).alias("stray_sides"),
    )
    core_split = F.col("stray_sides") + _split_id("core_sides")
    split = F.when(F.expr("root = core_root"), core_split).otherwise(
        _split_id("stray_sides")
    )
    followers = members.join(stage(blocks, "crowds"), "leader").withColumn(
        "side", split
    )
    return _replicate_to_tiles(
        followers,
        F.expr("sequence(0, stray_sides + if(root = core_root, 0, core_sides) - 1)"),
    )


def _replicate_to_tiles(followers: DataFrame, paired_splits: Column) -> DataFrame:
    """Replicate each follower to every tile that pairs its own split (``side``) with one of ``paired_splits``."""
    assignments = followers.withColumn("facing", F.explode(paired_splits)).select(
        "leader",
        F.least("side", "facing").alias("first_side"),
        F.greatest("side", "facing").alias("second_side"),
        "set_id",
        "side",
        "charge",
    )
    return stage(assignments, "seats")
