"""Interleave corpus sources at target weights using Pfair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks, measured in documents or any other unit, such as tokens. A block covering
units ``[a, b)`` of a source with share ``w`` has release position ``floor(a / w)`` and deadline ``ceil(b / w)``, so a
partial block counts only for its actual size. Each position is assigned to the released block with the earliest
deadline, preempting another block if necessary. No deadline is missed, and in every prefix of the stream each source
deviates from its target share by less than one block, regardless of the number of sources or how small their weights are.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcycle.llm.frames import stage, with_prefix_sums
from wellcycle.llm.pfair import BLOCKS_PER_SEGMENT, PfairStream
from wellcycle.operators.ordering import Ordering

BLOCK_SIZE = 8
# Weights are scaled to integers at the decimal precision of a double, so all subsequent arithmetic is exact.
TOTAL_DIGITS = 15

Weights = Mapping[str | None, float] | DataFrame


def build_pfair_schedule(
    documents: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
    size: Column | None = None,
    stretch_blocks: int = BLOCKS_PER_SEGMENT,
) -> DataFrame:
    """Assign each document (``doc_id``, ``source``) a position in a stream that mixes sources according to ``weights``.

    Weights are relative document shares and need not be normalized. Pass either a DataFrame with one (``source``,
    ``weight``) row for each of any number of sources, where null is a source of its own, or a mapping, where the key
    ``None`` covers all unlisted sources combined, including null. Weighted sources with no documents are dropped and
    the remaining weights are renormalized. The stream is as long as possible without any source running out of data.

    If ``size`` is given, such as a token count, weights, blocks and positions are measured in that unit. Null sizes and
    sizes below 1 count as 1. Documents are never split: each is placed where its first unit is scheduled, so the
    one-block bound widens by the remaining units of any documents in progress.

    Returns one row per input row with a non-null id: ``doc_id``, ``source``, normalized ``weight``, ``selected`` and,
    for selected rows, ``block``, ``release``, ``deadline`` and ``position``. Deadline ties are broken by higher weight,
    then by source name. Duplicate rows each get their own position. Text and other columns are not read, and empty
    input returns no rows. ``stretch_blocks`` controls task size and does not affect the result.
    """
    if block_size < 1:
        raise ValueError("give a block size of 1 or more")
    rows, members = _resolve_mixture_members(
        _select_document_sizes(documents, size).withColumn(
            "lot", F.xxhash64("doc_id", F.lit(seed))
        ),
        weights,
    )
    total_weight, total_size, max_rows = (
        members.agg(F.sum("part"), F.sum("stock"), F.max("n_rows")).fillna(0).first()
    )
    max_length_sql = f"least({_cast_to_decimal('stock')} * {total_weight}, {_cast_to_decimal('part')} * {total_size}) DIV part"
    stream_length = (
        members.where("part > 0").agg(F.min(F.expr(max_length_sql))).first()[0] or 0
    )
    quota_sql = f"({_cast_to_decimal('part')} * {stream_length} + {max(total_weight - 1, 0)}) DIV {max(total_weight, 1)} AS quota"
    indexed_members = Ordering.plan(members, "part", ["member"]).number(members, "seat")
    indexed_members = stage(
        indexed_members.selectExpr("member", "part", "seat", quota_sql), "seats"
    )
    lanes = (
        indexed_members.where("part > 0")
        .groupBy("part", "quota")
        .agg(F.count("*").alias("n_seats"))
    )
    runs = PfairStream(total_weight, stream_length, block_size, stretch_blocks).runs(
        lanes
    )
    runs = runs.selectExpr(
        "*",
        "explode(sequence(offset DIV width, (offset + length - 1) DIV width)) AS seat",
    )
    # Materialize the runs; otherwise Spark estimates their size from the much smaller lanes table and broadcasts them.
    runs = stage(runs, "runs")

    # Use about sqrt(n) buckets for the largest source's n rows, which keeps both ranking phases small.
    bucket = F.shiftright("lot", 63 - max_rows.bit_length() // 2)
    ranked = with_prefix_sums(
        rows,
        {"rank": F.col("size")},
        bucket,
        ["lot", "doc_id", "source", "size"],
        ["member"],
    )
    run_offset_sql = f"run.seat * width + rank % {block_size} - offset"
    join_condition = (
        f"own.part = run.part AND own.seat = run.seat AND rank DIV {block_size} = block "
        f"AND rank < quota AND {run_offset_sql} BETWEEN 0 AND length - 1"
    )
    return (
        ranked.join(indexed_members, "member")
        .alias("own")
        .join(runs.alias("run"), F.expr(join_condition), "left")
        .selectExpr(
            "doc_id",
            "source",
            f"own.part / {max(total_weight, 1)} AS weight",
            "block",
            "release",
            "deadline",
            f"start + {run_offset_sql} AS position",
            "start IS NOT NULL AS selected",
        )
    )


def mix_sources(
    documents: DataFrame, weights: Weights, **schedule_options: int | Column
) -> DataFrame:
    """Return the rows selected by ``build_pfair_schedule``, with all their columns, in schedule order.

    Rows with the same id stay together at the earliest position assigned to any of them.
    """
    selected = build_pfair_schedule(documents, weights, **schedule_options).where(
        "selected"
    )
    positions = stage(
        selected.groupBy("doc_id").agg(F.min("position").alias("position")), "mixture"
    )
    packed = documents.select("doc_id", F.struct("*").alias("document"))
    return packed.join(positions, "doc_id").orderBy("position").select("document.*")


def compute_capped_weights(
    documents: DataFrame,
    max_share: float = 1 / 3,
    max_cut: float = 0.25,
    size: Column | None = None,
) -> DataFrame:
    """Compute default weights for a corpus without targets: each ``source``'s document count or total ``size``.

    A source that exceeds ``max_share`` of the corpus is downweighted to that share, assuming the rest is unchanged, but
    by no more than the fraction ``max_cut``. The mixture therefore keeps all other sources in full, and the cap does
    not depend on how the rest is split into sources. Null is treated as a source of its own.
    """
    if not (0 < max_share < 1 and 0 <= max_cut < 1):
        raise ValueError("the share and the cut lie between 0 and 1")
    source_sizes = stage(
        _select_document_sizes(documents, size)
        .groupBy("source")
        .agg(F.sum("size").alias("stock")),
        "stocks",
    )
    other_size = F.lit(source_sizes.agg(F.sum("stock")).first()[0] or 0) - F.col(
        "stock"
    )
    cap = F.greatest(
        F.bround(other_size * (max_share / (1 - max_share))),
        F.ceil(F.col("stock") * (1 - max_cut)),
    )
    return source_sizes.select(
        "source", F.least("stock", cap).cast("long").alias("weight")
    )


def _cast_to_decimal(int_expr: str) -> str:
    return f"CAST({int_expr} AS decimal(19))"


def _select_document_sizes(documents: DataFrame, size: Column | None) -> DataFrame:
    """Select ``doc_id``, ``source`` and ``size`` (at least 1) for rows with a non-null id."""
    size = F.lit(1) if size is None else F.greatest(size.cast("long"), F.lit(1))
    valid_documents = documents.where(F.col("doc_id").isNotNull())
    return valid_documents.select(
        "doc_id", F.col("source").cast("string"), size.alias("size")
    )


def _resolve_mixture_members(
    rows: DataFrame, weights: Weights
) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` with a non-null ``member`` key identifying the weight that applies, and a table of those members.

    Each member has an integer weight (``part``), a row count (``n_rows``) and a total size (``stock``).
    """
    member = F.coalesce(F.concat(F.lit("+"), "name"), F.lit("-")).alias("member")
    if isinstance(weights, DataFrame):
        weights_df = weights.select(
            F.col("source").cast("string").alias("name"), F.col("weight").cast("double")
        )
        rows = rows.withColumn("name", F.col("source"))
    else:
        weight_values = pa.array(
            [float(weight) for weight in weights.values()], pa.float64()
        )
        table = pa.table(
            {"name": pa.array(list(weights), pa.string()), "weight": weight_values}
        )
        weights_df = rows.sparkSession.createDataFrame(table)
        rows = rows.join(
            F.broadcast(weights_df.select("name")),
            F.col("source") == F.col("name"),
            "left",
        )
    is_valid = F.every(
        F.coalesce((F.col("weight") >= 0) & (F.col("weight") < math.inf), F.lit(False))
    )
    if (
        not weights_df.groupBy("name")
        .agg((is_valid & (F.count("*") == 1)).alias("sound"))
        .where("NOT sound")
        .isEmpty()
    ):
        raise ValueError(
            "give finite weights of 0 or more, and no more than one for a source"
        )

    rows = stage(rows.select("*", member).drop("name"), "sourced-rows")
    member_sizes = rows.groupBy("member").agg(
        F.sum("size").alias("stock"), F.count("*").alias("n_rows")
    )
    members = stage(
        member_sizes.join(weights_df.select(member, "weight"), "member", "left").fillna(
            {"weight": 0}
        ),
        "members",
    )
    magnitude = 10.0 ** math.ceil(
        math.log10(members.agg(F.sum("weight")).first()[0] or 1)
    )
    return rows, members.withColumn(
        "part", F.rint(F.col("weight") / magnitude * 10.0**TOTAL_DIGITS).cast("long")
    )
