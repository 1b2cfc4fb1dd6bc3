"""Tests for the per-value cost of building a snapshot."""

import pyarrow.parquet as pq
import pytest

from tests import fleet
from tests.plans import get_plan
from wellcycle.schema import FEATURES
from wellcycle.sources import history
from wellcycle.sources.tables import read_table


def test_content_version_uses_codegen_and_covers_every_feature(
    spark, odd_folder, monkeypatch
):
    rows = fleet.with_row_ids([fleet.make_cycle("a", 0), fleet.make_cycle("a", 1)])
    variants = [
        rows,
        rows[::-1],
        *([rows[0] | {name: 0.125}, rows[1]] for name in (FEATURES[0], FEATURES[-1])),
    ]
    baseline, reordered, *modified = (
        history.compute_content_version(fleet.make_df(spark, "cycle_history", variant))
        for variant in variants
    )
    assert baseline == reordered and len({baseline, *modified}) == 3

    monkeypatch.setattr(
        history, "checksum", lambda df, exprs: get_plan(df.selectExpr(*exprs))
    )
    plan = history.compute_content_version(
        read_table(spark, odd_folder, "cycle_history")
    )
    assert (
        "* Project" in plan
        and "- Project" not in plan
        and all(f"coalesce({name}#" in plan for name in FEATURES)
    )
