"""Tests for incremental loads into a store: bounds, restarts, backfills and large files."""

import re
from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests import fleet
from wellcycle.plans import fit
from wellcycle.queries import extract as queries
from wellcycle.sources import landed
from wellcycle.sources.store import Store

START_DATE = date(2010, 1, 1)
WELLS = [{"wellbore_id": i, "uwi": uwi} for i, uwi in enumerate("abc")]


def make_fact(wellbore_id, cycle_index, day_offset, **readings):
    date_calc = datetime(2024, 1, 31) + timedelta(days=day_offset)
    return fleet.make_cycle("", cycle_index, **readings) | {
        "wellbore_id": wellbore_id,
        "date_calc": date_calc,
        "is_partial_cycle": 0,
    }


def test_three_incremental_loads_with_restart(spark, tmp_path):
    facts = [
        make_fact(0, 1, 1),
        make_fact(0, 2, 15),
        make_fact(0, 2, 15),
        make_fact(0, 3, 22),
        make_fact(0, 4, 29),
        make_fact(1, 1, 14),
        make_fact(1, 2, 28),
    ]
    folder = fleet.write_tables(tmp_path, {"wells": WELLS, "cycle_facts": facts})
    rows = sorted(queries.sync_history(spark, folder).collect())
    assert [row[1:7] for row in rows] == [
        ("a", START_DATE, False, 3, 2, 2),
        ("b", START_DATE, False, 1, 1, 1),
        ("c", START_DATE, False, 0, 0, 0),
        ("a", date(2024, 2, 13), False, 3, 1, 3),
        ("b", date(2024, 2, 13), False, 1, 0, 1),
        ("c", START_DATE, False, 0, 0, 0),
        ("a", date(2024, 2, 20), True, 2, 1, 4),
        ("b", date(2024, 2, 13), False, 2, 1, 2),
        ("c", START_DATE, False, 0, 0, 0),
    ]


def make_facts_df(spark, n_wellbores):
    """Return a DataFrame with one old and one recent fact row per wellbore."""
    date_calc_expr = "explode(array(TIMESTAMP_NTZ'2015-01-01', TIMESTAMP_NTZ'2024-02-28')) AS date_calc"
    columns = (
        "id AS wellbore_id",
        date_calc_expr,
        "0 AS is_partial_cycle",
        "1D AS percent_cl_end_flow",
    )
    return spark.range(n_wellbores).selectExpr(*columns)


def test_second_load_appends_cycles_and_retry_is_idempotent(spark, tmp_path):
    history = Store(spark, str(tmp_path)).history
    for uwi in "abb":
        history.load(
            fleet.make_df(spark, "cycle_history", [fleet.make_cycle(uwi, 1)] * 2)
        )
    assert sorted(uwi for (uwi,) in history.read().select("uwi").collect()) == list(
        "aabb"
    )


def test_preserves_line_numbers_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 8192})
    # Simulate corruption: a malformed row in one file and a bad header in the other.
    text = fleet.csv_text(
        (fleet.make_cycle("w", i) for i in range(200)), "\r\n"
    ).replace(",150,", ",x,")
    (tmp_path / "a b.csv").write_bytes(text.encode())
    (tmp_path / "other.csv").write_bytes(text[1:].encode())
    files_df = landed.read_files(spark, str(tmp_path))
    assert files_df.select("split_start").distinct().count() > 5
    parsed_rows = (
        landed.parse_valid_lines(files_df).select("line_no", "cycle_index").collect()
    )
    assert sorted(parsed_rows) == [(i + 2, i) for i in range(200) if i != 150]
    audit_rows = sorted(row[1:] for row in landed.audit_files(files_df).collect())
    assert audit_rows == [
        ("a b", "accepted", 199, 1, 152),
        ("other", "bad_header", 0, 0, None),
    ]
