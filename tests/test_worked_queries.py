"""End-to-end query tests on small tables with hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests import fleet
from wellcycle.models.response import ResponseModel, Term
from wellcycle.operators import merge, report
from wellcycle.queries import extract, ingest, losses, policy, snapshots, steps


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: sorted(
        query(spark, fleet.write_tables(tmp_path, tables)).collect()
    )


def test_rolling_statistics_across_block_boundaries(run, as_if_huge):
    cycles = [
        fleet.make_cycle(
            "w",
            i,
            plunger_speed=600.0 + i,
            well_vent_sec=1.0 * i,
            shutin_length=9.0 + i,
        )
        for i in range(450)
    ]
    rows = run(policy.rolling_well_stats, cycle_history=cycles)
    assert rows[1][2:] == (None,) * 6 and (
        rows[2].recent_speed,
        rows[2].speed_floor,
        rows[2].shutin_std,
    ) == (602, 650, 0)
    for step in (199, 200, 398, 447):
        actual = (
            rows[step].recent_speed,
            rows[step].avg_vent_seconds,
            rows[step].shutin_std,
        )
        assert actual == pytest.approx(
            (590.5 + step, step - 100.5, math.sqrt((198**2 - 1) / 12))
        )


def test_batches_are_left_padded_and_counted(run):
    records = [
        fleet.make_record(i, f"w{i}", n) for i, n in enumerate((9, 1, 3, 2, 3, 2))
    ]
    rows = run(snapshots.left_pad_batches, sequence_records=records)
    expected_padded = [("train", 0, 3, pad) for pad in (2, 0, 1, 0)]
    assert [row[2:6] for row in rows] == [
        ("validation", 0, 9, 0),
        *expected_padded,
        ("train", 1, 2, 0),
    ]
    assert (
        rows[1].x == [[0] * 79] * 2 + records[1]["x"] and rows[1].y[:2] == [[0, 0]] * 2
    )
    earlier_records = [
        fleet.make_record(10 + i, uwi, 4, date(2020, 2, 1))
        for i, uwi in enumerate(("w0", "gone"))
    ]
    assert run(
        snapshots.snapshot_counts, sequence_records=records + earlier_records
    ) == [
        (date(2020, 2, 1), 2, 8, 1, 1, 1, 1, 2, 0, False),
        (date(2020, 3, 1), 6, 20, 5, 1, 2, 2, 5, 1, True),
    ]


def test_recommendations_are_joined_to_subsequent_outcomes(run):
    stored_cycles = [fleet.make_cycle("w", i) for i in range(6)] + [
        fleet.make_cycle("x", i, row_id=10 + i) for i in range(5)
    ]
    incoming_cycles = [
        fleet.make_cycle("w", i, gas_per_cycle=10.0, plunger_speed=80.0 * i)
        for i in range(4, 10)
    ]
    deltas = fleet.with_row_ids(
        [row | {"landed_at": fleet.START_TIME} for row in incoming_cycles * 2]
    )
    terms = [
        {"term_id": i, "outcome": name, "coefficient": 700.0}
        for i, name in enumerate(("rate", "speed"))
    ]
    assert run(
        policy.recommendation_outcomes,
        cycle_history=stored_cycles,
        cycle_deltas=deltas,
        response_terms=terms,
    ) == [
        ("w", 5, 5, 620, 2, 5, 5, 160, 680, 80, 1),
        ("x", 5, 5, 620, 0, None, None, None, None, None, 0),
    ]


def test_extract_audit_reports_join_fanout_of_complete_facts(run):
    overrides = [
        {},
        {"percent_cl_end_flow": fleet.NAN},
        {"percent_cl_end_flow": None},
        {"is_partial_cycle": None},
    ]
    facts = [
        fleet.make_cycle("", 0) | {"wellbore_id": 1, "is_partial_cycle": 0} | override
        for override in overrides
    ]
    wells = [{"wellbore_id": 1, "uwi": uwi} for uwi in ("a", "a", None)]
    sections = [{"wellbore_id": 1}] * 3
    audit_rows = run(
        extract.extract_audit,
        cycle_facts=facts,
        wells=wells,
        downhole_sections=sections,
    )
    assert audit_rows == [(1, 4, 1, 1, 2, 2, 3, 12)]


def test_artifact_catalog_distinguishes_latest_modified_from_last_by_name(run):
    modified_day_by_key = {
        "snapshots/2024-02-01_a-012-Records.bin": 9,
        "snapshots/2024-02-30_a.bin": 5,
        "Snapshots/x": 20,
    }
    listing = [
        {"object_key": key, "modified_at": datetime(2024, 2, day), "size_bytes": 1}
        for key, day in modified_day_by_key.items()
    ]
    assert [
        row[2:] for row in run(extract.artifact_catalog, stored_objects=listing)
    ] == [
        (date(2024, 2, 1), 12, None, datetime(2024, 2, 9), False, True),
        (None, None, None, datetime(2024, 2, 5), True, False),
    ]


def test_feature_catalog_indexes_headers_by_position(run):
    files = [
        fleet.make_landed_file(1, "a,b,c,d,GAS_PER_DAY,x\r\n1"),
        fleet.make_landed_file(2, "\0a,b,c,d,gas_per_day"),
    ]
    assert run(ingest.feature_catalog, landed_files=files) == [
        (0, "gas_per_day", 2, True),
        (1, "x", 1, False),
    ]


def test_conflicts_compare_against_oldest_duplicate_unless_any_duplicate_matches(spark):
    stored_df = fleet.make_df(
        spark,
        "cycle_history",
        fleet.with_row_ids([fleet.make_cycle("w", 0, avg_bhp=v) for v in (1.0, 2.0)]),
    )
    delta_df = fleet.make_df(
        spark,
        "cycle_deltas",
        fleet.with_row_ids([fleet.make_cycle("w", 0, avg_bhp=v) for v in (2.0, None)]),
    )
    assert merge.find_overlap_conflicts(delta_df, stored_df).collect() == [
        (1, "avg_bhp", "w", fleet.START_TIME, 0, 1.0, None)
    ]


def test_fleet_totals(spark):
    wells_df = spark.sql(
        "SELECT 100D AS pred_rate, explode(array(3D, 2D, 0D, -1D)) AS rate_gain"
    )
    assert report.summarize_fleet_gain(wells_df).collect() == [(4, 400, 4, 2, 1, 5)]


def test_large_response_model_sums_all_terms(spark):
    terms = [
        {"term_id": i, "outcome": "rate", "input_a": "ctl_open", "coefficient": 0.5}
        for i in range(30_000)
    ]
    assert ResponseModel.from_table(
        fleet.make_df(spark, "response_terms", terms)
    ).terms == (
        Term("rate", ("ctl_open",), 15_000),
    )


def make_fact(wellbore_id, cycle_index, calculated_at, partial=0):
    return fleet.make_cycle("", cycle_index) | {
        "wellbore_id": wellbore_id,
        "date_calc": calculated_at,
        "is_partial_cycle": partial,
    }


def make_object_listing(*keys):
    return [
        {"object_key": key, "modified_at": datetime(2024, 2, 20, 15), "size_bytes": 1}
        for key in keys
    ]


def test_cycle_is_missed_if_last_calculated_before_overlap_window(run):
    cycle_calc_days = [(1, 1), (2, 1), (2, 5), (3, 1), (3, 13)]
    facts = [
        make_fact(wellbore_id, index, datetime(2024, 2, day))
        for index, day in cycle_calc_days
        for wellbore_id in (0, 1)
    ]
    facts += [
        make_fact(0, 4, datetime(2009, 12, 31)),
        make_fact(0, 5, datetime(2024, 2, 1), partial=1),
    ]
    wells = [
        {"wellbore_id": wellbore_id, "uwi": uwi}
        for wellbore_id, uwi in ((0, "a"), (0, "a"), (1, "never loaded"))
    ]
    stored_tables = {
        "stored_objects": make_object_listing("history/a.csv"),
        "cycle_history": [fleet.make_cycle("a", 1)],
    }
    assert run(
        extract.missed_cycles, cycle_facts=facts, wells=wells, **stored_tables
    ) == [
        (
            "a",
            fleet.START_TIME + timedelta(hours=2),
            2,
            datetime(2024, 2, 5),
            date(2024, 2, 13),
        )
    ]


def test_resume_extract_skips_only_landed_wells_with_ten_character_uwi(run):
    wells = [
        {"wellbore_id": i, "uwi": uwi}
        for i, uwi in enumerate(("0000000001", "short", "0000000003", None))
    ]
    facts = [
        make_fact(wellbore_id, index, datetime(2024, 2, 1))
        for wellbore_id in (0, 1, 3)
        for index in (0, 2, 2)
    ]
    landed_objects = make_object_listing(
        "landing/0000000001.csv", "landing/short.csv", "landing/old/0000000003.csv"
    )
    assert run(
        extract.resume_extract,
        cycle_facts=facts,
        wells=wells,
        stored_objects=landed_objects,
    ) == [
        ("0000000001", "skipped", 0, None, None),
        ("0000000003", "no_data", 0, None, None),
        ("short", "pulled", 3, fleet.START_TIME, fleet.START_TIME + timedelta(hours=2)),
    ]


def test_epochs_are_deduplicated_and_numbered_across_restarts(run):
    epochs = [
        {
            "model_name": "m",
            "run_id": run_id,
            "epoch": epoch,
            "loss": 10.0 - i,
            "val_mcf_metric": 0.5 * i,
        }
        | {"logged_at": datetime(2024, 3, 1, 5, 30 - i, 30)}
        for i, (run_id, epoch) in enumerate(
            [(7, 0), (7, 1), (7, 2), (7, 3), (9, 0), (9, 1)]
        )
    ] * 2
    assert [
        (*row[1:4], row[-1])
        for row in run(losses.training_progress_report, loss_history=epochs)
    ] == [(i, run_id, 10 - i, 29.5) for i, run_id in enumerate((7, 7, 7, 9, 9), 1)]
    assert run(steps.history_freshness, loss_history=epochs) == [("m", 6, 29.5)]
    curves = run(losses.loss_curves, loss_history=epochs)
    assert len(curves) == 36
    assert [
        row[2:] for row in curves if row.epoch_no == 4 and row.metric_value is not None
    ] == [
        ("loss", "train", 6),
        ("mcf_metric", "validation", 2),
    ]


def test_backtest_takes_small_steps_for_small_gradients_and_clips_large_ones(run):
    term_values = [("rate", "ctl_close", 0.005), ("rate", "ctl_open", 3.0)]
    term_values += [("speed", None, 681.0), ("speed", "ctl_open", 1.0)]
    terms = [
        dict(zip(("term_id", "outcome", "input_a", "coefficient"), (i, *term)))
        for i, term in enumerate(term_values)
    ]
    (monthly_row,) = run(
        policy.policy_backtest,
        cycle_history=[fleet.make_cycle("w", i) for i in range(6)],
        response_terms=terms,
    )
    assert monthly_row[:3] == ("w", date(2023, 3, 1), 2) and monthly_row[
        3:
    ] == pytest.approx((24.01, 7, 13, 2, 0))
