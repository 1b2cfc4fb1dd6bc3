"""Builders for small test tables. All wells, names and files are synthetic, and many are deliberately malformed."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellcycle.models.network import HeadConfig, Network
from wellcycle.schema import (
    CSV_HEADER,
    FEATURES,
    INPUT_COLUMNS,
    LOSS_METRICS,
    TABLE_SCHEMAS,
)

NAN, INF = math.nan, math.inf
SMALL_HEADS = (HeadConfig(3, 6, 2), HeadConfig(2, 4, 1, block_l2=0.02))

# A few hours before the daylight saving time gap in America/Denver, so hourly cycles cross it.
START_TIME = datetime(2023, 3, 11, 20, 30)

WELL_IDS = ("0000000001", "0000000002", "0000000002 ", "1", "abcdefghij", "ABCDEFGHIJ")
WELL_IDS += ('a/b,"c"=%d', "ñandú 00007", "", "#9")
WELL_NAMES = (
    "Plain 1",
    'Say "B", East',
    " padded ",
    "Cañón №2",
    "",
    None,
    "back\\slash\\",
    '"',
    "x" * 600,
)
EDGE_CASE_VALUES = (
    None,
    None,
    None,
    NAN,
    INF,
    -INF,
    3e6,
    -9999.0,
    0.0,
    -0.0,
    1.0,
    0.5,
    1e-300,
)


def to_arrow(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_df(spark, table_name, rows):
    """Create a DataFrame with the named table's schema from a list of dicts. Missing columns are null."""
    return spark.createDataFrame(to_arrow(table_name, rows), TABLE_SCHEMAS[table_name])


def write_tables(folder, tables):
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow(name, tables.get(name, [])),
            f"{folder}/{name}.parquet",
            row_group_size=200,
        )
    return str(folder)


def make_cycle(uwi, index, **overrides):
    """Build a valid cycle row. Consecutive cycles of a well start one hour apart."""
    defaults = {
        "plunger_speed": 700.0,
        "shutin_length": 3600.0,
        "flow_length": 1800.0,
        "leaking_valve": 0.0,
    }
    id_fields = {
        "uwi": uwi,
        "well_name": "Test",
        "cycle_index": index,
        "start_time": START_TIME + timedelta(hours=index),
    }
    return (
        {"row_id": index}
        | id_fields
        | dict.fromkeys(FEATURES, 5.0)
        | defaults
        | overrides
    )


def with_row_ids(rows):
    return [row | {"row_id": i} for i, row in enumerate(rows)]


def make_noisy_cycle(rng, uwi, index, corruption_rate=0.02):
    row = make_cycle(
        uwi, index, **{name: round(rng.uniform(2, 120), 2) for name in FEATURES}
    )
    row |= {
        "well_name": rng.choice(WELL_NAMES),
        "plunger_speed": rng.uniform(550, 900),
        "shutin_length": float(rng.randrange(1200, 4000, 60)),
        "flow_length": float(rng.randrange(600, 3000, 60)),
        "gas_per_cycle": rng.uniform(2, 20),
        "leaking_valve": 0.0,
        "fdt": 44995 + index / 24,
    }
    return row | {
        name: rng.choice(EDGE_CASE_VALUES)
        for name in FEATURES
        if rng.random() < corruption_rate
    }


def to_csv_line(row):
    def format_field(value):
        text = "" if value is None or value != value else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    start_time = row["start_time"].replace(microsecond=0)
    return ",".join(
        map(
            format_field,
            (
                row["uwi"],
                row["well_name"],
                row["cycle_index"],
                start_time,
                *map(row.get, FEATURES),
            ),
        )
    )


def csv_text(rows, line_ending="\n"):
    return "".join(
        line + line_ending for line in (",".join(CSV_HEADER), *map(to_csv_line, rows))
    )


def make_landed_file(file_id, text, hours=0, path="landing/0000000001.csv"):
    return {
        "file_id": file_id,
        "file_path": path,
        "landed_at": START_TIME + timedelta(hours=hours),
        "csv_text": text,
    }


def make_record(record_id, uwi, num_steps, snapshot_date=date(2020, 3, 1)):
    """Build a valid sequence record whose labels are derived from its inputs, with some labels set to 0."""
    rng = np.random.default_rng(record_id)
    x = rng.normal(50, 10, (num_steps, len(INPUT_COLUMNS))).astype(np.float32)
    y = np.column_stack([2 * x[:, 0] + x[:, 77], 600 + 2 * x[:, 78]]) * (
        rng.random((num_steps, 2)) > 0.05
    )
    return {
        "record_id": record_id,
        "snapshot_date": snapshot_date,
        "uwi": uwi,
        "num_steps": num_steps,
        "x": x.tolist(),
        "y": y.tolist(),
    }


def make_random_network(heads=SMALL_HEADS, seed=1):
    """Build a network with every tensor perturbed from its initial value and predicted speeds near the speed floor."""
    network = Network.fresh(heads, seed)
    rng = np.random.default_rng(seed)
    perturbed = {
        name: values + rng.uniform(-0.1, 0.1, values.shape)
        for name, values in network.tensors.items()
    }
    input_stats = {
        "input/mean": rng.uniform(45, 55, 79),
        "input/variance": rng.uniform(80, 120, 79),
    }
    return network.with_tensors(
        perturbed | input_stats | {"rate/out/bias": 150, "speed/out/bias": 660}
    )


def _make_history(rng):
    cycle_counts = dict(zip(WELL_IDS, (330, 45, 30, 5, 4, 3, 28, 26, 25, 1)))
    rows = [
        make_noisy_cycle(rng, uwi, 2 * i, 0.02 if n > 5 else 0)
        for uwi, n in cycle_counts.items()
        for i in range(n)
    ]
    rows += [
        make_noisy_cycle(rng, f"77000000{w:02d}", i)
        for w in range(12)
        for i in range(rng.randrange(2, 9))
    ]
    rows += [
        make_noisy_cycle(rng, "no_leak_flag", i)
        | {"leaking_valve": None, "min_dp": NAN}
        for i in range(9)
    ]
    rows += [make_cycle("all_unusable", i, plunger_speed=0.0) for i in range(4)]
    rows += [
        make_cycle(WELL_IDS[1], 7) | dict.fromkeys(FEATURES),
        make_cycle(WELL_IDS[0], 9) | dict.fromkeys(FEATURES),
    ]
    rows += [make_noisy_cycle(rng, WELL_IDS[0], 101, 0) | {"max_dp": None}] * 150
    rows += [
        make_noisy_cycle(rng, WELL_IDS[1], i) | {"start_time": START_TIME}
        for i in (-3, 500, 501)
    ]
    rows += [
        make_noisy_cycle(rng, WELL_IDS[1], -i)
        | {"start_time": START_TIME + timedelta(microseconds=i)}
        for i in (5, 999_999)
    ]
    rng.shuffle(rows)
    return with_row_ids(rows)


def _make_deltas(rng, history):
    rows = [
        make_noisy_cycle(
            rng, rng.choice((*WELL_IDS, "new_well")), rng.randrange(-5, 100)
        )
        for _ in range(130)
    ]
    rows += [make_noisy_cycle(rng, WELL_IDS[0], i) for i in range(640, 690)]
    rows += [
        row | {"plunger_speed": rng.choice((0.0, 810.0))}
        for row in rng.sample(rows, 60)
    ]
    rows += rng.sample(history, 20) + [
        row | {"avg_bhp": rng.choice(EDGE_CASE_VALUES)}
        for row in rng.sample(history, 30)
    ]
    rows += [
        make_cycle("7700000001", 50, flow_length=1.0),
        make_cycle("7700000002", 50),
    ]
    rng.shuffle(rows)
    return with_row_ids(
        [
            row | {"landed_at": START_TIME + timedelta(days=rng.randrange(4))}
            for row in rows
        ]
    )


def _make_source_tables(rng):
    spud_dates = (
        "07-SEP-94",
        " 7-sep-49 ",
        "29-Feb-00",
        "29-FEB-50",
        "31-APR-01",
        "1994-09-07",
        None,
        "00-JAN-10",
    )
    spud_dates += ("07-SEP-94\n", "07-SEPT-94", "07-XXX-94", "\t07-SEP-94")
    uwis = (*WELL_IDS, None, "7700000001", "7700000002", "never_ran")
    wells = [
        {
            "wellbore_id": i,
            "uwi": uwi,
            "well_name": WELL_NAMES[i % len(WELL_NAMES)],
            "spud_date": spud_dates[i % len(spud_dates)],
        }
        for i, uwi in enumerate(uwis)
    ]
    wells += [
        wells[1],
        wells[0] | {"well_name": "Renamed"},
        wells[0] | {"wellbore_id": 20},
    ]
    sections = [
        {
            "wellbore_id": i,
            "casing_id": rng.choice((4.9, None)),
            "tubing_id": 2.4,
            "tubing_length_ft": rng.random(),
        }
        for i in (0, 0, 1, 3, 4, 7, 99)
    ]
    calc_times = [datetime(2024, 2, day) for day in (1, 12, 13, 14, 20, 28, 29, 29)]
    calc_times += [
        None,
        datetime(2024, 2, 29, 0, 0, 1),
        datetime(2009, 12, 31),
        datetime(2010, 1, 1),
    ]
    facts = [
        make_noisy_cycle(rng, None, rng.randrange(70))
        | {
            "wellbore_id": rng.choice((0, 0, 0, 0, 20, 55, *range(13))),
            "date_calc": rng.choice(calc_times),
            "is_partial_cycle": rng.choice((0, 0, 0, 0, 0, 0, 1, None)),
            "plunger_arrival_flag": rng.choice(
                ("Y", "Y", "Y", "Y", "N", "y", "Y ", None)
            ),
        }
        for _ in range(400)
    ]
    facts += facts[:10] + [
        row | {"start_time": row["start_time"] + timedelta(seconds=0.75)}
        for row in facts[10:30]
    ]
    return {"wells": wells, "downhole_sections": sections, "cycle_facts": facts}


def _make_object_listing():
    keys = [
        f"history/{uwi}.csv"
        for uwi in (*WELL_IDS[:2], WELL_IDS[4], *WELL_IDS[6:9], "old/0000000001")
    ]
    keys += [
        "landing/0000000002.csv",
        "landing/1.csv",
        f"landing/{WELL_IDS[6]}.csv",
        "landing/abcdefghij.CSV",
    ]
    keys += [
        "History/1.csv",
        "history/1.csv\n",
        "snapshots/",
        "snapshots/2021-02-30_a-12-Records.bin",
        "Models/x",
    ]
    keys += [
        "snapshots/x/2021-03-01_a-2-007-Records.-8-Records.",
        f"snapshots/2021-1-01-{'9' * 20}-Records.bin",
    ]
    keys += [
        "models/2020-02-29_0441_5-TrainableVars_é.bin",
        "models/z",
        "loss_curves/2021-01-01",
        "recommendations/a",
    ]
    rows = [
        {"object_key": key, "modified_at": datetime(2024, 2, 20, 9), "size_bytes": 5}
        for key in keys
    ]
    rows += [
        rows[0],
        rows[0] | {"size_bytes": 9},
        rows[0] | {"modified_at": datetime(2023, 1, 1), "size_bytes": 99},
    ]
    return [*rows, rows[2] | {"modified_at": datetime(2024, 4, 1)}]


def _files(rng, deltas):
    valid_fields = to_csv_line(make_cycle("0000000001", 3000)).split(",")
    replacements = [
        (0, ""),
        (0, '""'),
        (0, " 1 "),
        (1, 'a"b'),
        (1, '"open'),
        (1, '"a"b'),
        (1, '""'),
        (1, '"a,""b"""'),
    ]
    replacements += [
        (2, text)
        for text in ("", "1.0", " 1", "+7", "-7", '"8"', str(2**63), str(2**63 - 1))
    ]
    replacements += [
        (3, f"2023-{text}")
        for text in ("02-30 00:00:00", "3-01 00:00:00", "03-01 24:00:00", "03-01")
    ]
    replacements += [
        (3, "2023-03-12 02:30:00"),
        (3, "2023-03-01T00:00:00"),
        (3, "2023-03-01 23:59:60"),
    ]
    replacements += [
        (9, text)
        for text in (
            "nan",
            "Inf",
            "+inf",
            "1e",
            ".",
            "1d",
            " 1",
            "0x1",
            '"1,5"',
            "1,5",
            "١",
        )
    ]
    replacements += [
        (80, text)
        for text in ("", "-.5", "5.", "+1E-3", "1e999", '"2.5"', '""', "-inf")
    ]
    header = ",".join(CSV_HEADER)
    lines = [
        ",".join(
            text if i == field_index else field for i, field in enumerate(valid_fields)
        )
        for field_index, text in replacements
    ]
    texts = [
        csv_text(rng.sample(deltas, 40), rng.choice(("\n", "\r\n"))) for _ in range(8)
    ]
    texts += [
        "\n".join([header, *lines, "", " ", header, ",".join(valid_fields[:40])]),
        "\0\0" + texts[0],
        texts[1][:-1],
    ]
    texts += [texts[2].replace(header, header.lower()), header, header + "\r"]
    texts += [header[:-20] + "\n", "a,b\n", "\n" + header]
    texts += [
        header.replace("GAS_PER_DAY,PLUNGER_SPEED", "PLUNGER_SPEED, GAS_PER_DAY")
        + ",,MORE",
        "",
        "\0",
        None,
    ]
    rows = [make_landed_file(i, text, rng.randrange(3)) for i, text in enumerate(texts)]
    paths = (
        "landing/a.txt",
        "landing/a.CSV",
        "b.csv",
        "landing/.csv",
        "landing/x/c.csv.csv",
    )
    return rows + [
        make_landed_file(100 + i, texts[3], path=path) for i, path in enumerate(paths)
    ]


def _make_records(rng):
    rows = [
        make_record(100 + i, f"w{i}", n)
        for i, n in enumerate((1, 2, 3, 4, 25, 230, *rng.choices(range(5, 40), k=9)))
    ]
    valid_record = make_record(1, "", 3)
    x, y = valid_record["x"], valid_record["y"]
    corruptions = [
        {"x": None},
        {"y": None},
        {"x": [x[0], None, x[2]]},
        {"x": x[:2]},
        {"x": [x[0], x[1][1:], [*x[2], 1]]},
    ]
    corruptions += [
        {"num_steps": 0, "x": [], "y": []},
        {"num_steps": -1},
        {"num_steps": 2**62},
        {"y": [y[0], [1.0], y[2]]},
    ]
    corruptions += [
        {"x": [x[0], [invalid, *x[1][1:]], [invalid] * 79]}
        for invalid in (None, NAN, INF, -INF)
    ]
    corruptions += [{"y": [[NAN, None], *y[1:]]}]
    rows += [
        valid_record | {"record_id": 50 + 7 * i * 20, "uwi": f"bad{i}"} | corruption
        for i, corruption in enumerate(corruptions)
    ]
    rows += [
        make_record(10 + i, uwi, 4, date(2020, 1, 1))
        for i, uwi in enumerate(("w1", "w2", "gone", "bad0"))
    ]
    rows += [make_record(20, "w2", 2, date(2020, 1, 15)) | {"y": None}]
    rows += [
        make_record(30 + i, uwi, 4, date(2020, 2, 1))
        for i, uwi in enumerate(("w1", "w3", "W4"))
    ]
    rng.shuffle(rows)
    return rows


def _make_losses(rng):
    run_lengths_by_model = {
        "long": (50, 1, 30),
        "Long": (3,),
        "short ": (2, 2),
        "hopeless": (4,),
    }
    rows = []
    for model, run_lengths in run_lengths_by_model.items():
        values = (
            (None, NAN, INF, -INF)
            if model == "hopeless"
            else (None, NAN, -INF, *map(float, range(30)))
        )
        for run, n_epochs in enumerate(run_lengths):
            for epoch in range(n_epochs):
                logged_at = datetime(2024, 3, 1) + timedelta(
                    seconds=rng.uniform(-4e7, 1e5)
                )
                id_fields = {
                    "model_name": model,
                    "run_id": 10 * run - 5,
                    "epoch": epoch,
                    "logged_at": logged_at,
                }
                rows.append(
                    id_fields | {name: rng.choice(values) for name in LOSS_METRICS}
                )
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def terms(*rows):
    columns = ("outcome", "input_a", "input_b", "coefficient")
    return [dict(zip(columns, row), term_id=i) for i, row in enumerate(rows)]


RESPONSE_TERMS = terms(
    ("rate", None, None, 3.0),
    ("rate", None, "gas_per_day", 0.9),
    ("rate", "ctl_close", None, 0.31),
    ("rate", "ctl_close", None, 0.02),
    ("rate", "ctl_close", "ctl_close", -0.002),
    ("rate", "ctl_open", "ctl_close", 0.0001),
    ("rate", "fdt", "ctl_open", -2e-7),
    ("speed", "plunger_speed", None, 0.9),
    ("speed", "ctl_open", None, 1.1),
    ("speed", "fdt", "fdt", 1e-9),
    ("pressure", "ctl_open", None, 7.0),
)


def make_edge_case_tables():
    """Build tables that cover every kind of malformed data.

    The data is skewed: one well has most of the cycles, and a third of those are duplicates of a single cycle.
    """
    rng = random.Random(7)
    history = _make_history(rng)
    deltas = _make_deltas(rng, history)
    return _make_source_tables(rng) | {
        "cycle_history": history,
        "cycle_deltas": deltas,
        "stored_objects": _make_object_listing(),
        "landed_files": _files(rng, deltas),
        "sequence_records": _make_records(rng),
        "loss_history": _make_losses(rng),
        "response_terms": RESPONSE_TERMS,
    }
