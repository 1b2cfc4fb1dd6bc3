"""Naive reference implementations of the library's computations, processing one well and one step at a time."""

from collections import defaultdict

import numpy as np

from tests.compare import run_duckdb
from wellcycle.queries.examples_sql import BUILD_EXAMPLES, FILL_EMPTY_COLUMNS
from wellcycle.queries.snapshots_sql import RECORDS_CTE
from wellcycle.schema import FEATURES, INPUT_COLUMNS


def _norm(t, layer, v):
    return (
        t[f"{layer}/gamma"]
        * (v - t[f"{layer}/mean"])
        / np.sqrt(t[f"{layer}/variance"] + 0.001)
        + t[f"{layer}/beta"]
    )


def _dense(t, layer, v):
    return v @ t[f"{layer}/kernel"] + t[f"{layer}/bias"]


def _stable_sigmoid(v):
    return 1 / (1 + np.exp(-np.where(v.real < -700, -700, v)))


def _lstm_cell(t, head, z, h, c):
    i, f, g, o = np.split(
        _dense(t, f"{head}/lstm", z) + h @ t[f"{head}/lstm/recurrent"], 4, axis=-1
    )
    c = _stable_sigmoid(f) * c + _stable_sigmoid(i) * np.tanh(g)
    return _stable_sigmoid(o) * np.tanh(c), c


def _head_output(t, head, z, h):
    v = _dense(t, f"{head}/dense", np.concatenate([h, z], axis=-1))
    for block in sorted(
        {name.split("/")[1] for name in t if name.startswith(f"{head}/block")}
    ):
        residual = v
        for layer in (f"{head}/{block}/a", f"{head}/{block}/b"):
            residual = _norm(t, layer, _dense(t, layer, residual))
            residual = np.where(residual.real > 0, residual, 0.3 * residual)
        v = v + residual
    return _dense(t, f"{head}/out", v)[..., 0]


def _to_float64(tensors):
    return {
        name: values.astype(np.promote_types(values.dtype, float))
        for name, values in tensors.items()
    }


def _states(t, head, z):
    states = [np.zeros((2, len(t[f"{head}/lstm/recurrent"])))]
    for step in z:
        states.append(_lstm_cell(t, head, step, *states[-1]))
    return np.array(states)


def predictions(tensors, x):
    """Return the predicted rate and speed at every step of one sequence."""
    t = _to_float64(tensors)
    z = _norm(t, "input", np.array(x, float))
    return np.column_stack(
        [
            _head_output(t, head, z, _states(t, head, z)[1:, 0])
            for head in ("rate", "speed")
        ]
    )


def make_last_step_fn(tensors, x):
    """Return a function that maps the last step's inputs to its predictions and their complex-step derivatives."""
    t = _to_float64(tensors)
    prev_states = {
        head: _states(t, head, _norm(t, "input", np.array(x, float)))[-2]
        for head in ("rate", "speed")
    }

    def predict_with_gradients(inputs, input_indices):
        z = _norm(
            t, "input", inputs + 1e-30j * np.eye(len(INPUT_COLUMNS))[input_indices]
        )
        rate, speed = (
            _head_output(t, head, z, _lstm_cell(t, head, z, *state)[0])
            for head, state in prev_states.items()
        )
        return rate[0].real, speed[0].real, rate.imag * 1e30, speed.imag * 1e30

    return predict_with_gradients


def speed_floor(y):
    return min(max(0.99 * np.mean(np.array(y, float)[-22:-2, 1]), 650), 800)


def expected_report_row(tensors, uwi, x, y):
    """Return the expected settings report row for one sequence."""
    x = np.array(x, float)
    y = np.array(y, float)
    column_index = INPUT_COLUMNS.index
    last_step_fn = make_last_step_fn(tensors, x)
    inputs = x[-1].copy()
    min_speed = speed_floor(y)
    history = []
    for _ in range(5):
        rate, speed, d_rate, d_speed = last_step_fn(
            inputs, [77, 78, column_index("fdt")]
        )
        gradients = -d_rate - 2 * max(min_speed - speed, 0) * d_speed
        history.append((rate, speed, *inputs[77:]))
        inputs[77:] -= np.clip(100 * gradients[:2], -2, 2)
    (base_rate, base_speed, last_close, last_open), (
        rate,
        speed,
        suggested_close,
        suggested_open,
    ) = (history[0], history[-1])
    values = {
        "pred_rate": rate,
        "rate_gain": rate - base_rate,
        "rate_gain_vs_recent": rate - y[-22:-2, 0].mean(),
        "pred_speed": speed,
        "base_speed": base_speed,
        "recent_speed": y[-22:-2, 1].mean(),
        "suggested_close": suggested_close,
        "last_close": last_close,
        "diff_close": suggested_close - last_close,
        "suggested_open": suggested_open,
        "last_open": last_open,
        "diff_open": suggested_open - last_open,
        "avg_excess_off_time": x[-200:-2, column_index("fall_est_diff_mins")].mean(),
        "shutin_std": x[-200:-2, column_index("shutin_length")].std(),
        "avg_vent_seconds": x[-200:-2, column_index("well_vent_sec")].mean(),
        "dloss_dtime": gradients[2],
        "last_cycle_time": x[-1, column_index("fdt")],
        "policy_loss": max(min_speed - speed, 0) ** 2 - rate,
    }
    return {"uwi": uwi} | {name: float(value) for name, value in values.items()}


def errors(tensors, records):
    """Return the counts and mean squared errors over the records, masking out zero labels."""
    y = np.vstack([record["y"] for record in records])
    squared_errors = (
        np.where(
            y != 0,
            np.vstack([predictions(tensors, record["x"]) for record in records]) - y,
            0,
        )
        ** 2
    )
    n_rate, n_speed = map(int, (y != 0).sum(0))
    counts = {"n_wells": len(records), "n_rate": n_rate, "n_speed": n_speed}
    rate_sse, speed_sse = squared_errors.sum(0)
    pooled_mse = (rate_sse + speed_sse) / (n_rate + n_speed)
    return counts | {
        "rate_mse": rate_sse / n_rate,
        "speed_mse": speed_sse / n_speed,
        "pooled_mse": pooled_mse,
    }


def load_current_records(folder):
    """Return the valid records of the latest snapshot with their split, ordered by ``record_id``."""
    return run_duckdb(
        folder, f"WITH {RECORDS_CTE} SELECT * FROM current_split ORDER BY record_id"
    ).to_pylist()


def sequences(folder):
    """Return the input and label arrays of each well's examples, keyed by ``uwi``."""
    steps_by_well = defaultdict(list)
    for row in run_duckdb(
        folder, f"SELECT * FROM ({BUILD_EXAMPLES}) ORDER BY step"
    ).to_pylist():
        steps_by_well[row["uwi"]].append(
            [
                *row["features"],
                row["ctl_close"],
                row["ctl_open"],
                row["y_rate"],
                row["y_speed"],
            ]
        )
    return {
        uwi: np.hsplit(np.array(rows), [len(INPUT_COLUMNS)])
        for uwi, rows in steps_by_well.items()
    }


def rank_donors(folder):
    """Yield each missing value's key, the well's mean, and all KNN donors' ids, distances and values, nearest first."""
    rows_by_well = defaultdict(list)
    for row in run_duckdb(folder, FILL_EMPTY_COLUMNS).to_pylist():
        rows_by_well[row["uwi"]].append(row)
    for uwi, rows in rows_by_well.items():
        ids = np.array([row["row_id"] for row in rows])
        values = np.array([row["features"] for row in rows], float).clip(-1e6, 1e6)
        for row, feature_index in np.argwhere(np.isnan(values)):
            squared_diffs = (values - values[row]) ** 2
            n_shared = (~np.isnan(squared_diffs)).sum(1)
            donors = np.flatnonzero(
                (n_shared > 0) & ~np.isnan(values[:, feature_index])
            )
            distances = np.sqrt(
                77 / n_shared[donors] * np.nansum(squared_diffs[donors], 1)
            )
            order = np.lexsort((ids[donors], distances))
            missing_cell = {
                "row_id": int(ids[row]),
                "feature": FEATURES[feature_index],
                "uwi": uwi,
            }
            column = values[:, feature_index]
            yield missing_cell, np.nanmean(column), ids[donors][order], distances[
                order
            ], column[donors][order]
