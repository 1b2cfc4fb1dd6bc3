"""Tests for the cost of ingesting extracted readings into the history table."""

import numpy as np
import pyarrow as pa

from tests import fleet
from wellcycle.sources import history, mounted_csv


def make_cycles_df(spark, rows):
    return fleet.make_df(spark, "cycle_history", fleet.with_row_ids(rows))


def track_staged_columns(module, monkeypatch):
    """Patch ``module.materialize`` and return a list that records the columns of each DataFrame it stages."""
    staged_columns = []
    original_materialize = module.materialize
    monkeypatch.setattr(
        module,
        "materialize",
        lambda df, name: staged_columns.append(df.columns)
        or original_materialize(df, name),
    )
    return staged_columns


def test_number_formatting_matches_spark_string_cast(spark):
    edge_cases = [
        0.0,
        -0.0,
        1.0,
        -12.0,
        0.001,
        0.00099,
        9999999.0,
        9999999.5,
        1e7,
        -1.25e-9,
        1e22,
        5e-324,
    ]
    values = np.concatenate(
        [
            edge_cases,
            np.random.default_rng(0).normal(size=2000)
            * 10.0 ** np.arange(-8, 12).repeat(100),
        ]
    )
    expected = (
        spark.createDataFrame(pa.table({"value": values}))
        .selectExpr("string(value)")
        .toArrow()["value"]
    )
    assert mounted_csv._format_numbers(values).to_pylist() == expected.to_pylist()
    assert mounted_csv._format_numbers(
        np.array([np.nan, np.inf, -np.inf])
    ).to_pylist() == [None, "inf", "-inf"]
