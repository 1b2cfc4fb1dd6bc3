"""Helpers for inspecting Spark query plans."""

import io
import re
from contextlib import redirect_stdout


def get_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffles(df, column):
    """Count the Exchange nodes whose input includes the given column."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", get_plan(df), re.MULTILINE
    )
    return sum(bool(re.search(rf"\b{column}#", line)) for line in exchange_inputs)
