"""Helpers for inspecting physical plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def executed_plan(df: DataFrame, mode: str = "simple") -> str:
    """Execute the query and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return (
        buffer.getvalue().split("== Initial Plan ==")[0]
        if mode == "simple"
        else buffer.getvalue()
    )
