"""Conditional update of DataFrame columns, the DataFrame form of UPDATE ... SET ... WHERE."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, condition: Column, assignments: dict) -> DataFrame:
    """Set ``assignments`` (column -> new value) on rows where ``condition`` is true.

    Rows where the condition is false or null keep their values.  All new values
    are computed from the old row in one projection, so an assignment never sees
    another assignment's result (``end_date`` and ``active`` can both depend on
    the old ``end_date``).
    """
    cond = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})
