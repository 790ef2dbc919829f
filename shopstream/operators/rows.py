"""Row-level helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: list[Column | str], keep=None) -> DataFrame:
    """Project ``columns`` so that each is computed once per row.

    The projection is wrapped in a one-element array that ``inline`` expands.
    Filters placed on the result cannot be pushed below the generator, so the
    optimiser cannot copy long computed columns (JSON validation, for
    example) into a pushed-down filter.  ``keep`` optionally filters rows by a
    function of the row struct inside the same step.
    """
    arr = F.array(F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns]))
    if keep is not None:
        arr = F.filter(arr, keep)
    return df.select(F.inline(arr))
