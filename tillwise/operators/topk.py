"""Top-k rows per group.

``row_number`` over a window followed by ``rank <= k`` lets Spark insert a
partial window-group limit before the shuffle: every map partition keeps at most
``k`` rows per group, so even a group holding most of the rows sends only
``k`` rows per partition to the task that ranks it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep positions 1..k of each group under ``order``; ``rank_col`` is the
    1-based position without gaps. ``order`` must end in a unique tie-break."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))
