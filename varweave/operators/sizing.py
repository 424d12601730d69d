"""Joins to a side that is small for reasons the optimizer can't see.

Spark broadcasts a side by its estimated size, and the estimate of a filtered
or aggregated table follows the size of its inputs.  Written to the shared
folder first, the side has its real size, and Spark chooses the join by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from varweave.session import materialize


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join `big` to `small`, computing `small` once and leaving the strategy to Spark."""
    return big.join(materialize(small, "small-side"), on, how)
