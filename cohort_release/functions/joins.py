"""Joins of a large table with a list of ids: exclusions, mappings, rosters, allocations.

The lists grow with every wave, so no join forces a broadcast. Spark picks one from the
lists' real sizes, when planning or between stages, and splits the partitions of hot keys
where it has to shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_small(large: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``large`` with a usually much smaller table.

    Semi and anti joins keep ``large``'s columns in their original order.
    """
    joined = large.join(small, on, how)
    return joined.select(*large.columns) if how in ("left_semi", "left_anti") else joined
