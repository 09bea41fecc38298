"""Positions and running totals over an ordering, without funnelling rows into one task.

A window with ``orderBy`` but no (or a skewed) ``partitionBy`` moves every
row of a group into a single task. ``sequence_within`` instead range-partitions
rows on (group, order), numbers rows inside each range, and adds the offsets
of earlier ranges, taken from a table with one row per (range, group). Range
sizes are balanced by Spark's range partitioner, so a group holding a third of
all rows is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_release.functions.joins import join_small
from cohort_release.runtime import materialize

_RANGE = "_seq_range"
_LOCAL_POS = "_seq_local_pos"
_LOCAL_SUM = "_seq_local_sum"
_OFF_POS = "_seq_off_pos"
_OFF_SUM = "_seq_off_sum"


def sequence_within(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    value_col: str | None = None,
    position_col: str = "position",
    running_col: str | None = None,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``position_col`` (1-based place in ``order`` within each group) and,
    when ``value_col`` is given, ``running_col`` (sum of ``value_col`` over this
    row and all earlier rows of its group).

    ``order`` must be a total order within each group (end it with a unique key)
    and group columns must be non-null. Every row is stored with the number of its
    range, as positions and offsets must refer to the same ranges: planned apart,
    two range exchanges can have different bounds.
    """
    keys = [F.col(c).asc() for c in group_cols] + list(order)
    dealt = df.repartitionByRange(num_ranges, *keys) if num_ranges else df.repartitionByRange(*keys)
    ranged = materialize(dealt.withColumn(_RANGE, F.spark_partition_id()))

    local_window = Window.partitionBy(_RANGE, *group_cols).orderBy(*order)
    local = ranged.withColumn(_LOCAL_POS, F.row_number().over(local_window))
    totals_aggs = [F.count(F.lit(1)).alias("_n")]
    if value_col is not None:
        running_frame = local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn(_LOCAL_SUM, F.sum(value_col).over(running_frame))
        totals_aggs.append(F.sum(value_col).alias("_s"))

    # One row per (range, group): at most (#ranges + #groups) rows.
    totals = ranged.groupBy(_RANGE, *group_cols).agg(*totals_aggs)
    earlier = (
        Window.partitionBy(*group_cols).orderBy(_RANGE) if group_cols else Window.orderBy(_RANGE)
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _RANGE,
        *group_cols,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(_OFF_POS),
        *([F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias(_OFF_SUM)] if value_col else []),
    )

    out = join_small(local, offsets, [_RANGE, *group_cols], "inner")
    out = out.withColumn(position_col, (F.col(_LOCAL_POS) + F.col(_OFF_POS)).cast("long"))
    drop = [_RANGE, _LOCAL_POS, _OFF_POS]
    if value_col is not None:
        out = out.withColumn(running_col or "running_total", (F.col(_LOCAL_SUM) + F.col(_OFF_SUM)).cast("long"))
        drop += [_LOCAL_SUM, _OFF_SUM]
    return out.drop(*drop)
