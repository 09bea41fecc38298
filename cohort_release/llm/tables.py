"""Table access, written intermediate tables and global row numbering shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_release.runtime import materialize, new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a job's result outside its scratch folder and continue from the written copy."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add ``name``: the row's place, from 0, in ``order`` within its group.

    Rows are dealt to ranges of (group, order) and written once with their place in
    the range, so bounds and places cannot change on a retry and a group holding most
    of the rows is spread over many tasks. A table with one row per range and group
    then shifts the places. Group columns must not be null; ``df`` should be narrow and
    cheap to read twice, as Spark samples it to find the ranges.
    """
    keys = [F.col(c).asc() for c in group] + list(order)
    placed = materialize(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright("_place", 33))
    sizes = placed.groupBy("_range", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(
        "_range", *group, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    return (
        placed.join(shifts, ["_range", *group])
        .withColumn(name, F.col("_place") + F.col("_shift"))
        .drop("_place", "_range", "_shift")
    )
