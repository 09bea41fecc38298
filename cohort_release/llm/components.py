"""Connected components of a large set of links, as rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_release.runtime import materialize


def _hang(links: DataFrame, neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them (or to the node, if smaller)."""
    least = neighbours.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
    joined = neighbours.join(least, "node")
    moved = joined.where("other > node") if larger_only else joined
    return moved.select(F.col("other").alias("node"), F.col("root").alias("other"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every linked node but the roots.

    Alternates two steps until nothing changes: every node hangs its larger neighbours, then
    all its smaller ones, on the smallest node next to it. A node's neighbours are only
    counted and joined, never gathered, and each round is written to shared storage.
    Self links and links with nulls are ignored.
    """
    current = materialize(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    )
    before = None
    while True:
        sums = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if tuple(sums) == before or not sums[0]:
            return current.select("node", F.col("other").alias("root"))
        before = tuple(sums)
        both = current.union(current.select(F.col("other"), F.col("node")))
        large = _hang(current, both, larger_only=True).where("node != other").distinct()
        small = _hang(large, large, larger_only=False)
        least = large.groupBy("node").agg(F.min("other").alias("other"))
        current = materialize(
            small.union(least)
            .where("node != other")
            .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
            .distinct()
        )
