"""Deals documents into shards that all have the mixture of the whole collection.

Proportional stratified interleaving: the rows of every source are shuffled by a
seeded hash and ranked; a row's rank divided by the size of its source says how far
through its source it lies. Sorting all rows by that fraction interleaves the
sources in proportion, so any run of consecutive rows has the mixture of the whole,
and cutting the order into equal runs gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.llm.tables import numbered, read_table, stored
from cohort_release.runtime import materialize, scratch_space


def interleaved_shards(rows: DataFrame, shards: int, source: str = "source", seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0).

    Shard sizes differ by one row at most, and so does the share of a source in a
    shard, up to rounding. A null source is a source of its own. Equal rows may swap
    places. Rows should be narrow (ids and sizes, not texts). No rows give no rows.
    """
    taken = materialize(
        rows.select(
            F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
            F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source).cast("string"))).alias("stratum"),
            F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in rows.columns]).alias("shuffled"),
        )
    )
    total = taken.count()
    ranked = numbered(taken, [F.col("shuffled")], ["stratum"], "rank")
    sizes = taken.groupBy("stratum").agg(F.count(F.lit(1)).alias("size"))
    spread = materialize(
        ranked.join(sizes, "stratum").select("row", "shuffled", ((F.col("rank") + 0.5) / F.col("size")).alias("fraction"))
    )
    placed = numbered(spread, [F.col("fraction"), F.col("shuffled")])
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard)
        .withColumn("slot", F.col("position") - first)
        .select("row.*", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """All documents in shards of equal row counts with the mixture of sources of the whole.

    ``size`` is the UTF-8 length of the text plus 8 bytes, ``text_crc32`` the checksum of
    the text (a null text counts as empty).
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "source"
    )
    with scratch_space(spark, "sharding"):
        return stored(
            interleaved_shards(rows, shards).select(
                "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"), "source",
            ),
            "sharding-result",
        )
