"""Near-duplicate texts by SimHash fingerprints.

A bit of a text's 64-bit fingerprint is 1 if more than half of the hashes of its word
shingles have it. Close fingerprints are found by the pigeonhole principle: cut into
``distance`` + 2 blocks, two fingerprints that differ in at most ``distance`` bits agree in
two blocks at least. Distinct fingerprints are joined on every pair of blocks and the
Hamming distance is verified in the join.

Many fingerprints may share a pair of blocks where a text has thousands of near copies.
Joining these with each other would grow with the square of their number, so such
blocks take another exact way: every fingerprint is listed under all texts of bits that
differ from it in up to half the distance, and those listed under the same bits are
linked to the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.llm.components import connected_components
from cohort_release.llm.tables import read_table, stored
from cohort_release.runtime import materialize, scratch_space

BITS = 64


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """The fingerprint of one text, as a signed 64-bit number.

    A-Z count as lower case and words end at ASCII white space. A text shorter than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    if len(found) < words:
        found = [b" ".join(found)]
        shingles = found
    else:
        shingles = map(b" ".join, zip(*[found[i:] for i in range(words)]))
    count = max(1, len(found) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 4096):
        part = hashes[start : start + 4096]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def with_fingerprints(documents: DataFrame, doc_id: str, text: str, words: int, seed: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x or b"", words, seed) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def close_pairs(fingerprints: DataFrame, distance: int, crowded: int = 64) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints differing in at most ``distance`` bits.

    Blocks shared by more than ``crowded`` fingerprints get links through common
    neighbours, which connect the same fingerprints with fewer pairs.
    """
    blocks = distance + 2
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = []
    for pair in combinations(range(blocks), 2):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in pair)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    value = F.col("fingerprint")
    keyed = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])).alias("key"),
    ).select("fingerprint", "key.*")
    shared = keyed.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = materialize(keyed.join(shared, ["pair", "bits"]))

    few = met.where(F.col("n") <= crowded)
    a, b = few.select("pair", "bits", F.col("fingerprint").alias("a")), few.select("pair", "bits", F.col("fingerprint").alias("b"))
    far = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    verified = a.join(b, (a.pair == b.pair) & (a.bits == b.bits) & (F.col("a") < F.col("b")) & (far <= distance)).select("a", "b")

    many = met.where(F.col("n") > crowded).select("fingerprint").distinct()
    return verified.union(_through_neighbours(many, distance)).distinct()


def _through_neighbours(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints up to ``distance`` apart, through bits that lie between them.

    Two fingerprints within the distance have bits that are at most half of it (rounded up)
    from one and half (rounded down) from the other. Those near enough from both sides are
    linked to the smallest; with an odd distance, each half has its own side.
    """
    flip = lambda column, n: F.explode(
        F.array(*[column.bitwiseXOR(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m)) for m in _flips(n)])
    )
    low = fingerprints.select(F.col("fingerprint").alias("b"), flip(F.col("fingerprint"), distance // 2).alias("between"))
    least = low.groupBy("between").agg(F.min("b").alias("a"))
    if distance % 2 == 0:
        return low.join(least, "between").where("a < b").select("a", "b")
    high = fingerprints.select(F.col("fingerprint").alias("a"), flip(F.col("fingerprint"), distance // 2 + 1).alias("between"))
    return high.join(low, "between").where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _flips(most: int) -> list[int]:
    """All patterns with up to ``most`` bits set."""
    return [sum(1 << i for i in bits) for n in range(most + 1) for bits in combinations(range(BITS), n)]


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2, seed: int = 42,
    crowded: int = 64,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id among the documents that can be reached over links
    of at most ``distance`` bits, the document itself included (null if none has an id).
    Null and empty texts share fingerprint 0. Repeated ids stay separate rows.
    """
    rows = materialize(with_fingerprints(documents, doc_id, text, words, seed))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    roots = connected_components(close_pairs(distinct.select("fingerprint"), distance, crowded))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    classes = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    members = rooted.join(classes, "root").select("fingerprint", "component_id")
    return rows.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document: 3-word shingles, 2 bits."""
    with scratch_space(spark, "simhash"):
        found = near_duplicates(read_table(spark, folder, "documents"))
        return stored(
            found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"),
            "simhash-result",
        )
