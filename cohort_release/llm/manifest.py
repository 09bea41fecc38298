"""A Merkle manifest of a data set: one digest that vouches for every record, and a proof for each.

The records of each source are the leaves of a tree with three children a node; the roots
of the sources, in order, are the leaves of one more tree. The tree is persistent: a
changed record makes a new version that copies only the nodes above it and shares all others.

A tree is built in aligned blocks of 3 ** 7 leaves. A task builds one block and the copied
nodes of its versions; the tops of the blocks are the leaves of the next blocks above. Each
block is then told the way from its top to the root, and carries its versions on along it. So
no task sees more than one block of records, however large a source is.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.llm.tables import numbered, read_table, stored
from cohort_release.runtime import materialize, scratch_space

CHILDREN = 3
BLOCK_LEVELS = 7
BLOCK = CHILDREN**BLOCK_LEVELS

# The other children of a node on the way up: their digests before and after it, as one text each.
WAY = "array<struct<before:string,after:string>>"
_WAY = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after the other, as lower-case hex text."""
    return F.sha2(F.concat(*[p.cast("binary") for p in parts]), 256)


def field(value: Column) -> Column:
    """A value so that fields cannot run into each other: its number of UTF-8 bytes, a colon and itself, or - for null."""
    text = value.cast("string")
    return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _raise(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block, level by level from the leaves."""
    nodes = [leaves]
    for _ in range(levels):
        below = nodes[-1]
        nodes.append([_hash("".join(below[i : i + CHILDREN])) for i in range(0, len(below), CHILDREN)])
    return nodes


def _way(nodes: list[list[str]], place: int) -> list[tuple[str, str]]:
    """The other children at each step from a leaf of the block to its top."""
    steps = []
    for level in nodes[:-1]:
        start = place - place % CHILDREN
        steps.append(("".join(level[start:place]), "".join(level[place + 1 : start + CHILDREN])))
        place //= CHILDREN
    return steps


def _levels(size: Column) -> Column:
    """Levels above ``size`` leaves."""
    return F.size(F.filter(F.array(*[F.lit(CHILDREN**k) for k in range(39)]), lambda x: x < size))


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of each block: ``tree``, ``place`` (the block's), ``node`` and the levels still above it."""

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        levels = table["levels"][0].as_py()
        own = _raise(table["node"].to_pylist(), min(levels, BLOCK_LEVELS))[-1][0]
        return pa.table({"tree": table["tree"][:1], "place": pa.array([table["place"][0].as_py() // BLOCK]), "node": [own],
                         "levels": pa.array([max(0, levels - BLOCK_LEVELS)], pa.int32())})

    block = F.expr(f"place div {BLOCK}").alias("block")
    return materialize(nodes.groupBy("tree", block).applyInArrow(top, "tree string, place long, node string, levels int"))


def _ways_up(nodes: DataFrame) -> DataFrame:
    """For nodes (tree, place, node, levels): ``tree``, ``place``, the ``root`` of the tree and the ``way`` to it."""
    if nodes.where("levels > 0").isEmpty():
        return nodes.select("tree", "place", F.col("node").alias("root"), F.array().cast(WAY).alias("way"))

    def ways(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        own = _raise(table["node"].to_pylist(), min(table["levels"][0].as_py(), BLOCK_LEVELS))
        steps = [[{"before": a, "after": b} for a, b in _way(own, i)] for i in range(len(table))]
        return pa.table({"tree": table["tree"], "place": table["place"], "own": pa.array(steps, _WAY)})

    block = F.expr(f"place div {BLOCK}")
    within = nodes.groupBy("tree", block.alias("block")).applyInArrow(ways, f"tree string, place long, own {WAY}")
    above = _ways_up(_tops(nodes)).withColumnRenamed("place", "block")
    return within.withColumn("block", block).join(above, ["tree", "block"]).select("tree", "place", "root", F.concat("own", "way").alias("way"))


def proven_records(records: DataFrame, source: str, key: str, leaf: str, given: str) -> DataFrame:
    """The manifest of ``records`` and the version that each record's ``given`` digest makes of it.

    ``leaf`` is the digest of a record as it was, ``given`` of the record as it is now. The
    leaves of a source are in the order of ``key``, then of the digest; sources are in the
    order of their bytes, null first. Returns ``key`` (a long), leaf, ``subroot`` (of the
    source), ``root``, ``proof`` (digest of the other children's digests on the way up),
    ``copied`` (the new nodes of the record's version from above the leaf to its root, all
    others are shared) and ``folded_root``, the version's root: it equals ``root`` only if
    the record is unchanged. No records give no rows.
    """
    tree = F.when(F.col(source).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(source).cast("string")))
    leaves = materialize(records.select(tree.alias("tree"), F.col(key).cast("long").alias("key"), F.col(leaf).alias("node"), F.col(given).alias("given")))
    placed = numbered(leaves, [F.col("key"), F.col("node")], ["tree"], "place")
    sizes = leaves.groupBy("tree").agg(_levels(F.count(F.lit(1))).alias("levels"))
    nodes = materialize(placed.join(sizes, "tree"))
    blocks = materialize(_ways_up(_tops(nodes)))

    subroots = blocks.groupBy("tree").agg(F.first("root").alias("node"))
    ranked = numbered(materialize(subroots.select(F.col("tree").alias("name"), "node")), [F.col("name")], name="place")
    count = subroots.count()
    top = materialize(ranked.withColumn("tree", F.lit("")).withColumn("levels", _levels(F.lit(count).cast("long"))))
    over = _ways_up(top).select("place", F.col("root").alias("top"), F.col("way").alias("over")).join(top.select("place", F.col("name").alias("tree")), "place")
    above = blocks.withColumnRenamed("place", "block").join(over.drop("place"), "tree").select(
        "tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("way", "over").alias("way")
    )

    def prove(records: pa.Table, above: pa.Table) -> pa.Table:
        records = records.sort_by("place")
        own, levels = records["node"].to_pylist(), min(records["levels"][0].as_py(), BLOCK_LEVELS)
        nodes = _raise(own, levels)
        beyond = [(x["before"], x["after"]) for x in above["way"][0].as_py()]
        rest = "".join(a + b for a, b in beyond)
        proofs, copies = [], []
        for place, node in enumerate(records["given"].to_pylist()):
            steps = _way(nodes, place)
            proofs.append(_hash("".join([a + b for a, b in steps]) + rest))
            copied = []
            for before, after in steps + beyond:
                node = _hash(before + node + after)
                copied.append(node)
            copies.append(copied)
        n = len(records)
        return pa.table({
            "key": records["key"], "leaf": records["node"], "subroot": pa.repeat(above["subroot"][0], n), "root": pa.repeat(above["root"][0], n),
            "proof": pa.array(proofs, pa.string()), "copied": pa.array(copies, pa.list_(pa.string())),
            "given": records["given"],
        })

    proven = (
        nodes.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
        .applyInArrow(prove, "key long, leaf string, subroot string, root string, proof string, copied array<string>, given string")
    )
    # A lone record of a lone source is the root itself, and nothing lies above it.
    folded = F.coalesce(F.try_element_at("copied", F.lit(-1)), F.col("given"))
    return proven.withColumn("folded_root", folded).drop("given")


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and whether each is still verified after line ends were deleted from half of them.

    The half is fixed by the checksum of the id. Deleting line ends changes nothing in a
    text that has none, so such a document is still verified.
    """
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    fields = {c: field(F.col(c)) for c in columns}
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(tampered, F.translate("text", "\n", "")).otherwise(F.col("text"))
    records = read_table(spark, folder, "documents").select(
        "doc_id", "source", digest(*fields.values()).alias("leaf"), digest(*(fields | {"text": field(text)}).values()).alias("given")
    )
    with scratch_space(spark, "manifest"):
        proven = proven_records(records, "source", "doc_id", "leaf", "given")
        return stored(
            proven.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified")),
            "manifest-result",
        )
