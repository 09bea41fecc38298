"""Reversible line deduplication over an index that takes insertions and deletions.

The index knows which document holds which line. Its exact reference table has one row
per line and document; from it follow the number of documents that hold a line and the
first of them. Lines held by several documents are also kept in cuckoo filters, one per
shard of the key space. A document's lines are looked up in the filters first, and only
possible hits are joined with the exact table, which removes the false positives.

Deleting a document removes its references; lines that only one document still holds
leave the filters, so that a line dropped earlier comes back.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.llm.tables import read_table, stored
from cohort_release.runtime import materialize, scratch_space

KEY = ["high", "low"]
SLOTS = 4
KICKS = 500


def line_key(line: bytes, least: int) -> bytes | None:
    """128-bit key of a line, or None for lines of fewer than ``least`` code points.

    White space at both ends (ASCII) and the case of A-Z don't count.
    """
    line = line.strip().lower()
    if len(line) < least or len(line) < 4 * least and sum(x & 0xC0 != 0x80 for x in line) < least:
        return None
    return xxhash.xxh3_128_digest(line)


class CuckooFilter:
    """A set of 128-bit keys that takes insertions and deletions; it may report keys that it
    does not hold, but never misses one. Keys that find no slot go to an exact overflow list."""

    def __init__(self, table: np.ndarray, overflow: list[int]):
        self.table, self.overflow = table, overflow

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / SLOTS / 0.8))))
        return cls(np.zeros((buckets, SLOTS), np.uint16), [])

    @classmethod
    def loaded(cls, table: bytes, overflow: bytes) -> CuckooFilter:
        return cls(np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy(), np.frombuffer(overflow, np.int64).tolist())

    def saved(self) -> tuple[bytes, bytes]:
        return self.table.tobytes(), np.array(self.overflow, np.int64).tobytes()

    def _places(self, high, low):
        """Tag and both buckets of keys (numbers or arrays)."""
        mask = len(self.table) - 1
        tag = (high & 0xFFFF) | 1
        first = low & mask
        return tag, first, first ^ (tag * 0x5BD1 & mask)

    def insert(self, high: int, low: int) -> None:
        tag, first, second = self._places(high, low)
        for bucket in (first, second):
            row = self.table[bucket].tolist()
            if 0 in row:
                self.table[bucket, row.index(0)] = tag
                return
        if len(self.table) * SLOTS * 0.95 < np.count_nonzero(self.table):
            self.overflow.append(low)
            return
        undo, chance, bucket = [], random.Random(low), second
        for _ in range(KICKS):
            slot = chance.randrange(SLOTS)
            out = int(self.table[bucket, slot])
            undo.append((bucket, slot, out))
            self.table[bucket, slot], tag = tag, out
            bucket ^= tag * 0x5BD1 & len(self.table) - 1
            row = self.table[bucket].tolist()
            if 0 in row:
                self.table[bucket, row.index(0)] = tag
                return
        for bucket, slot, out in reversed(undo):
            self.table[bucket, slot] = out
        self.overflow.append(low)

    def delete(self, high: int, low: int) -> None:
        """Remove a key that was inserted."""
        if low in self.overflow:
            self.overflow.remove(low)
            return
        tag, first, second = self._places(high, low)
        for bucket in (first, second):
            row = self.table[bucket].tolist()
            if tag in row:
                self.table[bucket, row.index(tag)] = 0
                return

    def may_hold(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        tag, first, second = self._places(high, low)
        tag = tag.astype(np.uint16)[:, None]
        found = (self.table[first] == tag).any(1) | (self.table[second] == tag).any(1)
        return found | np.isin(low, self.overflow) if self.overflow else found


@dataclass(frozen=True)
class LineIndex:
    """``references``: high, low, doc_id. ``counts``: high, low, docs, first_doc, shard.
    ``filters``: shard, table, overflow. ``shards`` stays the same for the life of an index."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    least: int


def references_of(documents: DataFrame, doc_id: str, text: str, least: int) -> DataFrame:
    """One row (high, low, doc_id) for each distinct line key of each row of ``documents``."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for value in batch.column(1).to_pylist():
                own = {line_key(x, least) for x in (value or b"").split(b"\n")} - {None}
                sizes.append(len(own))
                keys.extend(own)
            pairs = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), ids], [*KEY, "doc_id"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(keyed, "high long, low long, doc_id long")


def _counted(references: DataFrame, shards: int) -> DataFrame:
    """Documents that hold each line, and the smallest id of them. Null ids count as one document
    that comes after all others."""
    held = references.groupBy(*KEY).agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.bool_or(F.isnull("doc_id")).alias("nameless")
    )
    several = (F.col("first_doc") != F.col("last_doc")) | (F.col("nameless") & F.col("first_doc").isNotNull())
    return held.select(*KEY, "first_doc", F.coalesce(several, F.lit(False)).alias("several"), F.pmod(F.xxhash64(*KEY), F.lit(shards)).alias("shard"))


def _refiltered(filters: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes (shard, high, low, added) to the filters of their shards."""

    def apply(old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(old.shard.iloc[0] if len(old) else rows.shard.iloc[0])
        own = CuckooFilter.loaded(old.table.iloc[0], old.overflow.iloc[0]) if len(old) else CuckooFilter.sized(2 * len(rows))
        for high, low, added in zip(rows.high.tolist(), rows.low.tolist(), rows.added.tolist()):
            (own.insert if added else own.delete)(high, low)
        table, overflow = own.saved()
        return pd.DataFrame({"shard": [shard], "table": [table], "overflow": [overflow]})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(
        apply, "shard long, table binary, overflow binary"
    )


def _possible_hits(filters: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct keys (shard, high, low) that the filters may hold."""

    def probe(own: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(rows):
            return rows.iloc[:0][KEY]
        held = CuckooFilter.loaded(own.table.iloc[0], own.overflow.iloc[0]).may_hold(rows.high.to_numpy(), rows.low.to_numpy())
        return rows.loc[held, KEY]

    return filters.groupBy("shard").cogroup(keys.groupBy("shard")).applyInPandas(probe, "high long, low long")


def build_index(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 10, shard_keys: int = 100_000) -> LineIndex:
    """An index of all lines of ``documents`` with about ``shard_keys`` distinct lines in a shard."""
    references = materialize(references_of(documents, doc_id, text, least))
    shards = max(1, -(-references.agg(F.approx_count_distinct(F.struct(*KEY))).first()[0] // shard_keys))
    counts = materialize(_counted(references, shards))
    none = counts.sparkSession.createDataFrame([], "shard long, table binary, overflow binary")
    filters = materialize(_refiltered(none, counts.where("several").select("shard", *KEY, F.lit(True).alias("added"))))
    return LineIndex(references, counts, filters, shards, least)


def _changed(index: LineIndex, references: DataFrame) -> LineIndex:
    counts = materialize(_counted(references, index.shards))
    was, now = index.counts.where("several").select("shard", *KEY), counts.where("several").select("shard", *KEY)
    changes = now.join(was, ["shard", *KEY], "left_anti").withColumn("added", F.lit(True)).union(
        was.join(now, ["shard", *KEY], "left_anti").withColumn("added", F.lit(False))
    )
    return LineIndex(references, counts, materialize(_refiltered(index.filters, changes)), index.shards, index.least)


def insert_documents(index: LineIndex, documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> LineIndex:
    """The index with more documents."""
    return _changed(index, materialize(index.references.union(references_of(documents, doc_id, text, index.least))))


def delete_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index without the documents whose ids are in the first column of ``ids``."""
    gone = ids.select(F.col(ids.columns[0]).cast("long").alias("doc_id")).distinct()
    return _changed(index, materialize(index.references.join(gone, "doc_id", "left_anti").select(*KEY, "doc_id")))


def lines_to_drop(index: LineIndex) -> DataFrame:
    """``_doc_id`` and ``drops`` (line keys) of each document with lines that one with a smaller id holds."""
    held = _possible_hits(index.filters, index.counts.select("shard", *KEY))
    shared = index.counts.where("several").join(held, KEY).select(*KEY, "first_doc")
    return (
        index.references.join(shared, KEY)
        .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct(*KEY)).alias("drops"))
        .select(F.col("doc_id").alias("_doc_id"), "drops")
    )


def drop_repeated_lines(index: LineIndex, documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Indexed ``documents`` without the lines that a document with a smaller id holds.

    Returns ``document`` (the row without its text), ``text`` (what is left), ``n_lines`` (before) and
    ``n_dropped``. Lines end at a newline and keep their order; short lines always stay. A
    null or empty text is one empty line. Rows with equal ids count as one document.
    """
    return without_lines(documents, lines_to_drop(index), index.least, doc_id, text)


def without_lines(documents: DataFrame, drops: DataFrame, least: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without the lines that ``drops`` lists; columns as in ``drop_repeated_lines``.

    ``least`` is that of the index which ``drops`` comes from.
    """

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            gone = batch.column(2)
            starts = gone.offsets.to_numpy()
            pairs = np.stack([gone.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)], 1) if len(gone.values) else np.empty((0, 2), np.int64)
            for i, value in enumerate(batch.column(1).to_pylist()):
                own = (value or b"").split(b"\n")
                lines.append(len(own))
                if starts[i] < starts[i + 1]:
                    raw = pairs[starts[i] : starts[i + 1]].astype(np.int64).tobytes()
                    drop = {raw[k : k + 16] for k in range(0, len(raw), 16)}
                    own = [x for x in own if line_key(x, least) not in drop]
                    value = b"\n".join(own)
                texts.append(value or b"")
                dropped.append(lines[-1] - len(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                ["document", "text", "n_lines", "n_dropped"],
            )

    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text]).alias("document"),
        F.col(text).cast("binary").alias("text"), F.col(doc_id).cast("long").alias("_key"),
    )
    joined = rows.join(drops, F.col("_key").eqNullSafe(F.col("_doc_id")), "left").select("document", "text", "drops")
    kind = joined.schema["document"].dataType.simpleString()
    out = joined.mapInArrow(cleaned, f"document {kind}, text binary, n_lines long, n_dropped long")
    return out.withColumn("text", F.col("text").cast("string"))


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and checksum of every document after dropping lines that earlier documents hold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    with scratch_space(spark, "line-dedup"):
        left = drop_repeated_lines(build_index(documents), documents)
        return stored(
            left.select("document.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")),
            "line-dedup-result",
        )
