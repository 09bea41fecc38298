"""Removes passages that occur more than once in a collection, byte for byte.

A passage counts from ``length`` bytes on. Any such string contains an anchor: the
stretch of fewer bytes with the smallest hash, the leftmost if several tie. Equal
strings have equal anchors at equal places, so the strings of a text are cut into
pieces (neighbouring strings that share their anchor), and only pieces with the same
anchor can hold equal strings. Most anchors occur once and are done.

The other pieces are compared by a transform of the collection, built column by column.
Pieces are laid out with their anchors in the same columns. From the last column to the
first, each round inserts one symbol of every piece in front of what it has so far: the
order of all suffixes is updated by a stable sort on the new symbols, taken in the old
order (the Burrows-Wheeler transform of the column), and the common prefixes of
neighbours by a range minimum over the old ones. Strings whose neighbour shares at least
``length`` bytes are repeated. The symbols of a column, and the order and prefixes of a
round, are read and written sequentially in scratch files that have no name, so they are
gone when the task ends, whatever its end.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.llm.tables import read_table, stored
from cohort_release.runtime import materialize, scratch_space

EMPTY = 0xFF  # never a byte of UTF-8 text
STIR = np.uint64(0x9E3779B97F4A7C15)
PIECE = "anchor long, digest long, doc long, start long"


def anchor_length(length: int) -> int:
    """Bytes in an anchor, so that a piece has at most 251 strings."""
    return max(length // 3, length - 250, 1)


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes that start at each place, from hashes of half as many."""
    part, width, done, ready = (data.astype(np.uint64) + np.uint64(1)) * STIR, 1, None, 0
    while True:
        if size & width:
            if done is None:
                done = part
            else:
                rest = part[ready:]
                done = (done[: len(rest)] ^ done[: len(rest)] >> np.uint64(29)) * STIR + rest
            ready += width
        if ready == size:
            done = done * STIR
            return done ^ done >> np.uint64(32)
        mixed = part[:-width] * STIR
        part, width = (mixed ^ mixed >> np.uint64(31)) + part[width:], 2 * width


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each place on."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[: -(width - have)], values[width - have :]) if have < width else values


def cut_pieces(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of all texts: anchor hash, digest, number of the text and start in it.

    The digest covers the bytes of the piece; its last 16 bits hold the number of
    strings less one and the place of the anchor.
    """
    size, data = anchor_length(length), b"".join(texts)
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    ends = np.cumsum([len(x) for x in texts])
    hashes = _hashes(np.frombuffer(data, np.uint8), size)
    places = np.arange(len(hashes), dtype=np.uint64)
    best = _lowest(hashes & ~np.uint64(0xFFFFFFFF) | places, length - size + 1)
    anchor = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[: len(anchor)]
    inside = np.arange(len(anchor)) + length <= ends[owner]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    last = np.minimum(np.append(np.flatnonzero(new), len(anchor))[np.searchsorted(np.flatnonzero(new), first) + 1], ends[owner[first]] - length + 1) - 1
    digest = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())), np.uint64, len(first)
    )
    shape = ((last - first) << 8 | anchor[first] - first).astype(np.uint64)
    own = owner[first]
    return (
        hashes[anchor[first]].view(np.int64), (digest << np.uint64(16) | shape).view(np.int64), own, first - np.append(0, ends)[own],
    )


def repeated_strings(pieces: list[bytes], places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes that two of the different ``pieces`` share, at the same distance from their anchors.

    ``places`` holds the place of the anchor in each piece. Returns piece numbers and
    string numbers in the piece.
    """
    count, strings = len(pieces), length - anchor_length(length) + 1
    width = strings - 1 + length
    table = np.full((count, width), EMPTY, np.uint8)
    shift = strings - 1 - places
    for row, (piece, at) in enumerate(zip(pieces, shift.tolist())):
        table[row, at : at + len(piece)] = np.frombuffer(piece, np.uint8)
    with tempfile.TemporaryFile() as columns, tempfile.TemporaryFile() as rounds:
        for column in range(width - 1, -1, -1):
            columns.write(table[:, column].tobytes())
        del table
        columns.seek(0)
        order, common = np.arange(count, dtype=np.int32), np.zeros(count, np.uint8 if length < 255 else np.int32)
        for column in range(width - 1, -1, -1):
            symbols = np.frombuffer(columns.read(count), np.uint8)[order]
            moved = np.argsort(symbols, kind="stable")
            common = _extended(common, symbols, moved, length)
            order = order[moved]
            if column < strings:
                rounds.write(order.tobytes())
                rounds.write((common >= length).tobytes())
        rounds.seek(0)
        rows, numbers = [], []
        for column in range(strings - 1, -1, -1):
            order = np.frombuffer(rounds.read(4 * count), np.int32)
            same = np.frombuffer(rounds.read(count), bool)
            found = order[same | np.append(same[1:], False)]
            rows.append(found)
            numbers.append(column - shift[found])
    return np.concatenate(rows), np.concatenate(numbers)


def _extended(common: np.ndarray, symbols: np.ndarray, moved: np.ndarray, most: int) -> np.ndarray:
    """Common prefixes, up to ``most``, of neighbours in the new order.

    Neighbours with the same new symbol share one byte more than the least that neighbours
    between them shared in the old order.
    """
    minima = [common]
    while 2 << len(minima) - 1 <= len(common):
        step = 1 << len(minima) - 1
        minima.append(np.minimum(minima[-1][:-step], minima[-1][step:]))
    out = np.zeros_like(common)
    new = symbols[moved]
    same = np.flatnonzero((new[1:] == new[:-1]) & (new[1:] != EMPTY)) + 1
    low, high = moved[same - 1] + 1, moved[same]
    level = np.frexp(high - low + 1)[1] - 1
    for k in np.flatnonzero(np.bincount(level, minlength=1)):
        own = level == k
        least = np.minimum(minima[k][low[own]], minima[k][high[own] - (1 << k) + 1])
        out[same[own]] = np.minimum(least, most - 1) + 1
    return out


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("key1"), F.xxhash64(F.lit("second"), text).alias("key2")]


def _met_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sorted by anchor, whose anchor has another row. Keeps one row back between batches."""
    held, held_matched = None, False
    for batch in batches:
        if not len(batch):
            continue
        table = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        anchor = table.column(0).to_numpy()
        same = np.zeros(len(anchor) + 1, bool)
        same[1:-1] = anchor[1:] == anchor[:-1]
        same[0] = held_matched
        keep = same[:-1] | same[1:]
        yield table.slice(0, len(table) - 1).filter(pa.array(keep[:-1]))
        held, held_matched = table.slice(len(table) - 1), bool(same[-2])
    if held is not None and held_matched:
        yield held


def distinct_texts(documents: DataFrame, text: str, name: str, path: str) -> DataFrame:
    """Each different text once, as the table ``name`` in ``path``: key1, key2, doc (a number), text (bytes), copies.

    The table is stored in buckets of its key, so that joins on the key leave the texts where they are.
    """
    spark = documents.sparkSession
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        documents.select(*_text_key(body), body.alias("text"))
        .groupBy("key1", "key2")
        .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
        .withColumn("doc", F.monotonically_increasing_id())
        .write.bucketBy(buckets, "key1", "key2").option("path", path).saveAsTable(name)
    )
    return spark.table(name)


def _shared_windows(texts: DataFrame, names: DataFrame, pieces: DataFrame, length: int, crowded: int, per_task: int) -> DataFrame:
    """anchor, digest and ``strings`` (numbers of repeated strings) of different pieces with the same anchor."""
    spark = texts.sparkSession
    kinds = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = materialize(pieces.join(kinds, "anchor").select("anchor", "digest", "at.*", "kinds"))
    total, most = wanted.agg(F.count(F.lit(1)), F.coalesce(F.max("kinds"), F.lit(0))).first()
    lists = wanted.groupBy("doc").agg(F.collect_list(F.struct("anchor", "digest", "start", "kinds")).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text, own = batch.column(0)[row].as_py(), batch.column(1)[row].values
                anchor, digest, start, kinds = (own.field(i) for i in range(4))
                spans = zip(start.to_pylist(), (digest.to_numpy() >> 8 & 255).tolist())
                content = [text[at : at + strings + length] for at, strings in spans]
                yield pa.RecordBatch.from_arrays([anchor, digest, kinds, pa.array(content, pa.binary())], ["anchor", "digest", "kinds", "content"])

    content = (
        texts.join(lists.join(names, "doc"), ["key1", "key2"]).select("text", "pieces")
        .mapInArrow(cut, "anchor long, digest long, kinds long, content binary")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), ("content", pa.binary())]))
        if not len(table):
            return
        digest = table.column(1).to_numpy()
        rows, strings = repeated_strings(table.column(2).to_pylist(), digest & 255, length)
        order = np.argsort(rows, kind="stable")
        rows, strings = rows[order], strings[order]
        own, first = np.unique(rows, return_index=True)
        found = pa.ListArray.from_arrays(pa.array(np.append(first, len(rows)), pa.int32()), pa.array(strings, pa.int32()))
        yield pa.RecordBatch.from_arrays([table.column(0).combine_chunks().take(pa.array(own)), pa.array(digest[own]), found], ["anchor", "digest", "strings"])

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // per_task))
    shared = (
        content.where(F.col("kinds") <= crowded).select("anchor", "digest", "content").repartition(tasks, "anchor")
        .mapInArrow(compare, "anchor long, digest long, strings array<int>")
    )
    if most <= crowded:
        return shared

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, digest, content in zip(*(batch.column(i).to_pylist() for i in range(3))):
                n = len(content) - length + 1
                keys = np.frombuffer(b"".join(xxhash.xxh3_128_digest(content[i : i + length]) for i in range(n)), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, anchor)), pa.array(np.full(n, digest)), pa.array(np.arange(n, dtype=np.int32)), pa.array(keys[:, 0]), pa.array(keys[:, 1])],
                    ["anchor", "digest", "string", "high", "low"],
                )

    single = materialize(
        content.where(F.col("kinds") > crowded).select("anchor", "digest", "content")
        .mapInArrow(windows, "anchor long, digest long, string int, high long, low long")
    )
    again = single.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return shared.union(single.join(again, ["high", "low"]).groupBy("anchor", "digest").agg(F.collect_list("string").alias("strings")))


def without_repeats(texts: DataFrame, length: int, characters: bool = False, crowded: int = 20_000, per_task: int = 40_000) -> DataFrame:
    """key1, key2, ``kept`` (bytes left), n_bytes, n_removed and n_spans of each text of ``distinct_texts``.

    An anchor whose pieces have more than ``crowded`` different contents would overfill one
    transform; its strings are counted one by one instead, which finds the same ones.
    """
    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts, size = [], [], 0
            rows = zip(batch.column(0).to_pylist(), batch.column(1))
            for doc, value in rows:
                text = value.as_py()
                docs.append(doc)
                texts.append(text)
                size += len(text)
                if size > 1_000_000:
                    yield _piece_batch(docs, texts, length)
                    docs, texts, size = [], [], 0
            if docs:
                yield _piece_batch(docs, texts, length)

    names = texts.select("doc", "key1", "key2")
    met = materialize(
        texts.select("doc", "text").mapInArrow(pieces_of, PIECE).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_met_again, PIECE)
    )
    pieces = materialize(met.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "start")).alias("at")))
    shared = materialize(_shared_windows(texts, names, pieces, length, crowded, per_task))
    repeated = pieces.select("anchor", "digest", (F.col("n") > 1).alias("whole")).join(shared, ["anchor", "digest"], "left").where("whole or strings is not null")
    marks = (
        met.join(repeated, ["anchor", "digest"])
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", F.when(F.col("whole"), F.shiftright("digest", 8).bitwiseAND(F.lit(255))).alias("more"), "strings")).alias("marks"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            for text, copies, own in zip(batch.column(2), batch.column(3).to_pylist(), batch.column(4)):
                text = text.as_py()
                left, n = _cut_out(text, length, copies, own.values if own.is_valid else None, characters)
                kept.append(left)
                sizes.append(len(text))
                removed.append(len(text) - len(left))
                spans.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(kept, pa.binary()), *[pa.array(x, pa.int64()) for x in (sizes, removed, spans)]],
                ["key1", "key2", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return (
        texts.join(marks.join(names, "doc").drop("doc"), ["key1", "key2"], "left")
        .select("key1", "key2", "text", "copies", "marks")
        .mapInArrow(remove, "key1 long, key2 long, kept binary, n_bytes long, n_removed long, n_spans long")
    )


def _piece_batch(docs: list[int], texts: list[bytes], length: int) -> pa.RecordBatch:
    anchor, digest, own, start = cut_pieces(texts, length)
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor), pa.array(digest), pa.array(np.array(docs, np.int64)[own]), pa.array(start)], ["anchor", "digest", "doc", "start"]
    )


def _cut_out(text: bytes, length: int, copies: int, marks: pa.StructArray | None, characters: bool) -> tuple[bytes, int]:
    """What is left of a text, and the number of stretches removed."""
    if len(text) < length or copies == 1 and marks is None:
        return text, 0
    if copies > 1:
        return b"", 1
    change = np.zeros(len(text) + 1, np.int32)
    start, more, strings = marks.field(0).to_numpy(), marks.field(1), marks.field(2)
    whole = more.is_valid().to_numpy(zero_copy_only=False)
    np.add.at(change, start[whole], 1)
    np.add.at(change, start[whole] + more.drop_null().to_numpy() + length, -1)
    for at, own in zip(start[~whole].tolist(), strings.filter(pa.array(~whole))):
        first = at + own.values.to_numpy()
        np.add.at(change, first, 1)
        np.add.at(change, first + length, -1)
    covered, data = np.cumsum(change[:-1]) > 0, np.frombuffer(text, np.uint8)
    if characters:
        number = np.cumsum(data & 0xC0 != 0x80)  # of the character that a byte belongs to
        touched = np.zeros(number[-1] + 1, bool)
        touched[number[covered]] = True
        covered = touched[number]
    left = data[~covered].tobytes()
    return left, int(covered[0]) + int(np.count_nonzero(covered[1:] & ~covered[:-1]))


def remove_repeats(documents: DataFrame, text: str = "text", length: int = 200, digest_only: bool = False, characters: bool = False, **limits: int) -> DataFrame:
    """Every row as ``document`` with ``kept`` (its text without repeated passages, as bytes), n_bytes, n_removed and n_spans.

    Removes each byte covered by a string of ``length`` bytes that also starts anywhere
    else in the collection, the same text included. Strings never cross texts and are
    judged on the input. Null texts count as empty; equal texts of at least
    ``length`` bytes lose everything. With ``digest_only``, ``kept`` is the SHA-256 of those
    bytes in hex, which spares moving the texts. With ``characters``, characters that are cut
    go as a whole, so that the rest stays valid text. Writes its result before it returns.
    """
    spark, name = documents.sparkSession, f"distinct_texts_{uuid.uuid4().hex}"
    with scratch_space(spark, "suffix-dedup") as scratch:
        try:
            left = without_repeats(distinct_texts(documents, text, name, f"{scratch}/distinct-texts"), length, characters, **limits)
            if digest_only:
                left = left.withColumn("kept", F.sha2("kept", 256))
            rows = documents.select(
                F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text]).alias("document"),
                *_text_key(F.coalesce(F.col(text).cast("binary"), F.lit(b""))),
            )
            return stored(rows.join(left, ["key1", "key2"]).drop("key1", "key2"), "suffix-dedup-result")
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, removed bytes, removed stretches and checksum of what is left of every document, for passages of 200 bytes."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), digest_only=True)
    return found.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.col("kept").alias("kept_sha256"))
