"""Phrases whose words occur together far more often than apart.

The words of a language are dealt to shards, and each shard gets an FM-index over word
numbers: the Burrows-Wheeler transform of its pieces of text, in an order that looks at as
many words as the longest phrase has. All intervals of the index are extended by one word at
a time: an interval of d words is one of d - 1 words with a word in front (a step of the
transform), whose first d - 1 words are an interval too. Counts are summed across shards
after each step, and only phrases that are frequent everywhere taken together are extended.

These sums run on short hashes of the phrases. What may be frequent comes back to the shards as a
bit map of fixed size. In the end the phrases on the maps are counted by the 64-bit hashes of their
words. A bit that two phrases share only lets a rare phrase be counted once more; the last sums
decide. Phrases stay numbers until the best are known, and only these are spelled out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_release.llm.tables import read_table, stored
from cohort_release.runtime import materialize, scratch_space

SHARD_WORDS = 1 << 18  # words of a shard; a worker holds twice as many
SLICE = 1 << 20  # bytes of a text that are split at once
MAP_BITS = 1 << 24
HELD = 1 << 21  # phrases whose counts a worker holds before it passes them on
PART_BITS = 11  # counts of a language are summed in so many parts, as a power of two

# Upper-case letters become lower-case, tabs blanks, and all characters that end a piece new lines.
_TABLE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_END = b"\n"

INDEX = "lang string, weight int, words array<string>, bwt array<int>"


def _tokens(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, with a new line where a piece ends, some megabytes at a time."""
    start = 0
    while start < len(text):
        stop = start + SLICE
        part = text[start:stop].translate(_TABLE)
        if stop < len(text):  # up to the last blank or end of a piece, or on to the next
            cut = max(part.rfind(b" "), part.rfind(_END)) + 1
            while not cut and start + len(part) < len(text):
                more = text[start + len(part) : start + len(part) + SLICE].translate(_TABLE)
                ends = [x for x in (more.find(b" "), more.find(_END)) if x >= 0]
                cut = len(part) + min(ends) + 1 if ends else 0
                part += more
            part = part[: cut or len(part)]
        start += len(part)
        yield [x for x in part.replace(_END, b" \n ").split(b" ") if x]


def _transform(numbers: np.ndarray, depth: int) -> np.ndarray:
    """The number before each place, places ordered by the ``depth`` numbers from there on."""
    order, known = numbers.astype(np.int64), 1
    while known < depth:
        step = min(known, depth - known)  # the next numbers overlap the known ones where depth is no power of two
        pair = order * (len(order) + int(numbers.max()) + 2) + np.roll(order, -step)
        by = np.argsort(pair, kind="stable")
        new = np.append(False, pair[by][1:] != pair[by][:-1])
        order = np.empty_like(order)
        order[by] = np.cumsum(new)
        known += step
    return np.roll(numbers, 1)[np.argsort(order, kind="stable")]


class _Shards:
    """Collects the words of each language and turns them into index rows."""

    def __init__(self, depth: int, most: int):
        self.depth, self.most, self.held, self.words = depth, most, {}, defaultdict(int)

    def add(self, lang: str, tokens: list[bytes]) -> Iterator[tuple]:
        if lang not in self.held:
            numbers: defaultdict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            numbers[_END]
            self.held[lang] = (numbers, [])
        numbers, parts = self.held[lang]
        parts.append(np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens)))
        self.words[lang] += len(tokens)
        if self.words[lang] >= self.most:
            # The text goes on in the next shard, which starts with the words that a phrase can still need.
            tail = tokens[max(0, len(tokens) - self.depth + 1) :]
            tail = tail[len(tail) - tail[::-1].index(_END) :] if _END in tail else tail
            yield self.row(lang)
            if tail:
                yield from self.add(lang, tail)
                yield self.row(lang, -1)  # counted twice, so once less
                yield from self.add(lang, tail)
        elif sum(self.words.values()) >= 2 * self.most:
            yield self.row(max(self.words, key=self.words.get))

    def row(self, lang: str, weight: int = 1) -> tuple:
        numbers, parts = self.held.pop(lang)
        del self.words[lang]
        text = np.concatenate([*parts, np.zeros(1, np.int32)])
        return lang, weight, [x.decode() for x in numbers], _transform(text, self.depth)


def word_index(documents: DataFrame, lang: str, text: str, depth: int, shard: int = SHARD_WORDS) -> DataFrame:
    """One row for each shard: its different words (the first stands for the end of a piece) and its transform."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _Shards(depth, shard)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for own, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                    for tokens in _tokens(value.as_py()):
                        yield from shards.add(own, tokens)
                    yield from shards.add(own, [_END])
            for own in list(shards.held):
                yield shards.row(own)
            pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

        for own, weight, words, bwt in rows():
            yield pa.RecordBatch.from_arrays(
                [pa.array([own]), pa.array([weight], pa.int32()), pa.array([words], pa.list_(pa.string())),
                 pa.ListArray.from_arrays(pa.array([0, len(bwt)], pa.int32()), pa.array(bwt, pa.int32()))],
                ["lang", "weight", "words", "bwt"],
            )

    rows = documents.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text")
    )
    return materialize(rows.mapInArrow(indexed, INDEX), rows_per_file=4)


def _set(bits: np.ndarray, marks: np.ndarray) -> np.ndarray:
    at = (marks % np.uint64(MAP_BITS)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def _places(lang: str, words: pa.Array, bwt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place in the order of an index: the number and hash of its first word, and the place where the rest of its text begins."""
    first = np.repeat(np.arange(len(words)), np.bincount(bwt, minlength=len(words)))
    seed = xxhash.xxh64_intdigest(lang, 42)  # as Spark's xxhash64(lang, word)
    own = np.array([xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()], np.uint64)
    return first, own[first], np.argsort(bwt, kind="stable")


def _mark(word: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The marks of phrases, from the hashes of their first words and the marks of what follows (0: nothing)."""
    return word + rest * np.uint64(0x9E3779B97F4A7C15)


def _intervals(first: np.ndarray, own: np.ndarray, after: np.ndarray, maps: Sequence[np.ndarray], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For phrases of 1 to ``depth`` words: their marks and counts in a shard, and a place where each begins.

    ``maps`` tells which phrases may be frequent, for as many lengths as it has; others are left out.
    """
    mark, interval, alive = own, first, first > 0
    for known in range(1, depth + 1):
        if known > 1:
            alive = alive & alive[after]
            rest = interval[after]
            interval = np.cumsum(np.append(False, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])))
            mark = _mark(own, mark[after])
        if known <= len(maps):
            alive = alive & _set(maps[known - 1], mark)
        start = np.flatnonzero(np.append(True, interval[1:] != interval[:-1]))
        count = np.diff(np.append(start, len(interval)))
        start, count = start[alive[start]], count[alive[start]]
        yield mark[start], count, start


def _summed(key: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, with the sums of their counts."""
    order = np.argsort(key)
    key = key[order]
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
    return key[start], np.add.reduceat(count[order], start) if len(key) else count


def _possible(index: DataFrame, maps: Sequence[np.ndarray], depth: int, least: int) -> np.ndarray:
    """A bit map of the phrases of ``depth`` words that can occur ``least`` times in all shards together.

    Phrases are counted under 36 bits of their marks, as numbers take far less room in a
    shuffle than words. Phrases that share these bits are counted as one, so none is missed.
    """
    shared = index.sparkSession.sparkContext.broadcast(list(maps))  # a few maps of fixed size

    def packed(marks: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        mark = np.concatenate(marks)
        # The place in the map comes first: its upper 12 bits are the part, the other 24 bits the code.
        key, count = _summed((mark % np.uint64(MAP_BITS)) << np.uint64(12) | (mark >> np.uint64(24)) & np.uint64(0xFFF), np.concatenate(counts))
        part = (key >> np.uint64(24)).astype(np.int32)
        start = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.empty(0, np.int64)
        ends = pa.array(np.append(start, len(part)), pa.int32())
        high, low = (key >> np.uint64(16)).astype(np.uint8).view(np.int8), key.astype(np.uint16).view(np.int16)
        return pa.RecordBatch.from_arrays(
            [pa.array(part[start]), *(pa.ListArray.from_arrays(ends, x) for x in (pa.array(high), pa.array(low), pa.array(count, pa.int32())))],
            ["part", "high", "low", "counts"],
        )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, counts = [], []
        for batch in batches:
            for i in range(len(batch)):
                places = _places(batch.column(0)[i].as_py(), batch.column(2)[i].values, batch.column(3)[i].values.to_numpy())
                *_, (mark, count, _) = _intervals(*places, shared.value, depth)
                marks.append(mark)
                counts.append(count * batch.column(1)[i].as_py())
                if sum(map(len, marks)) >= HELD:
                    yield packed(marks, counts)
                    marks, counts = [], []
        if marks:
            yield packed(marks, counts)

    def mapped(table: pa.Table) -> pa.Table:
        high, low, counts = (np.concatenate([x.flatten().to_numpy() for x in table[c].chunks]) for c in ("high", "low", "counts"))
        code, count = _summed(high.view(np.uint8).astype(np.uint32) << 16 | low.view(np.uint16), counts.astype(np.int64))
        bits = np.zeros(1 << 12, bool)
        bits[code[count >= least] >> 12] = True
        return pa.table({"part": table["part"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    parts = index.mapInArrow(counted, "part int, high array<tinyint>, low array<smallint>, counts array<int>").groupBy("part").applyInArrow(mapped, "part int, bits binary")
    found = np.zeros((MAP_BITS >> 12, 1 << 9), np.uint8)
    for part, bits in parts.collect():  # at most MAP_BITS bits
        found[part] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The marks of the different phrases in order, the sums of their counts and the hashes of their words."""
    count, words = (np.concatenate(x) for x in zip(*held))
    mark = np.zeros(len(words), np.uint64)
    for word in words.T[::-1]:
        mark = _mark(word, mark)
    order = np.argsort(mark)
    mark = mark[order]
    start = np.flatnonzero(np.append(True, mark[1:] != mark[:-1])) if len(mark) else np.empty(0, np.int64)
    return mark[start], np.add.reduceat(count[order], start) if len(mark) else count, words[order[start]]


def _counted(index: DataFrame, maps: Sequence[np.ndarray], depth: int) -> DataFrame:
    """Counts of the phrases of 1 to ``depth`` words that may be frequent, with the hashes of their words.

    A task adds up the counts of all its shards before it passes them on, as most frequent
    phrases stand in most shards. A row holds many phrases, each with ``depth`` hashes (0: no word).
    """
    shared = index.sparkSession.sparkContext.broadcast(list(maps))

    def packed(lang: str, mark: np.ndarray, count: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
        part = (mark >> np.uint64(64 - PART_BITS)).astype(np.int32)
        start = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.empty(0, np.int64)
        ends = np.append(start, len(part)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(start)), pa.array(part[start]), pa.ListArray.from_arrays(pa.array(ends), pa.array(count, pa.int64())),
             pa.ListArray.from_arrays(pa.array(ends * np.int32(depth)), pa.array(words.ravel().view(np.int64)))],
            ["lang", "part", "counts", "words"],
        )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, list] = defaultdict(list)
        size = 0
        for batch in batches:
            for i in range(len(batch)):
                lang, weight = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                first, own, after = _places(lang, batch.column(2)[i].values, batch.column(3)[i].values.to_numpy())
                for known, (_, count, place) in enumerate(_intervals(first, own, after, shared.value, depth), 1):
                    words = np.zeros((len(place), depth), np.uint64)
                    for k in range(known):
                        words[:, k] = own[place]
                        place = after[place]
                    held[lang].append((count * weight, words))
                    size += len(words)
                if size >= HELD // 4:  # these take more room than marks alone
                    held.update({key: [_merged(x)[1:]] for key, x in held.items()})
                    size = sum(len(x[0][0]) for x in held.values())
                    if size >= HELD // 8:
                        for key in list(held):
                            yield packed(key, *_merged(held.pop(key)))
                        size = 0
        for key, x in held.items():
            yield packed(key, *_merged(x))

    return index.mapInArrow(counted, "lang string, part int, counts array<long>, words array<long>")


def _frequent(index: DataFrame, maps: Sequence[np.ndarray], depth: int, least: int) -> DataFrame:
    """The phrases of 1 to ``depth`` words that occur ``least`` times, as hashes of their words, with their counts f."""

    def summed(table: pa.Table) -> pa.Table:
        counts, words = (np.concatenate([x.flatten().to_numpy() for x in table[c].chunks]) for c in ("counts", "words"))
        _, count, words = _merged([(counts, words.view(np.uint64).reshape(-1, depth))])
        count, words = count[count >= least], words[count >= least]
        ends = np.append(0, np.cumsum((words > 0).sum(axis=1))).astype(np.int32)
        return pa.table({
            "lang": pa.repeat(table["lang"][0], len(count)),
            "words": pa.ListArray.from_arrays(pa.array(ends), pa.array(words[words > 0].view(np.int64))), "f": pa.array(count, pa.int64()),
        })

    return _counted(index, maps, depth).groupBy("lang", "part").applyInArrow(summed, "lang string, words array<long>, f long")


def _spelled(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``phrase``, the text of the hashes in ``words``."""
    used = phrases.select("lang", F.explode("words").alias("word")).distinct()
    texts = index.select("lang", F.explode("words").alias("text")).withColumn("word", F.xxhash64("lang", "text")).join(used, ["lang", "word"]).distinct()
    spelled = (
        phrases.select("lang", "words", F.posexplode("words").alias("at", "word")).join(texts, ["lang", "word"])
        .groupBy("lang", "words").agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("texts"))
        .select("lang", "words", F.array_join("texts.text", " ").alias("phrase"))
    )
    return phrases.join(spelled, ["lang", "words"])


def collocations(documents: DataFrame, lang: str = "lang", text: str = "text", longest: int = 5, least: int = 100, top: int = 2000,
                 shard: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Texts are cut into pieces at punctuation and line ends, pieces into words at blanks and
    tabs; A-Z are lower-cased. A phrase has 2 to ``longest`` words and occurs ``a`` >=
    ``least`` times. Cut in two, its parts occur l and r times among the n words of the
    language: its score is 1000 * a * n / (l * r), rounded down, for the cut that makes it
    smallest. Phrases that always stand in the same longer phrase are left out. A null
    language is ``und``, a null text is empty. ``shard`` is the number of words that share an
    index; it does not change the result. Returns lang, rank, phrase, a, l, r, n and
    score, ties in the order of a (descending) and phrase.
    """
    index = word_index(documents, lang, text, longest, shard)
    ends = F.aggregate(F.transform("bwt", lambda x: (x == 0).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b)
    totals = index.groupBy("lang").agg(F.sum(F.col("weight") * (F.size("bwt") - ends)).alias("n"))
    maps: list[np.ndarray] = []
    for depth in range(1, longest):
        maps.append(_possible(index, maps, depth, least))
    known = materialize(_frequent(index, maps, longest, least))
    candidates = known.where(F.size("words") > 1)
    part = lambda start, length: F.slice("words", start, length)
    inside = candidates.where(F.size("words") > 2).select(
        "lang", "f", F.explode(F.array(part(1, F.size("words") - 1), part(2, F.size("words") - 1))).alias("words")
    )
    free = candidates.join(inside, ["lang", "words", "f"], "left_anti")
    cuts = free.select("lang", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "words", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words")).alias("rest")
    )
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (
        cuts.join(known.select("lang", F.col("words").alias("first"), F.col("f").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("words").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
        .withColumn("above", F.lit(1000).cast("decimal(4,0)") * exact("a")).withColumn("below", exact("l") * exact("r"))
        .withColumn("score", F.expr("cast(above as decimal(19,0)) * cast(n as decimal(19,0)) div below"))
        .groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    first = materialize(scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top).drop("rank"))  # with all ties of the last
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _spelled(index, first).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all documents, for each language the first 2000."""
    with scratch_space(spark, "collocations"):
        return stored(collocations(read_table(spark, folder, "documents")), "collocations-result")
