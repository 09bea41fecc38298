"""Packs tokenized documents into as few fixed-length sequences as it can.

Minimum bin slack: each sequence starts with the longest piece left; subset-sum dynamic
programming over the available lengths, with the reachable sums as bits of one
number, finds the fullest combination that fits beside it. That combination is then
removed, as many times as the stock of lengths allows.

Only lengths matter for this, so the plan is made from the number of pieces of each
length, which the sequence length bounds. Pieces are numbered within their length on
the cluster, and each takes its place from the plan by that number.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.llm.tables import numbered, read_table, stored
from cohort_release.runtime import materialize, scratch_space

CACHED = 500_000  # words that a worker keeps


class WordTokenizer:
    """Encodes texts with a tokenizer that treats words between white space on their own.

    Keeps the ids of the words it has met, since most words of a text are not new.
    """

    _loaded: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """One tokenizer for each worker process."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, np.uint32).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        # A full stop or comma after a letter is a token of its own.
        ends = {x for x in words if x[-1:] in (".", ",") and x[-2:-1].isalpha() and x[-2] <= "\xff"}
        plain = [x for x in (words - ends) | {x[:-1] for x in ends} | {".", ","} if x not in self.known]
        letters = [x for x in plain if x.isalpha()]
        joined = self._encoded([" ".join(letters)])[0]
        stops = np.flatnonzero(self.ends_word[np.frombuffer(joined, np.uint32)]) + 1
        if len(stops) == len(letters):  # each was one word to the tokenizer too
            start = 0
            for word, stop in zip(letters, (4 * stops).tolist()):
                self.known[word] = joined[start:stop]
                start = stop
            plain = [x for x in plain if not x.isalpha()]
        self.known.update(zip(plain, self._encoded(plain)))
        for word in ends:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > CACHED:
            self.known.clear()
        split = []
        for text in texts:
            try:
                text.encode("latin-1")
                text = text.lower()  # as the tokenizer does; other scripts have letters whose case depends on their neighbours
            except UnicodeEncodeError:
                pass
            split.append(text.replace("\n", " ").split(" "))
        new = {x for x in set().union(*split) if x not in self.known}
        if new:
            self._learn(new)
        look = self.known.__getitem__
        return [b"".join(map(look, words)) for words in split]


def token_pieces(documents: DataFrame, tokenizer: str, length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ids, followed by id 0, cut into pieces of ``length`` (the last may be shorter).

    Returns doc_id, piece (from 0), start, length and ids_crc32. A null text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer.load(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                owner, piece, start, size, crc = [], [], [], [], []
                for row, ids in enumerate(words.encode([x or "" for x in part.column(1).to_pylist()])):
                    ids += bytes(4)
                    for number, first in enumerate(range(0, len(ids), 4 * length)):
                        own = ids[first : first + 4 * length]
                        owner.append(row)
                        piece.append(number)
                        start.append(first // 4)
                        size.append(len(own) // 4)
                        crc.append(zlib.crc32(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()), *[pa.array(x, pa.int64()) for x in (start, size, crc)]],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(stock: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """Lengths, with counts, whose sum comes nearest to ``room`` from below.

    ``lengths`` lists the lengths in ``stock`` from the longest. Bit s of ``sums`` says that
    the lengths so far can make the sum s.
    """
    sums, steps, within = 1, [], (1 << room + 1) - 1
    for size in lengths:
        if size > room:
            continue
        left, take = min(stock[size], room // size), 1
        while left > 0:
            take = min(take, left)
            steps.append((size, take, sums))
            sums |= sums << size * take & within
            left -= take
            take *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for size, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[size] = chosen.get(size, 0) + take
            total -= size * take
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, number of its first piece, pieces in each sequence, first sequence, offset),
    sorted by length and number.

    A combination goes on until one of its lengths has fewer pieces left than it needs, which
    can happen capacity / length times for a length at most; that bounds the plan by a
    few thousand combinations for any number of pieces.
    """
    stock, used, rows, sequence = {k: v for k, v in counts.items() if v}, dict.fromkeys(counts, 0), [], 0
    lengths = sorted(stock, reverse=True)
    while lengths:
        longest = lengths[0]
        stock[longest] -= 1
        chosen = fullest(stock, lengths, capacity - longest)
        stock[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(stock[size] // n for size, n in chosen.items()), 0
        for size, n in sorted(chosen.items(), reverse=True):
            rows.append((size, used[size], n, sequence, offset))
            offset += size * n
            stock[size] -= n * times
            used[size] += n * times
        sequence += times
        if any(not stock[size] for size in chosen):
            lengths = [size for size in lengths if stock[size]]
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    The pieces of a sequence lie one after the other from offset 0. Rows should be narrow.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    plan = packing_plan(counts, capacity)
    base = 1 << 40  # lengths and numbers as one sorted key
    keys = plan[:, 0] * base + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = (batch.column(i).to_numpy() for i in (1, 2))
            _, first, each, sequence, offset = plan[np.searchsorted(keys, size * base + number, "right") - 1].T
            behind = number - first
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sequence + behind // each), pa.array(offset + behind % each * size)],
                ["row", "sequence_id", "offset"],
            )

    ranked = numbered(pieces, [F.col(c).asc() for c in pieces.columns if c != length], [length], "_number")
    row = F.struct(*pieces.columns).alias("row")
    out = ranked.select(row, F.col(length).cast("long").alias("size"), F.col("_number").cast("long").alias("number"))
    return out.mapInArrow(place, f"row {out.schema['row'].dataType.simpleString()}, sequence_id long, offset long").select(
        "row.*", "sequence_id", "offset"
    )


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """All documents packed into sequences of at most ``capacity`` tokens, one row for each piece."""
    return packed(spark, read_table(spark, folder, "documents"), tokenizer, capacity)


def packed(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenize and pack ``documents``. ``tokenizer`` is a tokenizer file, by default word_bpe_49k.json
    in the folder that the environment variable TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with scratch_space(spark, "packing"):
        return stored(pack(materialize(token_pieces(documents, tokenizer, capacity)), capacity), "packing-result")
