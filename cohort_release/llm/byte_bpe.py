"""Byte-level BPE encoding and decoding with a queue of merge ranks.

The parts of a word form a linked list. A bucket for each merge rank holds the places
where that merge is possible, and a two-level bitmap marks the buckets in use: the
lowest set bit of the upper level, then of the word below, is the next rank. A merge
changes its neighbours' ranks and leaves old entries in their buckets, which are
skipped when their turn comes. No step scans the word, so words of any length take
time in proportion to it.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.llm.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 700_000  # words that a worker keeps
LONGEST_CACHED = 64
# White space as the pattern has it, each followed by a space.
SPACE_AFTER_SPACE = [x + " " for x in map(chr, range(0x3001)) if regex.match(r"\s", x)]


def merged_ranks(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: always merges the pair of lowest rank, the leftmost first."""
    whole = ranks.get(word)
    if whole is not None:
        return [whole]
    size, rank_of = len(word), ranks.get
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    pair: list[int | None] = [rank_of(word[i : i + 2]) for i in range(size - 1)]
    pair.append(None)
    token: list[int | None] = [None] * size
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    upper = 0

    for place, rank in enumerate(pair):
        if rank is not None:
            if rank in buckets:
                buckets[rank].append(place)
            else:
                buckets[rank] = [place]
                words[rank >> 8] = words.get(rank >> 8, 0) | 1 << (rank & 255)
                upper |= 1 << (rank >> 8)
    while upper:
        block = (upper & -upper).bit_length() - 1
        lowest = words[block] & -words[block]
        rank = block << 8 | lowest.bit_length() - 1
        bucket = buckets[rank]
        place = heappop(bucket)
        if not bucket:
            del buckets[rank]
            words[block] ^= lowest
            if not words[block]:
                upper ^= 1 << block
        if pair[place] != rank:
            continue
        gone = after[place]
        end = after[place] = after[gone]
        pair[gone], token[place], new = None, rank, None
        if end < size:
            before[end] = place
            new = rank_of(word[place : after[end]])
            if new is not None:
                if new in buckets:
                    heappush(buckets[new], place)
                else:
                    buckets[new] = [place]
                    words[new >> 8] = words.get(new >> 8, 0) | 1 << (new & 255)
                    upper |= 1 << (new >> 8)
        pair[place] = new
        start = before[place]
        if start >= 0:
            new = pair[start] = rank_of(word[start:end])
            if new is not None:
                if new in buckets:
                    heappush(buckets[new], start)
                else:
                    buckets[new] = [start]
                    words[new >> 8] = words.get(new >> 8, 0) | 1 << (new & 255)
                    upper |= 1 << (new >> 8)
    ids, place = [], 0
    while place < size:
        own = token[place]
        ids.append(ranks[word[place : place + 1]] if own is None else own)  # a merge's rank is its id
        place = after[place]
    return ids


class ByteEncoder:
    """Encodes and decodes whole texts by a file of ranks (base64 bytes and rank on each line)."""

    _loaded: dict[tuple[str, str], ByteEncoder] = {}

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.bytes_of = [b""] * (max(self.ranks.values()) + 1)
        for word, rank in self.ranks.items():
            self.bytes_of[rank] = word
        self.split = regex.compile(pattern).findall
        self.own = pattern != SPLIT_PATTERN
        self.known: dict[str, list[int]] = {}

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteEncoder:
        """One encoder for each worker process."""
        if (path, pattern) not in cls._loaded:
            cls._loaded[path, pattern] = cls(path, pattern)
        return cls._loaded[path, pattern]

    def _words(self, text: str) -> list[int]:
        ids: list[int] = []
        for word in self.split(text):
            ids += merged_ranks(word.encode(), self.ranks)
        return ids

    def _after_space(self, part: str) -> list[int]:
        """Ids of a space and the text up to the next one."""
        if part.isalpha():
            ids = merged_ranks(b" " + part.encode(), self.ranks)
        elif part[-1:] in (",", ".") and part[:-1].isalpha():
            word = part[:-1]
            ids = (self.known.get(word) or self._after_space(word)) + [self.ranks[part[-1].encode()]]
        else:
            ids = self._words(" " + part)
        if len(part) <= LONGEST_CACHED:
            self.known[part] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text, each match of the pattern encoded separately."""
        if self.own or any(x in text for x in SPACE_AFTER_SPACE):
            return self._words(text)
        # No match of the pattern crosses the start of white space, so the parts from space to space are independent.
        if len(self.known) > CACHED:
            self.known.clear()
        first, *rest = text.split(" ")
        look, learn = self.known.get, self._after_space
        return self._words(first) + list(chain.from_iterable([look(part) or learn(part) for part in rest]))

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of a list of ids."""
        return b"".join(map(self.bytes_of.__getitem__, ids))




def with_token_ids(documents: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array) of every row; a null text counts as empty."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder.load(ranks)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(x or "") for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(encoded, "doc_id long, ids array<int>")


def round_trip(documents: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count, checksum of the ids and checksum of the decoded bytes of every document.

    Encodes and decodes each text where it lies; only the checksums leave the worker.
    ``ids_sha256`` covers the decimal ids joined by one space.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder.load(ranks)
        decimal = [b"%d" % i for i in range(len(encoder.bytes_of))].__getitem__
        for batch in batches:
            counts, first, second = [], [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "")
                counts.append(len(ids))
                first.append(hashlib.sha256(b" ".join(map(decimal, ids))).hexdigest())
                second.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(first), pa.array(second)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode all documents. ``ranks`` is a file of ranks, by default byte_bpe_50k.tiktoken
    in the folder that the environment variable TOKENIZER_DIR names."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(read_table(spark, folder, "documents"), ranks)
