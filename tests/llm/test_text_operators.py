"""Text operators against plain versions of the same rules, on small rows made up for the tests."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohort_release.llm import byte_bpe, language_id, line_dedup, packing, sharding, simhash_dedup, suffix_dedup

ROWS = [
    (1, "The same line stands here.\nAnd one more line of text."),
    (2, "  the SAME line stands here.\nshort\nshort"),
    (3, None), (3, None), (4, ""), (None, "The same line stands here."),
    (5, "naïve café " * 400), (6, "naïve café " * 400), (7, "word" * 5000), (8, "\t\n  \n"),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, n, "clash") for n, (i, text) in enumerate(ROWS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_lines long, kept string")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def passages(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        covered = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        out.append((bytes(x for x, gone in zip(text, covered) if not gone), len(re.findall(b"\1+", covered))))
    return out


@pytest.mark.parametrize("limits", [{}, {"crowded": 2}])
def test_repeated_passages(spark, documents, limits):
    extra = [(20 + i, "abcab" * i + "xyz" * (i % 3), 0, "") for i in range(12)]
    rows = documents.union(spark.createDataFrame(extra, documents.schema))
    found = suffix_dedup.remove_repeats(rows, length=12, **limits).collect()
    expected = passages([(r.text or "").encode() for r in rows.collect()], 12)
    assert sorted((bytes(r.kept), r.n_spans) for r in found) == sorted(expected)


def test_whole_characters_are_removed(spark):
    rows = spark.createDataFrame([(1, "éaaaaaaaa"), (2, "ééaaaaaaaa"), (3, "©aaaaaaaa")], "doc_id long, text string")
    for row in suffix_dedup.remove_repeats(rows, length=9, characters=True).collect():
        bytes(row.kept).decode()


def test_lines_come_back_when_their_first_document_is_deleted(spark, documents):
    def left(index):
        return {r.document.doc_id: r.text for r in line_dedup.drop_repeated_lines(index, documents.where("doc_id < 3 or doc_id is null")).collect()}

    index = line_dedup.build_index(documents)
    assert left(index) == {1: ROWS[0][1], 2: "short\nshort", None: ""}
    without = line_dedup.delete_documents(index, spark.createDataFrame([(1,)], "id long"))
    assert left(without)[2] == ROWS[1][1]
    again = line_dedup.insert_documents(without, documents.where("doc_id = 1"))
    assert left(again) == left(index)


def test_cuckoo_filter_never_misses_a_key():
    import numpy as np

    keys = np.random.default_rng(1).integers(-(2**63), 2**63, (3000, 2))
    own = line_dedup.CuckooFilter.sized(1000)  # too small on purpose: the rest overflows
    for high, low in keys.tolist():
        own.insert(high, low)
    for high, low in keys[:1500].tolist():
        own.delete(high, low)
    assert own.may_hold(keys[1500:, 0], keys[1500:, 1]).all()
    assert own.may_hold(keys[:1500, 0], keys[:1500, 1]).mean() < 0.1


@pytest.mark.parametrize("crowded, distance", [(64, 2), (1, 2), (1, 1)])
def test_close_fingerprints_are_connected(spark, crowded, distance):
    import random

    chance = random.Random(2)
    start = [chance.getrandbits(64) for _ in range(4)]
    values = {x ^ sum(1 << b for b in chance.sample(range(64), chance.randrange(5))) for x in start for _ in range(40)}
    signed = [x - (1 << 64) if x >> 63 else x for x in values]
    pairs = simhash_dedup.close_pairs(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), distance, crowded)
    roots = {r.node: r.root for r in simhash_dedup.connected_components(pairs).collect()}
    classes = {x: x for x in signed}
    for _ in signed:
        before = dict(classes)
        for a in signed:
            classes[a] = min(classes[b] for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)
        if classes == before:
            break
    assert {x: roots.get(x, x) for x in signed} == classes


def test_near_duplicates_of_odd_rows(documents):
    found = {(r.doc_id, r.component_id) for r in simhash_dedup.near_duplicates(documents).collect()}
    assert {(3, 3), (4, 3), (8, 3), (5, 5), (6, 5)} <= found


def test_encoding_equals_the_public_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = byte_bpe.ByteEncoder.load(path)
    for text in [*(t or "" for _, t in ROWS), "a" * 30_000, "it's  \n x\t\u3000y \x1c z", "<|endoftext|>"]:
        assert own.encode(text) == public.encode_ordinary(text)
        assert own.decode(own.encode(text)) == text.encode()
    assert byte_bpe.round_trip(documents, path).count() == len(ROWS)


def test_packing_keeps_every_token_once(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(packing.token_pieces(documents, path, 64), 64).collect()
    expected = []
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 64):
            own = ids[start : start + 64]
            expected.append((str(doc_id), start, len(own), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own))))
    assert sorted((str(p.doc_id), p.start, p.length, p.ids_crc32) for p in pieces) == sorted(expected)
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in sequences.values():
        ends = [0, *(a + n for a, n in sorted(own))]
        assert [a for a, _ in sorted(own)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= -(-sum(p.length for p in pieces) // 64) + 1


def test_shards_have_equal_counts_and_the_same_mixture(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 > 0, "cold").alias("source"), F.lit(7).alias("slot_size"))
    found = sharding.interleaved_shards(rows, 7).collect()
    counts = Counter(r.shard for r in found)
    assert max(counts.values()) - min(counts.values()) <= 1
    for source in ("hot", "cold", None):
        own = Counter(r.shard for r in found if r.source == source)
        assert max(own.values()) - min(own.values()) <= 2
    for shard, n in counts.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))


def test_language_of_held_out_documents(spark, root):
    documents = spark.read.parquet(os.path.join(root, "sf0.01", "documents.parquet"))
    found = language_id.with_language(documents.where(language_id.is_held_out(F.col("doc_id"))), language_id.trained_on(documents))
    right, n = found.agg(F.avg((F.col("document.lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.97 and n > 200


def test_empty_tables_give_no_rows(nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert suffix_dedup.remove_repeats(nothing).isEmpty()
    assert line_dedup.drop_repeated_lines(line_dedup.build_index(nothing), nothing).isEmpty()
    assert simhash_dedup.near_duplicates(nothing).isEmpty()
    assert packing.pack(packing.token_pieces(nothing, path, 64), 64).isEmpty()
    assert sharding.interleaved_shards(nothing, 3, source="text").isEmpty()
    model = language_id.train(nothing.withColumn("lang", F.lit("x")), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert language_id.with_language(nothing, model).isEmpty() and model.languages == []
