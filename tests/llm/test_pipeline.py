"""The chain of text stages over a small table of documents made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ENGLISH = "the river runs past old stone houses where people meet and talk about weather trade and boats".split()
GERMAN = "der Fluss zieht an alten Häusern vorbei wo Leute sich treffen und über Wetter Handel und Boote reden".split()
SHARED_LINE = "Read more of our stories on the next page."


def prose(words: list[str], seed: int, count: int = 60) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(words) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    passage = prose(ENGLISH, 1000)
    rows = [(i, prose(ENGLISH, i), "en") for i in range(20)] + [(i, prose(GERMAN, i), "de") for i in range(20, 40)]
    rows += [(50, "A copy: " + prose(ENGLISH, 50), "en"), (51, "a  COPY: " + prose(ENGLISH, 50), None)]
    rows += [(60, prose(ENGLISH, 60) + "\n" + SHARED_LINE, "en"), (61, prose(ENGLISH, 61) + "\n" + SHARED_LINE, "en")]
    rows += [(70, prose(ENGLISH, 70) + " " + passage, "en"), (71, prose(ENGLISH, 71) + " " + passage, "en")]
    rows += [(80, None, None), (81, "", "en"), (82, "123 456", None), (None, prose(GERMAN, 83), "de")]
    path = str(tmp_path_factory.mktemp("tables"))
    table = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        texts.append({r.doc_id: r.text for r in docs.collect()})
    known, lines, distinct, unique = texts
    assert set(known) == {*range(40), 50, 51, 60, 61, 70, 71, None}
    assert SHARED_LINE in lines[60] and SHARED_LINE not in lines[61]
    assert len({50, 51} & set(distinct)) == 1 and set(known) - {50, 51} == set(distinct) - {50, 51}
    assert len(unique[70]) < len(distinct[70]) - 200 and len(unique[71]) < len(distinct[71]) - 200
    assert unique[5] == known[5]


def test_all_documents_kept_are_packed(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert len({r.doc_id for r in packed}) == 46
    assert max(r.offset + r.length for r in packed) <= 2048


def test_unlabelled_documents_with_a_letter_are_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(40), 50, 51, 60, 61, 70, 71, None}
