"""Prepares a collection of documents for training: from raw texts to packed sequences.

Each stage takes (spark, docs, folder of tables) and works on all documents that the stage
before it kept. ``run`` writes every stage's result to shared storage and reads it
again as the next stage's documents. All stages but the last return the columns of
``documents``.

Stages store what they decide (lines to drop, documents to keep), not another copy of the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.llm import language_id, line_dedup, packing, simhash_dedup, suffix_dedup
from cohort_release.llm.tables import read_table, stored
from cohort_release.runtime import materialize, scratch_space


def _with_text(rows: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The documents of ``rows`` with a new text and its length."""
    new = {"text": F.col(text).cast("string"), "n_chars": F.length(F.col(text).cast("string")).cast("long")}
    return rows.select(*[new[c].alias(c) if c in new else F.col(f"document.`{c}`") for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter, or whose language is less sure than not.

    Where no labelled document is there to learn a language from, all documents with a letter stay.
    """
    model = language_id.trained_on(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.with_language(docs, model)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.5)).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps each line only in the first document that holds it."""
    with scratch_space(spark, "pipeline-lines"):
        index = line_dedup.build_index(docs)
        drops = stored(line_dedup.lines_to_drop(index), "pipeline-lines-to-drop")
    return _with_text(line_dedup.without_lines(docs, drops, index.least), "text", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: 3-word shingles, 2 bits."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    with scratch_space(spark, "pipeline-simhash"):
        near = simhash_dedup.near_duplicates(rows, doc_id="_row", words=3, distance=2)
        first = stored(near.where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct(), "pipeline-documents-to-keep")
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row", "doc_id"]).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages of 200 bytes and more that occur more than once."""
    return _with_text(suffix_dedup.remove_repeats(docs, characters=True), "kept", docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs all tokens into sequences of at most 2048."""
    return packing.packed(spark, docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    with scratch_space(spark, "pipeline"):
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, folder))
        return stored(STAGES[-1][1](spark, docs, folder), "pipeline-result")
