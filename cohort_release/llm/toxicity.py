"""Toxic texts, learnt from confirmed examples and unlabelled text alone.

A linear classifier looks at which words a text has. It is trained by non-negative
positive-unlabelled learning: unlabelled text is a mixture of toxic and clean text, so the
error on clean text is the error on unlabelled text less the share that toxic examples
explain. With many weights that difference can fall below zero, where it rewards learning
by heart; steps that would take it there are turned round.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.llm.language_id import is_held_out
from cohort_release.llm.tables import read_table
from cohort_release.runtime import materialize, scratch_space

BINS = 1 << 22  # words are told apart by a hash with so many values
CACHED = 500_000  # words that a worker keeps
_words = regex.compile(r"[\p{L}\p{M}\p{N}]+").findall


def _bins(text: str) -> np.ndarray:
    """The hashed words of a text, each once."""
    return np.unique(np.fromiter((zlib.crc32(w.encode()) % BINS for w in set(_words(text.lower()))), np.int32))


@dataclass
class ToxicityModel:
    """``weights`` by hashed word; a text's score is the logistic function of their sum and ``start``."""

    weights: dict[int, float]
    start: float

    def scores(self, texts: list[str], known: dict[str, float] | None = None) -> np.ndarray:
        """Chance of each text to be toxic, 0 to 1. ``known`` keeps the weights of words between calls."""
        known = {} if known is None else known
        total = np.empty(len(texts))
        for i, text in enumerate(texts):
            words = set(_words(text.lower()))
            if len(known) > CACHED:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self.weights.get(zlib.crc32(word.encode()) % BINS, 0.0)
            total[i] = sum(map(known.__getitem__, words))
        return _chance(total + self.start)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, decay: float = 1e-4, rate: float = 0.05,
        telling: float = 16.0) -> ToxicityModel:
    """Train on the hashed words of toxic and of unlabelled texts; ``prior`` is the share of toxic texts among the latter.

    Only words that are clearly more or less frequent in toxic than in unlabelled texts
    have a weight: those whose log-likelihood ratio is ``telling`` at least. The many others
    would drown them in long texts. Without a toxic text all scores are close to 0.
    """
    if not toxic or not unlabelled:
        return ToxicityModel({}, -30.0)
    every = [*toxic, *unlabelled]
    size = np.array([len(x) for x in every])
    names, column = np.unique(np.concatenate(every), return_inverse=True)
    met, seen = (np.bincount(x, minlength=len(names)) for x in np.split(column, [size[: len(toxic)].sum()]))
    due = (met + seen) * len(toxic) / len(every)
    tells = 2 * (met * np.log(np.maximum(met, 1) / due) - met + due) >= telling
    row, column = np.repeat(np.arange(len(every)), size)[tells[column]], (np.cumsum(tells) - 1)[column[tells[column]]]
    names = names[tells]

    is_toxic = np.arange(len(every)) < len(toxic)
    share = np.where(is_toxic, prior / len(toxic), 1 / len(unlabelled))
    clean = np.where(is_toxic, -share, share)
    weights = np.append(np.zeros(len(names)), np.log(prior / (1 - prior)))  # the last one is the start
    mean, square = np.zeros(len(weights)), np.zeros(len(weights))
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[column], len(every)) + weights[-1]
        yes = _chance(score)
        # Error on clean text: that of unlabelled text taken as clean, less the part of toxic text.
        slope = clean * yes
        if (clean * np.logaddexp(0, score)).sum() >= 0:
            slope = slope - np.where(is_toxic, share * (1 - yes), 0)
        else:
            slope = -slope
        change = np.append(np.bincount(column, slope[row], len(names)) + decay * weights[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * change, 0.999 * square + 0.001 * change**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(dict(zip(names.tolist(), weights[:-1].tolist())), float(weights[-1]))


def train(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
          examples: int = 4000, unlabelled: int = 12000) -> ToxicityModel:
    """Fit a model to at most ``examples`` texts that ``labels`` marks as toxic (1) and ``unlabelled`` texts of any kind.

    Those with the smallest hash of their text are taken, each different text once, so
    that copies do not count for many. The share of toxic texts is that among all labelled
    rows. The words of the chosen texts reach the driver as numbers.
    """
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).where("text is not null")
    marks = labels.where(F.col(toxic).isNotNull()).select(F.col(doc_id).alias("id"), (F.col(toxic) == 1).alias("toxic")).join(texts.select("id"), "id", "left_semi")
    prior = marks.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    # Keys first, so that no text is moved before it is chosen.
    keys = materialize(texts.select("id", F.xxhash64("text").alias("key")))
    bad = keys.join(marks.where("toxic").select("id"), "id", "left_semi")

    def chosen(rows: DataFrame, most: int, toxic: bool) -> DataFrame:
        first = rows.groupBy("key").agg(F.min("id").alias("id")).orderBy("key").limit(most)
        return first.select("id", F.lit(toxic).alias("toxic"))

    sample = materialize(chosen(bad, examples, True).union(chosen(keys, unlabelled, False)))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = [_bins(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bins, pa.list_(pa.int32()))], ["toxic", "bins"])

    rows = texts.join(F.broadcast(sample), "id").select("toxic", "text").mapInArrow(hashed, "toxic boolean, bins array<int>").toArrow()
    own = [[x.values.to_numpy() for x in rows["bins"].filter(mask)] for mask in (rows["toxic"], pa.compute.invert(rows["toxic"]))]
    return fit(*own, min(max(prior, 1e-4), 0.9))


def with_toxicity(documents: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # weights of some thousand words

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            scores = shared.value.scores([x or "" for x in batch.column(1).to_pylist()], known)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def score_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    learnt = ~is_held_out(F.col("doc_id"))
    with scratch_space(spark, "toxicity"):
        model = train(documents.where(learnt), read_table(spark, folder, "labels").where(learnt))
    return with_toxicity(documents, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
