"""Language of a text by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, found by a forward
pass over its bytes; the words of a text are independent. The piece probabilities are
fitted with the same sums (expectation maximisation) to words of labelled texts.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_release.llm.tables import read_table

PARTS = 32  # of each language, when training rows are chosen
CACHED = 500_000  # words that a worker keeps
UNKNOWN = "und"
_letters = regex.compile(r"\p{L}+").findall
_has_letter = regex.compile(r"\p{L}").search


@dataclass
class Vocabulary:
    """Pieces as a tree of bytes: ``steps`` (node * 256 + next byte, sorted) lead to ``nodes``, and
    ``piece`` numbers the piece that ends at a node, or is -1. ``size`` counts the pieces."""

    steps: np.ndarray
    nodes: np.ndarray
    piece: np.ndarray
    size: int


def read_vocabulary(path: str) -> Vocabulary:
    """All pieces of a rank file, and all single bytes."""
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]) for line in file} | {bytes([i]) for i in range(256)}
    steps: dict[int, int] = {}
    ends = {}
    for number, piece in enumerate(sorted(pieces - {b""})):
        node = 0
        for byte in piece:
            node = steps.setdefault(node * 256 + byte, len(steps) + 1)
        ends[node] = number
    order = np.array(sorted(steps), np.int64)
    return Vocabulary(order, np.array([steps[x] for x in order.tolist()], np.int64), np.array([ends.get(i, -1) for i in range(len(steps) + 1)]), len(ends))


def _groups(words: list[bytes]) -> Iterator[list[int]]:
    """Places of words of similar length, so that each group fits into one array of bounded size."""
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    start = 0
    while start < len(order):
        longest, stop = len(words[order[start]]) + 3, start + 1
        while stop < len(order) and len(words[order[stop]]) <= longest and (stop - start) * longest < 400_000:
            stop += 1
        yield order[start:stop]
        start = stop


def _cuts(words: list[bytes], vocabulary: Vocabulary) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
    """For each end in the words, the pieces that end there: their start, the words (by place) and the piece numbers."""
    size = np.array([len(x) for x in words])
    width = int(size.max())
    table = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in words), np.uint8).reshape(-1, width)
    start, row = np.nonzero(np.arange(width)[:, None] < size)
    node, length = np.zeros(len(row), np.int64), 0
    ending: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in range(width + 1)]
    while len(row):  # only places where a longer piece may follow go on
        step = node * 256 + table[row, start + length]
        at = np.minimum(np.searchsorted(vocabulary.steps, step), len(vocabulary.steps) - 1)
        length += 1
        on = vocabulary.steps[at] == step
        start, row, node = start[on], row[on], vocabulary.nodes[at[on]]
        piece = vocabulary.piece[node]
        whole = piece >= 0
        starts, rows, pieces = start[whole], row[whole], piece[whole]
        bounds = np.flatnonzero(np.diff(starts, prepend=-1, append=width + 1))
        for a, b in zip(bounds, bounds[1:]):
            ending[starts[a] + length].append((int(starts[a]), rows[a:b], pieces[a:b]))
        more = start + length < size[row]
        start, row, node = start[more], row[more], node[more]
    return ending


def _forward(cuts: list, count: int, pieces: np.ndarray) -> np.ndarray:
    """Log probability of the first bytes of each word, summed over all their segmentations: (end, word, language)."""
    sums = np.zeros((len(cuts), count, pieces.shape[1]))
    for end in range(1, len(cuts)):
        total = np.zeros(sums.shape[1:])
        for start, row, piece in cuts[end]:
            # Relative to the last place, so that words of any length stay within range.
            part = pieces[piece]
            total[row] += part if start == end - 1 else part * np.exp(sums[start, row] - sums[end - 1, row])
        sums[end] = sums[end - 1] + np.log(np.maximum(total, 1e-300))
    return sums


@dataclass
class LanguageModel:
    """``pieces[i, k]``: probability of piece i in language k.
    ``known`` keeps log probabilities of words in a worker."""

    languages: list[str]
    vocabulary: Vocabulary
    pieces: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (lower-case letters) in each language."""
        encoded = [b" " + x.encode() for x in words]
        out = np.empty((len(words), len(self.languages)))
        for rows in _groups(encoded):
            group = [encoded[i] for i in rows]
            sums = _forward(_cuts(group, self.vocabulary), len(group), self.pieces)
            out[rows] = sums[[len(x) for x in group], np.arange(len(group))]
        return out

    def text_scores(self, texts: list[str]) -> np.ndarray:
        """Log probability of each text in each language."""
        split = [text.lower().split() for text in texts]
        if self.scores is None or len(self.known) > CACHED:
            self.known.clear()
            self.scores = np.empty((0, len(self.languages)))
        new = [x for x in set().union(*split) if x not in self.known]
        if new:
            letters = [_letters(x) if not x.isalpha() else (x,) for x in new]
            words = list({w for own in letters for w in own})
            score = dict(zip(words, self.word_scores(words))) if words else {}
            none = np.zeros(len(self.languages))
            rows = np.array([score[own[0]] if len(own) == 1 else sum((score[w] for w in own), none) for own in letters])
            self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, rows])
        look = self.known.__getitem__
        return np.array([self.scores[np.fromiter(map(look, x), np.int64, len(x))].sum(0) for x in split])

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Most probable language of each text and its probability; ``und`` and 0 without a letter."""
        score = self.text_scores(texts)
        best = score.argmax(1)
        share = 1 / np.exp(score - score.max(1, keepdims=True)).sum(1)
        seen = [bool(_has_letter(x)) for x in texts]
        return (
            [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, seen)],
            [float(p) if ok else 0.0 for p, ok in zip(share, seen)],
        )


def fit_pieces(words: dict[str, int], vocabulary: Vocabulary, rounds: int = 4) -> np.ndarray:
    """Piece probabilities of one language, fitted to all its counted words."""
    encoded, weight = [b" " + w.encode() for w in words], np.array(list(words.values()), float)
    groups = [([len(encoded[i]) for i in rows], weight[rows], _cuts([encoded[i] for i in rows], vocabulary)) for rows in _groups(encoded)]
    chance = np.full(vocabulary.size, 1 / vocabulary.size)
    for _ in range(rounds if groups else 0):
        count = np.full(vocabulary.size, 0.01)  # pieces never met keep a small chance
        for size, times, cuts in groups:
            sums = _forward(cuts, len(size), chance[:, None])[:, :, 0]
            cut = np.zeros_like(sums)  # how often a segmentation of the word has a cut at this place
            cut[size, np.arange(len(size))] = times
            for end in range(len(cuts) - 1, 0, -1):
                for start, row, piece in cuts[end]:
                    used = cut[end, row] * chance[piece] * np.exp(sums[start, row] - sums[end, row])
                    cut[start, row] += used
                    np.add.at(count, piece, used)
        chance = count / count.sum()
    return chance


def train(
    labelled: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 600,
) -> LanguageModel:
    """Fit a model to ``labelled`` rows.

    Uses at most ``per_language`` rows of each language, those with the smallest hash of
    their id, so the words that reach the driver are bounded. Rows with a null text or
    language don't count. Without any labelled row the model knows no language.
    """
    rows = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    chosen = rows.select("id", "lang", F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(PARTS)).alias("part"))
    for keys in (["lang", "part"], ["lang"]):  # first within parts, so that no task meets all rows of a common language
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("id"), "id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).drop("place")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for own, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.update((own, x) for x in _letters(value.lower()))
        keys = list(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()), pa.array([found[k] for k in keys], pa.int64())],
            ["lang", "word", "n"],
        )

    # At most per_language ids a language, so the list may go to every task and the texts stay where they are.
    sample = rows.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"]).select("lang", "text")
    words: dict[str, dict[str, int]] = {}
    for own, word, n in sample.mapInArrow(counted, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n")).toLocalIterator():
        words.setdefault(own, {})[word] = n
    codes, languages = read_vocabulary(vocabulary), sorted(words)
    pieces = np.stack([fit_pieces(words[x], codes) for x in languages], 1) if languages else np.zeros((codes.size, 0))
    return LanguageModel(languages, codes, pieces)


def with_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``document`` (the whole row), ``lang_pred`` and ``score`` (probability of that language, 0 to 1).

    Texts that are null or have no letter are ``und`` with score 0, as are all if the
    model knows no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a vocabulary by languages: a few MB

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            languages, scores = [], []
            for start in range(0, len(batch), 256):
                texts = [x or "" for x in batch.column(1).slice(start, 256).to_pylist()]
                found = own.predict(texts) if own.languages else ([UNKNOWN] * len(texts), [0.0] * len(texts))
                languages += found[0]
                scores += found[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["document", "lang_pred", "score"]
            )

    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(predicted, f"document {rows.schema['document'].dataType.simpleString()}, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all ids, kept from training; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def trained_on(documents: DataFrame, vocabulary: str | None = None) -> LanguageModel:
    """A model of the labelled ``documents`` that are not held out. ``vocabulary`` is a file of ranks,
    by default byte_bpe_multi_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return train(documents.where(~is_held_out(F.col("doc_id"))), vocabulary)


def identify_languages(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    model = trained_on(documents, vocabulary)
    found = with_language(documents.select("doc_id", "text"), model)
    # Only the id is carried on from the row.
    return found.select(F.col("document.doc_id").alias("doc_id"), "lang_pred", "score").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
