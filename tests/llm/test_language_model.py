"""The language model's sums against plain ones, and URL rules on very long hosts."""

from __future__ import annotations

import base64
import math
import time

import numpy as np
import pytest

from cohort_release.llm import language_id, url_filter

PIECES = ["a", "b", "ab", " a", "abab", " abababab", "babababababa", "é", "ébé"]


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    path = tmp_path_factory.mktemp("ranks") / "pieces"
    path.write_bytes(b"".join(base64.b64encode(p.encode()) + b" %d\n" % i for i, p in enumerate(PIECES)))
    return language_id.read_vocabulary(str(path))


def pieces_of() -> list[bytes]:
    return sorted({p.encode() for p in PIECES} | {bytes([i]) for i in range(256)})


def segmentations(word: bytes, pieces: dict[bytes, int]) -> list[list[int]]:
    if not word:
        return [[]]
    heads = [word[:n] for n in range(1, len(word) + 1) if word[:n] in pieces]
    return [[pieces[head], *rest] for head in heads for rest in segmentations(word[len(head) :], pieces)]


def test_scores_sum_over_all_segmentations(vocabulary):
    number = {p: i for i, p in enumerate(pieces_of())}
    assert vocabulary.size == len(number)
    chance = np.random.default_rng(3).dirichlet(np.ones(len(number)), 2).T
    words = ["a", "ab", "abababab", "babababababab", "ébéab", "zz", "ababababab"]
    found = language_id.LanguageModel(["x", "y"], vocabulary, chance).word_scores(words)
    for word, scores in zip(words, found):
        for k in range(2):
            plain = sum(math.prod(chance[i, k] for i in cut) for cut in segmentations(b" " + word.encode(), number))
            assert scores[k] == pytest.approx(math.log(plain))


def test_one_round_of_fitting_counts_expected_pieces(vocabulary):
    number = {p: i for i, p in enumerate(pieces_of())}
    words = {"abab": 3, "babababababab": 2, "é": 1}
    count = np.full(len(number), 0.01)
    for word, times in words.items():
        cuts = segmentations(b" " + word.encode(), number)
        weights = [len(number) ** -len(cut) for cut in cuts]
        for cut, weight in zip(cuts, weights):
            np.add.at(count, cut, times * weight / sum(weights))
    assert np.allclose(language_id.fit_pieces(words, vocabulary, rounds=1), count / count.sum())


def test_very_long_words_are_learnt_and_scored(vocabulary):
    chance = language_id.fit_pieces({"ab" * 10_000: 1}, vocabulary)
    other = language_id.fit_pieces({"é": 5}, vocabulary)
    model = language_id.LanguageModel(["ab", "e"], vocabulary, np.stack([chance, other], 1))
    assert np.isfinite(chance).all() and model.predict(["ab" * 20_000, "é", "", "12"])[0] == ["ab", "e", "und", "und"]


def test_hosts_with_very_many_labels_are_judged_quickly(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.b.c.net", "/x", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    hosts = ["a." * 100_000 + "net", "q." * 100_000 + "a.b.c.net", "b.c.net", "net", "subnet", "a.b.c.net."]
    pages = spark.createDataFrame([(i, f"http://{host}/x") for i, host in enumerate(hosts)], "page_id long, url string")
    began = time.monotonic()
    found = {r.page_id: r.rule for r in url_filter.judge_urls(pages, rules).select("page_id", "rule").collect()}
    assert found == {0: "net/", 1: "a.b.c.net/x", 2: "net/", 3: "net/", 4: None, 5: None}
    assert time.monotonic() - began < 60
