"""Phrases against a plain count of all word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cohort_release.llm import collocations


def plain(rows, longest, least, top):
    counts, total, lower = defaultdict(Counter), Counter(), str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + n] for p, a in phrases.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if a >= found[p[i : i + n]]}
        scored = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard, longest, top", [(1 << 20, 5, 2000), (40, 5, 50), (7, 3, 2000)])
def test_phrases_match_a_plain_count(spark, shard, longest, top):
    chance = random.Random(5)
    words = ["the", "of", "The", "é", "x y", "\x00", "a"] + [f"w{i}" for i in range(12)]
    texts = [" ".join(chance.choice(words) + chance.choice(["", "", "", ",", ".\n", "\t", "\r\n"]) for _ in range(chance.randrange(60))) for _ in range(60)]
    texts += ["of the same old story"] * 9 + [None, "", " \t ", "...", "x " * 500, "the of " * 300]
    rows = [(chance.choice(["en", "en", None, "fr"]), t, 1) for t in texts]
    documents = spark.createDataFrame(rows, "lang string, text string, n int")
    found = collocations.collocations(documents, longest=longest, least=5, top=top, shard=shard).collect()
    assert sorted(map(tuple, found)) == plain([r[:2] for r in rows], longest, 5, top)


def test_only_phrases_that_may_be_frequent_are_spelled_out(spark):
    texts = [f"of the w{i} v{i}" for i in range(300)]
    index = collocations.word_index(spark.createDataFrame([("en", t) for t in texts], "lang string, text string"), "lang", "text", 3, shard=50)
    maps = []
    for depth in (1, 2, 3):
        maps.append(collocations._possible(index, maps, depth, 100))
    found = collocations._spelled(index, collocations._frequent(index, maps, 3, least=1)).select("phrase", "f").collect()
    assert sorted(map(tuple, found)) == [("of", 300), ("of the", 300), ("the", 300)]


def test_a_task_passes_each_phrase_on_once_for_all_its_shards(spark):
    documents = spark.createDataFrame([("en", f"of the w{i}") for i in range(300)], "lang string, text string")
    index = collocations.word_index(documents.coalesce(1), "lang", "text", 2, shard=50)
    maps = [collocations._possible(index, [], 1, 100)]
    counts = [n for row in collocations._counted(index.coalesce(1), maps, 2).collect() for n in row.counts]
    assert index.count() > 10 and counts == [300, 300, 300]


def test_texts_are_split_in_slices_without_losing_words(monkeypatch):
    text = ("word another. " * 50 + "long" * 40 + " end").encode()
    whole = [w for part in collocations._tokens(text) for w in part]
    for size in (1, 5, 64):
        monkeypatch.setattr(collocations, "SLICE", size)
        assert [w for part in collocations._tokens(text) for w in part] == whole


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
