"""Toxicity learnt from toxic examples and unlabelled text, on made-up words."""

from __future__ import annotations

import random

from cohort_release.llm import toxicity


def test_held_out_texts_are_told_apart(spark):
    chance = random.Random(1)
    bad = [f"insult{i}" for i in range(5)]

    def text(toxic):
        words = [f"word{int(chance.paretovariate(0.7)) % 3000}" for _ in range(chance.randrange(5, 200))]
        return " ".join(chance.sample(words + (chance.sample(bad, 2) if toxic else []), len(words) + 2 * toxic))

    rows = [(i, i % 8 == 0, text(i % 8 == 0)) for i in range(3000)]
    documents = spark.createDataFrame([(i, t, "clash") for i, _, t in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(y)) for i, y, _ in rows[:1500] if i % 3], "doc_id long, toxic int")
    model = toxicity.train(documents.where("doc_id < 1500"), labels)
    found = {r.doc_id: r.score for r in toxicity.with_toxicity(documents, model).collect()}
    assert len(found) == 3000 and all(0 <= s <= 1 for s in found.values())
    assert sum((found[i] >= 0.3) == y for i, y, _ in rows[1500:]) >= 0.98 * 1500


def test_odd_texts_and_nothing_to_learn(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "x " * 200_000), (None, "!")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scores = toxicity.with_toxicity(documents, toxicity.train(documents, known)).collect()
        assert len(scores) == 5 and all(r.score < 0.3 for r in scores)
    assert toxicity.with_toxicity(documents.limit(0), toxicity.train(documents.limit(0), labels)).isEmpty()
