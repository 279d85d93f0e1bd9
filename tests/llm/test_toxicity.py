"""Toxicity scores: exact neighbours, held-out accuracy and odd rows. All texts and their insults are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from socialframe.llm import toxicity


@pytest.mark.parametrize("seed", range(8))
def test_index_finds_the_same_neighbours_as_comparing_all(seed):
    """Few words and rounded weights, so that many examples tie."""
    rng = random.Random(seed)

    def vector():
        weights = {t: rng.choice([1.0, 2.0]) for t in rng.sample(range(12), rng.randint(1, 5))}
        norm = sum(w * w for w in weights.values()) ** 0.5
        return {t: w / norm for t, w in weights.items()}

    n = rng.choice([0, 1, 100, 700])
    ids = np.array(rng.sample(range(10_000), n), dtype=np.int64)
    labels, vectors = np.array([rng.randint(0, 1) for _ in range(n)], dtype=np.int64), [vector() for _ in range(n)]
    index = toxicity.BlockMaxIndex(ids, labels, vectors)
    for _ in range(30):
        query, own = vector(), int(rng.choice(ids)) if n else None
        similar = [(round(sum(w * v.get(t, 0.0) for t, w in query.items()), 9), int(i), int(label))
                   for i, label, v in zip(ids, labels, vectors) if i != own]
        want = sorted(((-s, i, label) for s, i, label in similar if s > 0))[:7]
        got = index.nearest(query, 7, own)
        assert [(i, label) for i, _, label in got] == [(i, label) for _, i, label in want]
        assert np.allclose([s for _, s, _ in got], [-s for s, _, _ in want])


@pytest.fixture(scope="module")
def corpus():
    """900 texts of random words, a third with two of five insults; one toxic text was copied 40 times."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(600)]
    insults = ["dolt", "twit", "oaf", "lout", "boor"]
    rows = []
    for k in range(900):
        text, toxic = rng.choices(words, k=rng.randint(5, 60)), int(k % 3 == 0)
        for insult in rng.sample(insults, 2 if toxic else 0):
            text.insert(rng.randrange(len(text)), insult.upper() + "!")
        rows.append((k, " ".join(text), toxic))
    rows += [(1000 + k, "copied words of a twit and an oaf", 1) for k in range(40)]
    return rows + [(2000, None, 0), (2001, "", 0), (2002, "dolt", None), (2002, "dolt", None), (None, "oaf twit", None)]


def test_held_out_texts_are_told_apart(spark, corpus):
    docs = spark.createDataFrame([(i, text, "clash") for i, text, _ in corpus], "doc_id long, text string, terms string")
    labels = spark.createDataFrame([(i, t) for i, _, t in corpus if i is not None and i % 5], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, labels).collect()
    assert len(scores) == len(corpus)
    toxic = {i: t for i, _, t in corpus}
    assert all((r.score >= 0.5) == bool(toxic[r.doc_id]) for r in scores if toxic[r.doc_id] is not None)
    assert all(r.score > 0.5 for r in scores if r.doc_id in (2002, None))
    assert all(0 <= r.score <= 1 and r.doc_id not in [v.doc_id for v in r.neighbours] for r in scores)
    examples = spark.createDataFrame([(text, t) for _, text, t in corpus if t is not None], "text string, toxic int")
    assert toxicity.telling_words(examples) == ["boor", "dolt", "lout", "oaf", "twit"]


def test_tables_without_texts_or_labels(spark, corpus):
    docs = spark.createDataFrame([(1, "twit")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 1), (1, None)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
    assert [r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()] == [0.0]
    assert [r.score for r in toxicity.score_toxicity(docs, labels).collect()] == [1.0]
