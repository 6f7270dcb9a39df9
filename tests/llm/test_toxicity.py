"""The clause grammar, and accuracy on held-out texts. All texts are made up for the test."""

import random

import numpy as np
import pyarrow as pa

from analogcast.llm import toxicity as t
from analogcast.llm.text import column_texts


def read(text):
    """What the grammar finds in a text, with how often."""
    reader = t.ClauseReader(t.ToxicityModel(t._known_words(), frozenset(), None))
    found = np.expm1(reader.found(column_texts(pa.array([text])))[0, :-1]).round().astype(int)
    return {kind: n for kind, n in zip(t.FOUND, found.tolist()) if n}


def test_clauses():
    assert read("what an idiot") == {t.INSULT: 1}
    assert read("you are an idiot") == {t.AIMED: 1}
    assert read("you are not an idiot") == {t.WEAKENED: 1}
    assert read("someone said you are an idiot") == {t.WEAKENED: 1}
    assert read("i will kill you") == {t.THREATENED: 1}
    assert read("how to kill weeds in a garden for you") == {}
    assert read("stupid worthless moron") == {t.INSULT: 1, t.REPEATED: 2}
    for negated in ("you aren't an idiot", "you aren\u2019t an idiot", "someone said: you are an idiot"):
        assert read(negated) == {t.WEAKENED: 1}
    assert read("tu es l'idiot") == read("you're an idiot") == read("'you' are an 'idiot'") == {t.AIMED: 1}
    assert read("not here. you are an idiot") == {t.AIMED: 1}


def test_learns_stems_from_labels(spark):
    rng = random.Random(6)
    plain = ["road", "snow", "glad", "grobe", "river", "the", "a", "of", "slow", "bridge"]
    rows = []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(rng.choice([5, 60]))]
        toxic = int(i % 5 == 0)
        if toxic:
            words[rng.randrange(len(words))] = "glorp" + rng.choice(["", "ish", "en", "ed"])
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (None, "x")], "doc_id long, text string").selectExpr("*", "'x' AS score")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(900, 1), (None, 1), (5000, None)], "doc_id long, toxic int")
    model = t.train_toxicity_model(docs, labels)
    got = {r.doc_id: r.score for r in t.score_toxicity(docs, model).collect()}
    assert all((got[i] >= 0.5) == bool(y) for i, _, y in rows)
    assert got[900] == got[901] < 0.5
    untrained = t.train_toxicity_model(docs, labels.limit(0))
    assert untrained.weights[-1] == t.BIAS
    assert t.score_toxicity(docs.limit(0), untrained).collect() == []


def test_a_sample_of_one_label_keeps_the_share_of_toxic_texts(spark, monkeypatch):
    docs = spark.range(1020).selectExpr("id AS doc_id", "'a plain day' AS text", "CAST(id < 20 AS INT) AS toxic")
    score = lambda: t.score_toxicity(docs.limit(1), t.train_toxicity_model(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))).first().score
    whole = score()
    monkeypatch.setattr(t, "MAX_LABELLED", 100)
    assert abs(score() - whole) < 1e-6
