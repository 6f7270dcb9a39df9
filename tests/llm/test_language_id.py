"""Held-out accuracy and odd texts. All texts are made up for the test."""

import random
from collections import Counter
from math import log2

import pytest

from analogcast.llm import language_id
from analogcast.llm.language_id import held_out, identify_language, train_language_model

SYLLABLES = {"xx": ["ka", "ro", "Ti", "mu"], "yy": ["sch", "ein", "ver", "ö"], "zz": ["ção", "es", "lha", "re"]}


def test_held_out_languages(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.choice([1, 2, 3]))) for _ in range(rng.choice([4, 80]))]
        rows.append((i, " ".join(words), lang if i % 11 else None))
    odd = [(1000, None, "xx"), (1001, "", "xx"), (1002, "½ ² 12 – 34 … !", None), (1003, "жщ" * 400, None), (None, "karo", "xx")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").selectExpr("*", "'x' AS score").withColumn("held_out", held_out("doc_id", 4, 2))
    model = train_language_model(docs.where("NOT held_out"))
    got = {r.doc_id: r for r in identify_language(docs, model).collect()}
    tested = [(got[i].lang_pred, lang) for i, _, lang in rows if lang and got[i].held_out]
    assert len(tested) > 40 and sum(a == b for a, b in tested) >= 0.98 * len(tested)
    assert sum(got[i].rejected for i, _, _ in rows) == 0
    assert [(got[i].lang_pred, got[i].score, got[i].rejected) for i in (1000, 1001, 1002)] == [("und", 0.0, True)] * 3
    assert got[1003].rejected and got[1003].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    model = train_language_model(docs)
    assert model is None
    assert [r.lang_pred for r in identify_language(docs, model).collect()] == ["und"]


def plain_model(words):
    """Interpolated Kneser-Ney probabilities of one language's words, straight from their definition."""
    size, top = language_id.ORDER, Counter()
    for w in words:
        padded = " " * (size - 1) + w + " "
        top.update(padded[i - size + 1 : i + 1] for i in range(size - 1, len(padded)))
    levels = [top]
    for _ in range(size - 1):
        levels.insert(0, Counter(r[1:] for r in levels[0]))
    return levels


def plain_entropy(levels, floor, words):
    def p(run):
        if not run:
            return floor
        counts = levels[len(run) - 1]
        after = [c for r, c in counts.items() if r[:-1] == run[:-1]]
        if not after:
            return p(run[1:])
        once, twice = (sum(c == n for c in counts.values()) for n in (1, 2))
        d = min(0.9, max(0.1, once / max(once + 2 * twice, 1)))
        return (max(counts[run] - d, 0) + d * len(after) * p(run[1:])) / sum(after)

    runs = [(" " * 3 + w + " ")[i - 3 : i + 1] for w in words for i in range(3, len(w) + 4)]
    return -sum(log2(p(r)) for r in runs) / len(runs)


@pytest.mark.parametrize("terms", [10**6, 60])
def test_scores_equal_a_plain_model_over_all_runs(spark, monkeypatch, terms):
    monkeypatch.setattr(language_id, "PART_TERMS", terms)
    rng = random.Random(3)
    own = {lang: ["".join(rng.choice(letters) for _ in range(rng.randint(1, 6))) for _ in range(60)] for lang, letters in (("aa", "abcdö"), ("bb", "cdefg"))}
    docs = spark.createDataFrame([(" ".join(w), lang) for lang, w in own.items()], "text string, lang string")
    model = train_language_model(docs)
    assert (model.parts > 1) == (terms == 60)
    floor = 1 / (len({c for w in own.values() for x in w for c in x} | {" "}) + 1)
    asked = [["cd", "dcd", "ab"], ["gfe", "xyz"], ["ö"]]
    got = identify_language(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(asked)], "i int, text string"), model).orderBy("i").collect()
    for r, words in zip(got, asked):
        want = {lang: plain_entropy(plain_model(w), floor, words) for lang, w in own.items()}
        assert r.lang_pred == min(want, key=want.get) and abs(r.cross_entropy - min(want.values())) < 1e-4
