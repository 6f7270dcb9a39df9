"""Repeated passages against a brute-force version over small made-up texts."""

import random

from analogcast.llm.substrings import remove_repeated_passages


def brute_force(rows, window):
    first, kept = {}, []
    for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        w = (t or "").encode().split()
        for s in range(len(w) - window + 1):
            first.setdefault(tuple(w[s : s + window]), (i, s))
    for i, t in rows:
        w = (t or "").encode().split()
        gone = set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s : s + window])] != (i, s):
                gone |= set(range(s, s + window))
        kept.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return kept


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "be", "cé", "dog", "Ende", "f g", "x."])
    passages = [" ".join(word() for _ in range(n)) for n in (6, 7, 9, 30, 80)]
    rows = [(i, " ".join(rng.choice([word(), word(), word(), rng.choice(passages)]) for _ in range(rng.choice([0, 1, 5, 40])))) for i in rng.sample(range(1000), 300)]
    rows += [(1001, None), (1002, ""), (1003, " \t\n"), (1004, "a " * 5000), (1005, rows[0][1]), (None, passages[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n_words", "'x' AS page").repartition(3).checkpoint()
    got = remove_repeated_passages(docs, window=7).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute_force(rows, 7), key=str)
    assert sum(r.n_removed > 0 for r in got) > 100


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []
