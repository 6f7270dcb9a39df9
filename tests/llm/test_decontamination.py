"""Benchmark overlap against a brute-force version over small made-up texts."""

import random
import re

from analogcast.llm.decontamination import benchmark_overlap

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def brute_force(text, items, window):
    w, hit, found = words(text), set(), set()
    for item, body in items:
        p = words(body)
        k = min(window, len(p))
        grams = {tuple(p[i : i + k]) for i in range(len(p) - k + 1)} if k else set()
        for i in range(len(w) - k + 1):
            if tuple(w[i : i + k]) in grams:
                hit |= set(range(i, i + k))
                found.add(item)
    return len(w), len(hit), sorted(found - {None})


def test_matches_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "Be", "cé", "dog", "ENDE", "f-g", "7", "É", "x" * 40])
    items = [(f"i{i}", " ".join(word() for _ in range(n))) for i, n in enumerate((1, 3, 4, 5, 5, 9, 30, 200, 0))] + [("i0", "only once"), (None, "a a a"), ("none", None)]
    items[0] = ("i0", "unique")
    texts = [" ".join(rng.choice([word(), word(), rng.choice(items)[1] or "unique"]) for _ in range(rng.choice([1, 8, 60, 700]))) for _ in range(120)]
    rows = list(enumerate([*texts, None, "", "!?", "unique", items[7][1].upper()]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS items")
    got = benchmark_overlap(docs, spark.createDataFrame(items, "item_id string, text string"), window=5)
    assert got.columns == ["doc_id", "text", "n_words", "n_hit", "items"]
    for r in got.collect():
        assert (r.n_words, r.n_hit, r["items"]) == brute_force(rows[r.doc_id][1], items, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(docs, none).collect()] == [(2, 0, [])]
    assert benchmark_overlap(docs.limit(0), none).collect() == []


def test_items_without_an_id_are_searched(spark):
    docs = spark.createDataFrame([(1, "see one two three here")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "One two three"), ("a", "two three here")], "item_id string, text string")
    assert [(r.n_hit, r["items"]) for r in benchmark_overlap(docs, items.where("item_id IS NULL")).collect()] == [(3, [])]
    assert [(r.n_hit, r["items"]) for r in benchmark_overlap(docs, items).collect()] == [(4, ["a"])]
