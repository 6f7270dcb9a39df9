"""Stages of the corpus pipeline on ids that repeat or are missing. All texts are made up for the test."""

import random

import corpus_pipeline


def test_one_row_of_each_group_whatever_the_ids(spark):
    rng = random.Random(5)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(200)) for _ in range(5))
    rows = [
        (1, a, "first"), (1, a, "again"),  # delivered twice
        (None, b, "x"), (None, b, "x"), (None, b, "x"),  # copies without an id
        (7, a, "copy"), (7, c, "clean"),  # different texts with one id
        (None, d, "unnamed"), (9, d, "named"), (8, d, "least"),
        (None, e, "alone"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(got, key=str) == sorted([(1, a), (None, b), (7, c), (8, d), (None, e)], key=str)


def test_columns_of_any_name_stay_as_they_are(spark, tmp_path):
    words = " ".join(f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz")
    texts = [words, words + " more", None, "", "plain words again", "plain words again", "password = hunter2hunter"]  # made up
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in enumerate(texts)] + [(None, words, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.selectExpr("*", "0.123 AS score", "'i' AS items", "'s' AS secrets", "7 AS n_words", "doc_id AS rejected", "'x' AS ids")
    spark.createDataFrame([("b", "nothing of the kind")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    for stage in (corpus_pipeline.known_language, corpus_pipeline.without_benchmark_text, corpus_pipeline.without_secrets):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert len(rows) == (6 if stage is corpus_pipeline.known_language else 8)
        for r in rows:
            assert [r[c] for c in docs.columns if c not in ("text", "n_chars")] == [before[r.doc_id][c] for c in docs.columns if c not in ("text", "n_chars")]
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
