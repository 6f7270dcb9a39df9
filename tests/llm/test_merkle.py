"""Merkle manifests against a plain recursive build. All rows are made up for the test."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from analogcast.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and for each leaf its siblings from its own level up."""
    level, groups, proofs = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        runs = [range(i, min(i + 8, len(level))) for i in range(0, len(level), 8)]
        for run in runs:
            for i in run:
                for leaf in groups[i]:
                    proofs[leaf] += [level[j] for j in run if j != i]
        groups = [[leaf for i in run for leaf in groups[i]] for run in runs]
        level = [h(*[level[i] for i in run]) for run in runs]
    return level[0], proofs


def plain_manifest(rows):
    """``(doc_id, lang, leaf)`` to ``subroot, root, proof`` of each row."""
    langs = sorted({lang for _, lang, _ in rows}, key=lambda x: (x is not None, (x or "").encode()))
    first = lambda x: (x is not None, x if x is not None else 0)
    trees = {lang: sorted([r for r in rows if r[1] == lang], key=lambda r: (first(r[0]), r[2])) for lang in langs}
    built = {lang: plain_tree([r[2] for r in rs]) for lang, rs in trees.items()}
    root, above = plain_tree([built[lang][0] for lang in langs])
    return [(*r, built[lang][0], root, "".join(built[lang][1][i] + above[k])) for k, lang in enumerate(langs) for i, r in enumerate(trees[lang])]


@pytest.mark.parametrize("counts", [{"en": 1}, {"en": 9}, {None: 700, "en": 4500, "é": 1, "z": 8, "Z": 65}, {f"l{i}": 2 for i in range(70)}])
def test_matches_a_plain_build(spark, counts):
    rng = random.Random(6)
    rows = [(rng.choice([None, rng.randrange(10**6)]) if rng.random() < 0.05 else rng.randrange(10**6), lang, h(str(rng.random()))) for lang, n in counts.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").selectExpr("*", "'old' AS root", "doc_id AS at", "'t' AS tree")
    out = merkle.with_merkle_paths(df, "leaf", "lang", ["doc_id"])
    assert out.columns == ["doc_id", "lang", "leaf", "at", "tree", "subroot", "root", "path"]
    got = out.select("doc_id", "lang", "leaf", "subroot", "root", merkle.proof_text(F.col("path")), merkle.folded_root(F.col("leaf"), F.col("path")).alias("folded")).collect()
    want = [(i, lang, leaf, sub, root, "".join(proof)) for i, lang, leaf, sub, root, proof in plain_manifest(rows)]
    assert sorted([tuple(r)[:6] for r in got], key=str) == sorted(want, key=str)
    assert {r.folded for r in got} == {want[0][4]}


def test_equal_rows_and_an_empty_table(spark):
    df = spark.range(600).selectExpr("7L AS doc_id", "'en' AS lang", f"'{h('x')}' AS leaf")
    got = merkle.with_merkle_paths(df, "leaf", "lang", ["doc_id"]).select("root", merkle.folded_root(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(got) == 600 and {r.root for r in got} == {r.folded for r in got} == {plain_tree([h("x")] * 600)[0]}
    assert merkle.with_merkle_paths(df.limit(0), "leaf", "lang", ["doc_id"]).collect() == []


def test_digest_of_a_record(spark):
    row = spark.createDataFrame([(12, None, "é:")], "a long, b string, c string").select(merkle.record_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert row == h("2:12", "-", "3:é:")
