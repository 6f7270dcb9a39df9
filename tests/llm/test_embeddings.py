"""Near-duplicate vectors against all pairs of small random ones."""

import numpy as np
import pytest

from analogcast.llm import embeddings


def brute_force(rows, threshold):
    ok = lambda v: bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    cos = lambda a, b: np.dot(np.array(a, float), np.array(b, float)) / (np.linalg.norm(a) * np.linalg.norm(b))
    links = {i: [j for j, w, m in rows if i != j and l is not None and l == m and ok(v) and ok(w) and len(v) == len(w) and cos(v, w) >= threshold] for i, v, l in rows}
    label = {i: i for i in links}
    changed = True
    while changed:
        changed = False
        for i, others in links.items():
            for j in others:
                if label[i] > label[j]:
                    label[i], changed = label[j], True
    return sorted((i, len(links[i]), label[i], label[i] == i) for i in links)


@pytest.mark.parametrize("tile,size", [(2048, 40), (9, 40), (2048, 5)])
def test_matches_all_pairs(spark, monkeypatch, tile, size):
    monkeypatch.setattr(embeddings, "TILE", tile)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, size))
    rows = [(int(i), np.float32(centres[rng.integers(12)] + rng.normal(size=size) * rng.choice([0, 0.2, 0.35])).tolist(), int(rng.integers(2))) for i in rng.permutation(160)]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [None] * size, [1.0, 2.0], [1.0, 2.1]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], rows[0][2])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "7 AS node", "8 AS n_links")
    got = sorted(map(tuple, embeddings.near_duplicate_vectors(df).collect()))
    assert got == brute_force(rows, 0.93)
    assert embeddings.near_duplicate_vectors(df.limit(0)).collect() == []
