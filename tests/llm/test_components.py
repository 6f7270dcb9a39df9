"""Connected components against a search over small random graphs."""

import random

import pytest

from analogcast.llm.components import connected_components


@pytest.mark.parametrize("links", [400, 60, 0])
def test_smallest_reachable_node(spark, links):
    rng = random.Random(links)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(links)] + [(1000 + i, 1001 + i) for i in range(40)] + [(5000, 5000 + i) for i in range(50)]
    label = {x: x for p in pairs for x in p}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(label[a], label[b])
            changed |= label[a] != m or label[b] != m
            label[a] = label[b] = m
    got = {r.node: r.component for r in connected_components(spark.createDataFrame([*pairs, (None, 3)], "a long, b long")).collect()}
    assert got == {k: v for k, v in label.items() if any(k in p and p[0] != p[1] for p in pairs)}
