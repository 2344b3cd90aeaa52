"""Connected components of small graphs against a union of sets."""

import random

import pytest

from echofleet.llm.components import components

DRAW = random.Random(8)
GRAPHS = {
    "none": [],
    "loops": [(1, 1), (2, 2)],
    "stars": [(1, 2), (3, 1), (9, 8), (8, 9)],
    "path": [(k, k + 1) for k in range(40)],
    "shared leaf": [(5, 1), (5, 2), (6, 2), (7, 3)],
    "random": [(DRAW.randrange(80), DRAW.randrange(80)) for _ in range(60)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components(spark, name):
    root = {}
    for a, b in GRAPHS[name]:
        if a != b:
            low, high = sorted((root.setdefault(a, a), root.setdefault(b, b)))
            root = {k: low if r == high else r for k, r in root.items()}
    got = components(spark.createDataFrame(GRAPHS[name], "a long, b long")).collect()
    assert sorted((r.node, r.root) for r in got) == sorted(root.items())
