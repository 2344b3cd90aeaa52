"""Clusters by bit planes against plain whole-number arithmetic."""

import hashlib
import math
import random

import numpy as np
import pytest

from echofleet.llm import vector_clusters

COLUMNS = "vec_id long, embedding array<float>, planes string"


def _clusters(vectors, k, rounds):
    """The same clusters with Python's own integers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in first]

    def assign():
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [(row.index(min(row)), min(row)) for row in apart]

    for _ in range(rounds):
        own = assign()
        for c in range(len(centroids)):
            members = [v for (_, v), (at, _) in zip(kept, own) if at == c]
            if members:
                centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    own = assign()
    return sorted((i, c, d, sum(x for at, x in own if at == c), sum(x for _, x in own), centroids[c]) for (i, _), (c, d) in zip(kept, own))


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: three clouds, repeated rows and ones that must be left out."""
    draw = random.Random(3)
    middles = [[draw.uniform(-2, 2) for _ in range(64)] for _ in range(3)]
    out = [(i, [float(np.float32(m + draw.gauss(0, 0.5))) for m in middles[i % 3]]) for i in range(90)]
    out += [out[4], out[4], (200, [0.0] * 64), (201, [-1.0] * 64)]
    return out + [(300, None), (301, []), (302, [1.0] * 63), (303, [1.0] * 65), (304, [None] + [1.0] * 63), (305, [math.nan] + [1.0] * 63), (306, [math.inf] + [1.0] * 63)]


@pytest.mark.parametrize("k", [5, 200])
def test_clusters(spark, vectors, k):
    frame = spark.createDataFrame([(i, v, "own") for i, v in vectors], COLUMNS).repartition(3)
    rows = vector_clusters.cluster_vectors(frame, k=k).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], r["centroid"]) for r in rows) == _clusters(vectors, k, 3)


def test_planes():
    numbers = np.random.default_rng(1).integers(-(2**27), 2**27, (20, 64))
    planes = vector_clusters.pack(numbers, 28)
    assert (vector_clusters.unpack(planes) == numbers).all()
    assert (vector_clusters.dot_products(planes, planes[:7]) == numbers @ numbers[:7].T).all()


def test_no_vectors(spark):
    assert vector_clusters.cluster_vectors(spark.createDataFrame([(1, None, "x")], COLUMNS)).count() == 0
    assert vector_clusters.cluster_vectors(spark.createDataFrame([], COLUMNS)).count() == 0


def test_too_large_components_are_an_error(spark):
    with pytest.raises(ValueError, match="too large"):
        vector_clusters.cluster_vectors(spark.createDataFrame([(1, [3e7] * 64, "x")], COLUMNS))
