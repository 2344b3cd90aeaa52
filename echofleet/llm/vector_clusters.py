"""Centroid clustering of whole-number vectors by bit planes and popcounts.

A vector has 64 components, so one bit of all of them fills one 64-bit word:
a vector of b-bit components becomes b words, its bit planes. The dot product
of two vectors is the weighted number of bits that their planes share, which
gives exact distances from AND and popcount alone. Packed vectors take 8 * b
bytes and are written once; every round reads them, assigns them inside the
tasks and shuffles one row of sums per cluster and task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echofleet.llm.storage import stored
from echofleet.session import ship_package

SIZE = 64
#: Components below 2**27 keep every squared distance within 64 bits.
MOST_BITS = 28


def plane_weights(bits: int) -> np.ndarray:
    """What a set bit of each plane adds: two's complement, so the last one counts negative."""
    weights = np.int64(1) << np.arange(bits, dtype=np.int64)
    weights[-1] *= -1
    return weights


def pack(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Rows of 64 whole numbers as ``bits`` planes of one 64-bit word each."""
    planes = [np.packbits((vectors >> p & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8") for p in range(bits)]
    return np.concatenate(planes, axis=1)


def unpack(planes: np.ndarray) -> np.ndarray:
    weights, out = plane_weights(planes.shape[1]), np.zeros((len(planes), SIZE), np.int64)
    for p, weight in enumerate(weights):
        plane = np.ascontiguousarray(planes[:, p : p + 1]).view(np.uint8)
        out += weight * np.unpackbits(plane, axis=1, bitorder="little")
    return out


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact dot products of every packed row on the left with every one on the right."""
    weights, out = plane_weights(left.shape[1]), np.zeros((len(left), len(right)), np.int64)
    for p, a in enumerate(weights):
        for q, b in enumerate(weights):
            out += a * b * np.bitwise_count(left[:, p, None] & right[None, :, q])
    return out


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the first one on a tie, and its squared distance."""
    own = (unpack(planes) ** 2).sum(axis=1)
    apart = own[:, None] - 2 * dot_products(planes, centroids) + (unpack(centroids) ** 2).sum(axis=1)
    best = apart.argmin(axis=1)
    return best, apart[np.arange(len(planes)), best]


def _rows(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def _over_planes(packed: DataFrame, bits: int, work: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield work(batch, _rows(batch.column("planes"), bits, np.int64).view(np.uint64))

    return packed.mapInArrow(run, schema)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> tuple[DataFrame, int]:
    """Packed rows (vec_id, planes) of ``floor(scale * x)``, and the number of planes.

    Vectors of another length and those with a null or non-finite component
    are left out. A component of 2**27 or more after scaling is an error,
    since distances would no longer fit a 64-bit number.
    """
    ship_package(vectors.sparkSession)
    component = F.col("vector")
    finite = F.forall(component, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).filter((F.size(component) == SIZE) & finite)
    largest = kept.agg(F.max(F.array_max(F.transform(component, F.abs)))).first()[0] or 0.0
    bits = int(np.ceil(largest * scale)).bit_length() + 1
    if bits > MOST_BITS:
        raise ValueError(f"a component of {largest} times {scale} is too large for exact distances")

    def planes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pack(np.floor(scale * _rows(batch.column("vector"), SIZE, np.float64)).astype(np.int64), bits)
            lists = pa.ListArray.from_arrays(np.arange(0, packed.size + 1, bits, dtype=np.int32), packed.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists], ["vec_id", "planes"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    return stored(kept.mapInArrow(planes, f"vec_id {kind}, planes array<bigint>"), "vector-planes"), bits


def first_centroids(packed: DataFrame, bits: int, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest hash of seed and id, in that order."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = packed.select(rank.alias("rank"), "planes").orderBy("rank", "planes").limit(k).collect()
    return np.array([r["planes"] for r in rows], np.int64).reshape(-1, bits).view(np.uint64)


def moved_centroids(packed: DataFrame, bits: int, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of each cluster's mean; an empty cluster keeps its own."""

    def sums(batch: pa.RecordBatch, planes: np.ndarray) -> pa.RecordBatch:
        cluster, _ = nearest(planes, centroids)
        values, present = unpack(planes), np.unique(cluster)
        totals = [values[cluster == c].sum(axis=0) for c in present]
        return pa.RecordBatch.from_arrays(
            [pa.array(present, pa.int32()), pa.array([int((cluster == c).sum()) for c in present], pa.int64()), pa.array(totals, pa.list_(pa.int64()))],
            ["cluster", "n", "totals"])

    parts = _over_planes(packed, bits, sums, "cluster int, n bigint, totals array<bigint>")
    totals = F.array(*[F.sum(F.col("totals")[i]) for i in range(SIZE)])
    values = unpack(centroids)
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), totals.alias("totals")).collect():
        values[row["cluster"]] = [total // row["n"] for total in row["totals"]]
    return pack(values, bits)


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 16,
                    rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia and centroid.

    Components become ``floor(scale * x)``; all results are exact whole
    numbers and do not depend on partitioning. ``distance`` is squared,
    ``cluster_inertia`` and ``inertia`` are its sums over the cluster and over
    all. Repeated rows count and are returned as often as they occur; vectors
    left out (see ``whole_vectors``) have no row, and fewer than ``k`` vectors
    make fewer clusters. An empty table gives an empty result.
    """
    packed, bits = whole_vectors(vectors, id_col, vector_col, scale)
    centroids = first_centroids(packed, bits, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(packed, bits, centroids)

    def assign(batch: pa.RecordBatch, planes: np.ndarray) -> pa.RecordBatch:
        cluster, distance = nearest(planes, centroids)
        return pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = packed.schema["vec_id"].dataType.simpleString()
    assigned = stored(_over_planes(packed, bits, assign, f"vec_id {kind}, cluster int, distance bigint"), "vector-clusters")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(c, inertia.get(c, 0), sum(inertia.values()), values) for c, values in enumerate(unpack(centroids).tolist())]
    clusters = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
