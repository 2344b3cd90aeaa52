"""Chunking and retrieval on made-up texts, questions and vectors."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from echofleet.operators import search


def _brute_knn(ids, vecs, k):
    out = {}
    for i, q in zip(ids, vecs):
        d = [(float(np.sqrt(((q - v) ** 2).sum())), j) for j, v in zip(ids, vecs) if j != i]
        out[i] = [j for _, j in sorted(d)[:k]]
    return out


def test_knn_fewer_rows_than_k(spark):
    df = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<float>")
    hits = search.nearest(df, df.withColumnRenamed("vec_id", "query_id"), 4, exclude_self=True)
    assert hits.filter("query_id = 1").orderBy("rank").select("hit_id").collect() == [(2,), (3,)]


def test_ivf_recall(spark):
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(10, 16)) * 4
    vecs = np.vstack([c + rng.normal(size=(40, 16)) for c in centers])
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vecs)], "vec_id long, embedding array<float>")
    exact = search.nearest(df, df.withColumnRenamed("vec_id", "query_id"), 4, exclude_self=True)
    index = search.CellIndex(df)
    approx = search.nearest(index.rows, index.visits(df.withColumnRenamed("vec_id", "query_id")), 4, exclude_self=True)
    recall = exact.join(approx, ["query_id", "hit_id"]).count() / exact.count()
    assert recall >= 0.9


def test_ties_beyond_any_candidate_list(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(101, 301)] + [(i, [1.0, 2.0]) for i in range(1, 5)],
                               "vec_id long, embedding array<float>")
    hits = search.nearest(df, df.withColumnRenamed("vec_id", "query_id"), 4, exclude_self=True, block=60)
    got = {r["query_id"]: r["ids"] for r in hits.groupBy("query_id").agg(F.sort_array(F.collect_list("hit_id")).alias("ids")).collect()}
    assert len(got) == 204 and got[150] == [1, 2, 3, 4] and got[2] == [1, 3, 4, 101]


def test_an_outlier_finds_neighbours_through_the_index(spark):
    df = spark.createDataFrame([(1, [0.0, 0.0]), (2, [0.1, 0.0]), (3, [0.0, 0.1]), (4, [0.1, 0.1]), (5, [90.0, 90.0])],
                               "vec_id long, embedding array<float>")
    index = search.CellIndex(df, share=0.1)
    hits = search.nearest(index.rows, index.visits(df.withColumnRenamed("vec_id", "query_id")), 4, exclude_self=True)
    assert hits.groupBy("query_id").count().filter("count = 4").count() == 5


def test_memory_of_a_block_does_not_grow_with_questions_times_chunks():
    n = 3000
    rows = pa.table({"hit_id": [0] * n, "s1": [f"{i:05d}" for i in range(n)], "s2": [0] * n, "words": [["a", f"w{i}"] for i in range(n)]})
    asked = pa.table({"query_id": list(range(n)), "words": [[f"w{i}"] for i in range(n)]})
    tracemalloc.start()
    hits = search.shared_word_hits(asked, rows, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * n * n / 4
    assert hits.column("s1").to_pylist()[2:6] == ["00001", "00000", "00002", "00000"]
