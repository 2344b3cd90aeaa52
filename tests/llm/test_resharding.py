"""Resharding: the flow against exhaustive search, and whole layouts of small made-up corpora."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from echofleet.llm import resharding

COLUMNS = "doc_id long, text string, Shard string, file string, row string"


def _cheapest(supply, room, cost):
    """Lowest cost over all ways to place the units of supply one by one."""
    units = [s for s, n in enumerate(supply) for _ in range(n)]
    best = None
    for targets in itertools.product(range(len(room)), repeat=len(units)):
        if all(targets.count(t) <= room[t] for t in range(len(room))):
            price = sum(cost[s][t] for s, t in zip(units, targets))
            best = price if best is None else min(best, price)
    return best


def test_flow_is_the_cheapest():
    draw = random.Random(1)
    for _ in range(60):
        supply = np.array([draw.randint(0, 2) for _ in range(3)])
        room = np.array([draw.randint(0, 3) for _ in range(2)] + [6])
        cost = np.array([[draw.randint(0, 5) for _ in range(3)] for _ in range(3)], float)
        flow = resharding.cheapest_flow(supply, room, cost)
        assert (flow >= 0).all() and (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) <= room).all()
        assert (flow * cost).sum() == _cheapest(supply.tolist(), room.tolist(), cost)


def test_too_little_room_is_an_error():
    with pytest.raises(ValueError, match="capacities"):
        resharding.cheapest_flow(np.array([5]), np.array([4]), np.zeros((1, 1)))


def test_moves_are_few():
    blocks = [(0, b, 10) for b in range(10)] + [(1, b, 10) for b in range(2)]
    moves = resharding.choose_moves(blocks, [0, 1], np.array([60, 60]))
    assert sorted(moves) == [(0, b, 1) for b in range(6, 10)]


def _rows(n):
    draw = random.Random(2)
    out = [(i, "é" * draw.randint(0, 60), "own", "f", "r") for i in range(n)]
    return out + [(n, None, None, None, None), (n + 1, "", "own", "f", "r"), (5, "again", "own", "f", "r"), (5, "again", "own", "f", "r"), (None, "long " * 200, "own", "f", "r")]


def test_resharded_corpus(spark, scratch):
    docs = spark.createDataFrame(_rows(400), COLUMNS)
    old = resharding.write_shards(docs, F.when(F.col("doc_id") < 250, 0).otherwise(F.col("doc_id") % 3 + 1), f"{scratch}/old +1")
    new = resharding.reshard(spark, old, 6)
    rows = new.read(spark).collect()
    assert Counter((r["doc_id"], r["text"], r["file"], r["row"]) for r in rows) == Counter((i, t, f, r) for i, t, _, f, r in _rows(400))
    for shard in range(6):
        mine = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in mine) == list(range(len(mine)))
    sizes = [sum(len((r["text"] or "").encode()) + 1 for r in rows if r["shard"] == s) for s in range(6)]
    assert max(sizes) - min(sizes) < 20
    assert len(old.read(spark).collect()) == len(rows)


def test_files_without_moving_rows_stay(spark, scratch):
    docs = spark.createDataFrame([(i, "x" * 9) for i in range(90)], "doc_id long, text string").coalesce(1)
    old = resharding.write_shards(docs, F.when(F.col("doc_id") < 60, 0).when(F.col("doc_id") < 80, 1).otherwise(2), f"{scratch}/old")
    new = resharding.reshard(spark, old, 3)
    assert sorted(f.split("shard=")[1][0] for f in new.folders[f"{scratch}/old"]) == ["1", "2"]
    kept = {r["doc_id"] for r in new.read(spark).collect() if r["shard"] == 0}
    assert kept == set(range(30))


def test_even_and_empty_corpora_keep_their_layout(spark, scratch):
    docs = spark.createDataFrame([(i, "same") for i in range(8)], "doc_id long, text string")
    even = resharding.write_shards(docs, F.col("doc_id") % 2, f"{scratch}/even")
    assert resharding.reshard(spark, even, 2) is even
    empty = resharding.write_shards(docs.limit(0), F.lit(0), f"{scratch}/empty")
    assert resharding.reshard(spark, empty, 4).read(spark).count() == 0
