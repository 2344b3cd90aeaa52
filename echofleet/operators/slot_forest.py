"""A random forest over one-hot slots whose cost follows the slots that rows fill.

MLlib's trainer holds a bin for every feature of every row, so a slot per
device makes it grow with rows times devices. Here a row is one slot per
category column and one bin per number. Each level of all trees is one pass:
tasks sum the classes of their rows by node and sampled feature, Spark adds
the sums up and picks each node's best split. What a slot's own rows leave of
a node is the other side of the split. The result is an MLlib model.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echofleet.session import shared_dir, ship_package
from echofleet.sources.tables import remove_folder

#: Rows that a task routes through the trees at once.
BLOCK_ROWS = 65_536
#: Chances of at most 0, 1, 2, ... draws of a row in a bootstrap sample.
DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
SUMS = "tree int, node int, feature int, bin int, n long, no double, yes double"
NODE = ("treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
        "gain double, leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>")


def times_drawn(row_seeds: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is in a tree's bootstrap sample: a Poisson draw that only the row and the tree decide."""
    x = row_seeds + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(DRAWS, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53, side="right")


class Trees:
    """All trees by node number: the children of node i are 2i + 1 and 2i + 2; ``feature`` is -1 where a node isn't split."""

    def __init__(self, count: int, depth: int):
        shape = (count, 2 ** (depth + 1) - 1)
        self.feature, self.column, self.cut = (np.full(shape, -1, np.int32) for _ in range(3))
        self.classes, self.rows, self.gain = np.zeros((*shape, 2)), np.zeros(shape, np.int64), np.zeros(shape)

    def nodes_of(self, tree: int, features: np.ndarray, bins: np.ndarray, levels: int) -> np.ndarray:
        """The node that each row reaches."""
        split, column, cut = self.feature[tree], self.column[tree], self.cut[tree]
        node, at = np.zeros(len(features), np.int64), np.arange(len(features))
        for _ in range(levels):
            where, wanted = column[node], split[node]
            right = (features[at, where] == wanted) & (bins[at, where] >= cut[node])
            node = np.where(wanted >= 0, 2 * node + 1 + right, node)
        return node


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, n = [], 0
    for batch in batches:
        held, n = [*held, batch], n + len(batch)
        if n >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def class_sums(trees: Trees, level: int, sampled: dict[int, np.ndarray], n_features: int, thresholds: list[np.ndarray], block: pa.Table) -> list[np.ndarray]:
    """Columns of ``SUMS``: rows and weights of both classes per open node (feature -1), and per sampled feature and filled bin.

    ``sampled`` has each tree's sorted node * n_features + feature.
    """
    column = lambda name: block.column(name).to_numpy()
    slots = [column(c) for c in block.column_names if c.startswith("slot_")]
    numbers = [np.searchsorted(t, column(f"number_{j}")) for j, t in enumerate(thresholds)]
    first = n_features - len(numbers)
    features = np.stack([*slots, *[np.full(len(block), first + j) for j in range(len(numbers))]], 1).astype(np.int64)
    bins = np.stack([*[(s >= 0).astype(np.int64) for s in slots], *numbers], 1)
    seeds, target, weight = column("seed").view(np.uint64), column("target"), column("weight")
    out = []
    for tree, wanted in sampled.items():
        drawn = times_drawn(seeds, tree)
        at = np.flatnonzero(drawn)
        node = trees.nodes_of(tree, features[at], bins[at], level)
        opened = np.unique(wanted // n_features)
        inside = np.isin(node, opened)
        at, node = at[inside], node[inside]
        times = drawn[at]
        keys = node[:, None] * n_features + features[at]
        place = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
        row, col = np.nonzero((wanted[place] == keys) & (bins[at] > 0))
        for owner, key, bin_ in ((np.arange(len(at)), node * (n_features + 1), np.zeros(len(at), np.int64)),
                                 (row, node[row] * (n_features + 1) + features[at[row], col] + 1, bins[at[row], col])):
            groups, group = np.unique(key * 64 + bin_, return_inverse=True)
            n, w, yes = times[owner], (times * weight[at])[owner], target[at][owner] == 1
            nodes, feature = np.divmod(groups // 64, n_features + 1)
            out.append([np.full(len(groups), tree), nodes, feature - 1, groups % 64, np.bincount(group, n, len(groups)),
                        np.bincount(group, w * ~yes, len(groups)), np.bincount(group, w * yes, len(groups))])
    return [np.concatenate(c) for c in zip(*out)]


def _impurity(no, yes):
    return 1 - (no * no + yes * yes) / ((no + yes) * (no + yes))


def best_splits(sums: DataFrame) -> DataFrame:
    """Per tree and node its rows and classes, and the split with the highest Gini gain, if any: rows from ``cut`` up go right."""
    node, above = Window.partitionBy("tree", "node"), Window.partitionBy("tree", "node", "feature").orderBy(F.col("bin").desc())
    total = {c: F.max(F.when(F.col("feature") < 0, F.col(c))).over(node).alias(f"all_{c}") for c in ("n", "no", "yes")}
    sides = sums.select("*", *total.values()).select(
        "tree", "node", "feature", "bin", "all_n", "all_no", "all_yes", *[F.sum(c).over(above).alias(c) for c in total])
    left = {c: F.greatest(F.col(f"all_{c}") - F.col(c), F.lit(0.0)) for c in ("no", "yes")}
    weight, right_weight, left_weight = F.col("all_no") + F.col("all_yes"), F.col("no") + F.col("yes"), left["no"] + left["yes"]
    gain = _impurity(F.col("all_no"), F.col("all_yes")) - (right_weight * _impurity(F.col("no"), F.col("yes"))
                                                            + left_weight * _impurity(left["no"], left["yes"])) / weight
    splits = (F.col("feature") >= 0) & (F.col("n") < F.col("all_n")) & (right_weight > 0) & (left_weight > 0)
    # Rounding keeps the order in which sums were added from deciding between equal gains.
    ranked = sides.withColumn("gain", F.when(splits, F.round(gain, 12)))
    best = F.max_by(F.struct("feature", F.col("bin").alias("cut"), "n", "no", "yes", "gain"),
                    F.when(F.col("gain") > 0, F.struct("gain", -F.col("feature"), -F.col("bin"))))
    return ranked.groupBy("tree", "node").agg(*[F.first(f"all_{c}").alias(c) for c in total], best.alias("best"))


def grow(rows: DataFrame, forest: RandomForestClassifier, slots: list[int], thresholds: list[np.ndarray]) -> Trees:
    """Trees over ``seed``, ``target``, ``weight``, ``slot_*`` (-1: none) and ``number_*``; ``slots`` counts each column's slots."""
    spark = rows.sparkSession
    ship_package(spark)
    count, depth, seed = forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()
    n_features = sum(slots) + len(thresholds)
    column_of = np.concatenate([np.repeat(np.arange(len(slots)), slots), len(slots) + np.arange(len(thresholds))])
    trees, per_node = Trees(count, depth), math.ceil(math.sqrt(n_features))
    opened = {t: [0] for t in range(count)}
    for level in range(depth):
        sampled = {t: np.concatenate([np.sort(np.random.default_rng([seed, t, i]).choice(n_features, per_node, replace=False)) + i * n_features
                                      for i in sorted(nodes)]) for t, nodes in opened.items() if nodes}
        if not sampled:
            break
        sent = spark.sparkContext.broadcast((trees, sampled))

        def sums(batches: Iterator[pa.RecordBatch], level=level, sent=sent) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches):
                found = class_sums(sent.value[0], level, sent.value[1], n_features, thresholds, block)
                kinds = [pa.int32()] * 4 + [pa.int64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(k.to_pandas_dtype())) for c, k in zip(found, kinds)],
                                                 [c.split()[0] for c in SUMS.split(", ")])

        added = rows.mapInArrow(sums, SUMS).groupBy("tree", "node", "feature", "bin").agg(*[F.sum(c).alias(c) for c in ("n", "no", "yes")])
        found = best_splits(added).collect()
        sent.destroy()
        if not found:
            raise ValueError("a forest needs training rows")
        opened = {t: [] for t in range(count)}
        for r in found:
            t, i, best = r["tree"], r["node"], r["best"]
            trees.rows[t, i], trees.classes[t, i] = r["n"], (r["no"], r["yes"])
            if best is None:
                continue
            trees.feature[t, i], trees.column[t, i], trees.cut[t, i] = best["feature"], column_of[best["feature"]], best["cut"]
            trees.gain[t, i] = best["gain"]
            right = np.array([best["no"], best["yes"]])
            rest = trees.classes[t, i] - right
            rest[rest < 1e-9 * trees.classes[t, i].sum()] = 0
            for child, n, classes in ((2 * i + 1, r["n"] - best["n"], rest), (2 * i + 2, best["n"], right)):
                trees.rows[t, child], trees.classes[t, child] = n, classes
                if classes.min() > 0:
                    opened[t].append(child)
    return trees


def _stored_nodes(trees: Trees, slots: int, thresholds: list[np.ndarray]) -> Iterator[tuple]:
    """Every tree's nodes in depth-first order, as MLlib stores them."""
    for t in range(len(trees.feature)):
        ids, order, stack = {}, [], [0]
        while stack:
            i = stack.pop()
            ids[i] = len(order)
            order.append(i)
            if trees.feature[t, i] >= 0:
                stack += [2 * i + 2, 2 * i + 1]
        for i in order:
            no, yes = map(float, trees.classes[t, i])
            feature, inner = int(trees.feature[t, i]), trees.feature[t, i] >= 0
            cut = 0.5 if feature < slots else float(thresholds[feature - slots][trees.cut[t, i] - 1])
            yield t, (ids[i], float(yes > no), _impurity(no, yes), [no, yes], int(trees.rows[t, i]), float(trees.gain[t, i]) if inner else -1.0,
                      ids[2 * i + 1] if inner else -1, ids[2 * i + 2] if inner else -1, (feature, [cut] if inner else [], -1))


def as_model(spark: SparkSession, trees: Trees, forest: RandomForestClassifier, slots: int, thresholds: list[np.ndarray]) -> RandomForestClassificationModel:
    """The trees as an MLlib model, by way of its storage format, which later versions of Spark keep reading."""
    path = f"{shared_dir(spark)}/echofleet/{spark.sparkContext.applicationId}/forest-{uuid.uuid4().hex}"
    params = {p.name: v for p, v in forest.extractParamMap().items()}

    def about(kind: str, uid: str, leave: tuple = (), **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.classification.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                           "uid": uid, "paramMap": {k: v for k, v in params.items() if k not in leave}, "defaultParamMap": {}} | more)

    only_forest = ("numTrees", "featureSubsetStrategy", "subsamplingRate", "bootstrap")
    whole = about("RandomForestClassificationModel", forest.uid, numFeatures=slots + len(thresholds), numClasses=2, numTrees=len(trees.feature))
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    each = [(t, about("DecisionTreeClassificationModel", f"{forest.uid}_{t}", only_forest), 1.0) for t in range(len(trees.feature))]
    spark.createDataFrame(each, "_1 int, _2 string, _3 double").write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(list(_stored_nodes(trees, slots, thresholds)), NODE).write.parquet(f"{path}/data")
    model = RandomForestClassificationModel.load(path)
    remove_folder(spark, path)
    return model
