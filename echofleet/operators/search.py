"""Top-k search of many queries over many rows, block against block.

Queries and rows are dealt into blocks of bounded size by hash. Every block
of queries meets every block of rows in its own task group, which keeps the
best k per query; a window then picks the k best of these. Nothing passes
through the driver but the centres and row counts of an approximate index.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echofleet.session import ship_package

#: Average number of rows, and of queries, in a block.
BLOCK_ROWS = 8192
#: Queries whose distances to a block are held at once.
STRIP = 256
#: Cells of an approximate index, and rows that their centres are fitted on, at most.
MOST_CELLS, FIT_ROWS = 256, 200_000


def _in_blocks(rows: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str, block: int) -> DataFrame:
    """``search(queries, rows)`` for every two blocks of the same ``cell``; there are at most ``MOST_CELLS``."""
    ship_package(rows.sparkSession)
    blocks = F.ceil(F.count("*") / block).cast("int")
    sizes = rows.groupBy("cell").agg(blocks.alias("row_blocks")).join(
        queries.groupBy("cell").agg(blocks.alias("query_blocks")), "cell")

    def dealt(side: DataFrame, own: str, other: str):
        keyed = side.join(F.broadcast(sizes), "cell")
        place = F.pmod(F.xxhash64(*side.columns), F.col(f"{own}_blocks")).cast("int")
        met = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        return keyed.withColumn(f"{own}_block", place).withColumn(f"{other}_block", met).drop("row_blocks", "query_blocks") \
            .groupBy("cell", "query_block", "row_block")

    return dealt(queries, "query", "row").cogroup(dealt(rows, "row", "query")).applyInArrow(search, schema)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _hits(queries: pa.Table, rows: pa.Table, found: list[np.ndarray], value: str, values: list[np.ndarray]) -> pa.Table:
    """A table of hits from each query's row positions and their values."""
    owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
    at = np.concatenate([np.empty(0, np.int64), *found])
    return pa.table({"query_id": queries.column("query_id").take(pa.array(owner)),
                     **{c: rows.column(c).take(pa.array(at)) for c in ("hit_id", "s1", "s2")},
                     value: pa.array(np.concatenate([np.empty(0), *values]))})


def nearest(corpus: DataFrame, queries: DataFrame, k: int = 4, exclude_self: bool = False, corpus_id: str | None = "vec_id",
            tie: tuple[str, str] | None = None, vec_col: str = "embedding", query_id: str = "query_id",
            query_vec: str = "embedding", block: int = BLOCK_ROWS) -> DataFrame:
    """The k rows nearest to each query: query_id, hit_id, s1, s2, distance, rank.

    Euclidean distances in double precision. Ties, however many, go to the
    smaller ``tie`` columns (s1, a string, and s2, a number) and then to the
    smaller id. When both tables have a ``cell`` column (see ``CellIndex``),
    only rows and queries of the same cell are compared.
    """
    s1, s2 = tie or (None, None)
    cell = lambda df: (F.col("cell") if "cell" in df.columns else F.lit(0)).alias("cell")
    rows = corpus.select(cell(corpus), (F.col(corpus_id).cast("long") if corpus_id else F.lit(0).cast("long")).alias("hit_id"),
                         (F.col(s1) if s1 else F.lit("")).alias("s1"), (F.col(s2).cast("long") if s2 else F.lit(0).cast("long")).alias("s2"),
                         F.col(vec_col).alias("vector"))
    asked = queries.select(cell(queries), F.col(query_id).cast("long").alias("query_id"), F.col(query_vec).alias("vector"))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("s1", "s2", "hit_id")])
        found, distances = [], []
        if len(rows) and len(queries):
            points, wanted, ids = _matrix(rows.column("vector")), _matrix(queries.column("vector")), rows.column("hit_id").to_numpy()
            own, norms = queries.column("query_id").to_numpy(), (points**2).sum(1)
            for a in range(0, len(wanted), STRIP):
                part = wanted[a : a + STRIP]
                size = (part**2).sum(1)
                rough = size[:, None] + norms - 2 * part @ points.T
                if exclude_self:
                    rough[own[a : a + STRIP, None] == ids] = np.inf
                # Rounding can't move a distance by more than the slack, so every tie is kept.
                limit = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1] + 1e-9 * (size + norms.max())
                for query, row, most in zip(part, rough, limit):
                    near = np.flatnonzero((row <= most) & np.isfinite(row))
                    exact = np.sqrt(((points[near] - query) ** 2).sum(1))
                    best = np.argsort(exact, kind="stable")[:k]
                    found.append(near[best])
                    distances.append(exact[best])
        return _hits(queries, rows, found, "distance", distances)

    hits = _in_blocks(rows, asked, search, "query_id long, hit_id long, s1 string, s2 long, distance double", block)
    best = Window.partitionBy("query_id").orderBy("distance", "s1", "s2", "hit_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


class CellIndex:
    """An approximate index: k-means cells, of which a query visits the nearest ones.

    Centres are fitted on at most about ``FIT_ROWS`` rows; every row is
    indexed. ``share`` is the part of all cells that a query visits. It goes
    on to further cells until these hold ``least`` rows.
    """

    def __init__(self, vectors: DataFrame, vec_col: str = "embedding", share: float = 0.6, least: int = 5, seed: int = 42):
        self.vec_col, self.share, self.least = vec_col, share, least
        n = vectors.count()
        as_vector = array_to_vector(F.col(vec_col).cast("array<double>")).alias("vector")
        sample = vectors.select(as_vector)
        if n > FIT_ROWS:
            sample = sample.sample(FIT_ROWS / n, seed)
        cells = max(1, min(MOST_CELLS, round(n**0.5)))
        self.centres = np.array(KMeans(k=cells, seed=seed, featuresCol="vector", maxIter=10).fit(sample.persist()).clusterCenters()) if n else np.zeros((1, 1))
        sample.unpersist()
        self.rows = vectors.withColumn("cell", F.explode(self._nearest_cells(1)(vec_col)))
        sizes = {r["cell"]: r["count"] for r in self.rows.groupBy("cell").count().collect()}
        self.sizes = np.array([sizes.get(c, 0) for c in range(len(self.centres))])

    def _nearest_cells(self, most: int, sizes: np.ndarray | None = None):
        centres, least = self.centres, self.least

        @F.pandas_udf("array<int>")
        def cells(vectors: pd.Series) -> pd.Series:
            points = np.stack(vectors.to_list()).astype(np.float64) if len(vectors) else np.empty((0, centres.shape[1]))
            order = ((centres**2).sum(1) - 2 * points @ centres.T).argsort(1, kind="stable").astype(np.int32)
            if sizes is None:
                return pd.Series(list(order[:, :most]))
            short = (np.cumsum(sizes[order], axis=1) < least).sum(1) + 1
            return pd.Series([row[: max(most, s)] for row, s in zip(order, short)])

        return cells

    def visits(self, queries: DataFrame) -> DataFrame:
        """Each query once per cell that it visits."""
        most = int(np.ceil(self.share * len(self.centres)))
        return queries.withColumn("cell", F.explode(self._nearest_cells(most, self.sizes)(self.vec_col)))


def shared_word_hits(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k rows (s1, s2, words) of one block that share most words with each query (query_id, words)."""
    rows = rows.sort_by([("s1", "ascending"), ("s2", "ascending")])
    said, wanted = (t.column("words").combine_chunks() for t in (rows, queries))
    words = pa.concat_arrays([said.flatten(), wanted.flatten()]).dictionary_encode()
    codes = words.indices.to_numpy()
    here, asked_for = np.split(codes, [len(said.flatten())])
    owners = np.repeat(np.arange(len(rows)), said.value_lengths().to_numpy(zero_copy_only=False))[np.argsort(here, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(here, minlength=len(words.dictionary)))])
    found, scores = [], []
    for own in np.split(asked_for, np.cumsum(wanted.value_lengths().to_numpy(zero_copy_only=False))[:-1]) if len(queries) else []:
        lists = [owners[starts[w] : starts[w + 1]] for w in own]
        score = np.bincount(np.concatenate([np.empty(0, np.int64), *lists]), minlength=len(rows))
        # A slice alone would keep every query's order of the whole block in memory.
        found.append(np.argsort(-score, kind="stable")[:k].copy())
        scores.append(score[found[-1]])
    return _hits(queries, rows, found, "score", scores)


def most_shared_words(chunks: DataFrame, questions: DataFrame, k: int = 4, block: int = BLOCK_ROWS) -> DataFrame:
    """The k chunks (source, chunk_no, words) that share most words with each question (question_id, words).

    Returns question_id, source, chunk_no, score, rank. Words are distinct
    within a row. Ties go by source and chunk_no, and chunks without a shared
    word fill the list.
    """
    rows = chunks.select(F.lit(0).alias("cell"), F.lit(0).cast("long").alias("hit_id"), F.col("source").alias("s1"),
                         F.col("chunk_no").cast("long").alias("s2"), "words")
    asked = questions.select(F.lit(0).alias("cell"), F.col("question_id").cast("long").alias("query_id"), "words")

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return shared_word_hits(queries, rows, k)

    hits = _in_blocks(rows, asked, search, "query_id long, hit_id long, s1 string, s2 long, score double", block)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "s1", "s2")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        F.col("query_id").alias("question_id"), F.col("s1").alias("source"), F.col("s2").cast("int").alias("chunk_no"),
        F.col("score").cast("int").alias("score"), "rank")
