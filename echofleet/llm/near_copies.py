"""Documents whose sets of word shingles overlap by a Jaccard similarity of at least 0.8.

The search is exact and answers a T-occurrence problem: a partner must occur
in at least T of a document's inverted lists. It runs in steps that keep every
link:

1. Documents with the same set collapse to one. A copy's links are its set's.
2. A set can have a partner only if, of its lowest-hashed shingles, a known
   number occur in other sets too. This drops most documents at the cost of
   about a third of the shingles in one shuffle.
3. The sets left are ordered by how rare their shingles are among them. Two
   sets that are similar share one of their rarest few, so those few tie sets
   into clusters; rare shingles keep unrelated sets apart.
4. Each cluster is searched with DivideSkip: a set's short inverted lists are
   merged, and the candidates found are looked up in the long lists by binary
   search. Large clusters are split into blocks, and every two blocks meet in
   a task of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echofleet.llm.components import components
from echofleet.llm.storage import fresh, stored, text_mark
from echofleet.llm.words import NOT_SPACE, grams, mix, words_of
from echofleet.session import ship_package

#: Words in a shingle.
SHINGLE = 5
#: Similarity from which two documents are linked, in percent.
PERCENT = 80
#: Shingles that a search task holds, a few more in a cluster's last block.
BLOCK_SHINGLES = 1_000_000


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, sorted. Fewer words than a shingle make one shingle."""
    for words in words_of(column, NOT_SPACE):
        all_grams = grams(words.hashes, SHINGLE)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            if b - a >= SHINGLE:
                yield np.unique(all_grams[a : b - SHINGLE + 1])
            else:
                yield grams(words.hashes[a:b], b - a) if b > a else np.empty(0, np.uint64)


def _key(tokens: np.ndarray) -> bytes:
    """128 bits that stand for a set."""
    return int(tokens.sum()).to_bytes(8, "big") + int(mix(tokens ^ np.uint64(len(tokens))).sum()).to_bytes(8, "big")


def _least_shared(n):
    """Shingles that a set of n must share with a partner: 80% of n, rounded up."""
    return (PERCENT * n + 99) // 100


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(t), _key(t) if len(t) else None) for t in _sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("mark"), pa.array([n for n, _ in sets], pa.int64()),
             pa.array([k for _, k in sets], pa.binary()), pa.array([k and _short(k) for _, k in sets], pa.int64())],
            ["doc_id", "mark", "n", "key", "short"])


def _short(key: bytes) -> int:
    return int.from_bytes(key[:8], "big", signed=True)


def _low_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest-hashed shingles of each distinct set in a batch, with half of the set's key."""
    for batch in batches:
        seen, tokens, keys = set(), [], []
        for t in _sets(batch.column("text")):
            if len(t) and (short := _short(_key(t))) not in seen:
                seen.add(short)
                tokens.append(t[: len(t) - _least_shared(len(t)) + 1 + len(t) // 10])
                keys.append(short)
        if tokens:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.repeat(keys, [len(t) for t in tokens]))],
                ["token", "short"])


def _full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(_sets(batch.column("text")))
        ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
        tokens = pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(ends, tokens)], ["key", "tokens"])


def _may_have_partner(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets (key, n, copies, first) that share enough of their lowest-hashed shingles with others.

    Let two sets have the overlap that a link needs, and take from each the
    shingles it may lack plus l more. Then these parts share at least l
    shingles. Here l is 1 + n // 10 of the smaller set, which has at least 80%
    of the larger one's size.
    """
    postings = docs.select("text").mapInArrow(_low_shingles, "token long, short long")
    token = Window.partitionBy("token")
    shared = (
        postings.withColumn("low", F.min("short").over(token)).withColumn("high", F.max("short").over(token))
        .filter("low != high").groupBy("short").agg(F.count("*").alias("shared"))
    )
    return sets.join(shared, "short").filter(
        F.col("shared") >= 1 + F.floor(F.ceil(F.col("n") * PERCENT / 100) / 10)).drop("short", "shared")


def _by_rarity(full: DataFrame) -> DataFrame:
    """Each set's shingles that other sets have too, rarest first; sets with too few of them drop out."""
    single = full.select("key", F.explode("tokens").alias("token"))
    common = single.groupBy("token").agg(F.count("*").alias("df")).filter("df > 1")
    return (
        single.join(common, "token").groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("tokens"))
        .join(full.drop("tokens"), "key").withColumn("tokens", F.col("tokens.token"))
        .withColumn("spare", F.size("tokens") - F.ceil(F.col("n") * PERCENT / 100)).filter("spare >= 0")
    )


def _clusters(ranked: DataFrame) -> DataFrame:
    """Tie together the sets that share one of their rarest shingles: node, root.

    Any two linked sets do: each holds the overlap among its listed shingles
    and can miss only as many as it has to spare.
    """
    rare = ranked.select("key", F.explode(F.expr("slice(tokens, 1, cast(spare as int) + 1)")).alias("token"))
    hubs = rare.groupBy("token").agg(F.min("key").alias("hub"), F.count("*").alias("df")).filter("df > 1")
    return components(rare.join(hubs, "token").select(F.col("key").alias("a"), F.col("hub").alias("b")))


def _tasks(ranked: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deal sets out to search tasks (cluster, lo, hi; side 0 or 1).

    A cluster with more than a task's shingles is split into blocks by hash,
    and its sets go to every pair of blocks with their own. Small clusters
    share tasks.
    """
    member = ranked.join(clusters, F.col("key") == F.col("node")).drop("node", "spare")
    sizes = stored(member.groupBy("root").agg(F.sum(F.size("tokens")).alias("shingles"))
                   .withColumn("blocks", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int")), "cluster-sizes")
    small = sizes.filter("blocks = 1").agg(F.sum("shingles")).first()[0] or 0
    bins = math.ceil(small / BLOCK_SHINGLES) + 1
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    return (
        member.join(sizes.drop("shingles"), "root").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("cluster", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(bins))).otherwise(F.xxhash64("root")))
        .select("cluster", F.when(F.col("blocks") == 1, -1).otherwise(F.least("own", "other")).alias("lo"),
                F.when(F.col("blocks") == 1, -1).otherwise(F.greatest("own", "other")).alias("hi"),
                (F.col("own") > F.col("other")).cast("int").alias("side"), "key", "n", "copies", "tokens")
    )


def _search(table: pa.Table) -> pa.Table:
    """All links among a task's sets, or between its two sides: per set a lower linked one, if any, and its links."""
    keys = table.column("key").to_pylist()
    n, copies, side = (table.column(c).to_numpy() for c in ("n", "copies", "side"))
    lists = table.column("tokens").combine_chunks()
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
    _, token = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    length = np.bincount(token)
    start = np.concatenate([[0], np.cumsum(length)])
    owners = np.repeat(np.arange(len(keys)), np.diff(ends))[np.argsort(token, kind="stable")]
    two_sides = table.column("lo")[0].as_py() != table.column("hi")[0].as_py()
    root, links = list(range(len(keys))), np.zeros(len(keys), np.int64)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for x in range(len(keys)):
        if two_sides and side[x]:
            continue
        own = token[ends[x] : ends[x + 1]]
        own = own[np.argsort(length[own], kind="stable")]
        need = _least_shared(int(n[x]))
        # The share of lists to set aside follows DivideSkip's cost estimate.
        aside = min(need - 1, int(need / (0.0085 * math.log2(length[own[-1]] + 1) + 1)))
        cut = len(own) - aside
        merged = np.concatenate([owners[start[t] : start[t + 1]] for t in own[:cut]])
        found, count = np.unique(merged[side[merged] == 1] if two_sides else merged[merged > x], return_counts=True)
        fits = (count >= need - aside) & (100 * n[found] >= PERCENT * n[x]) & (100 * n[x] >= PERCENT * n[found])
        found, count = found[fits], count[fits]
        for t in own[cut:]:
            if not len(found):
                break
            long = owners[start[t] : start[t + 1]]
            count += long[np.minimum(np.searchsorted(long, found), len(long) - 1)] == found
        linked = found[100 * count >= PERCENT * (n[x] + n[found] - count)]
        links[x] += copies[linked].sum()
        links[linked] += copies[x]
        for y in linked:
            a, b = find(x), find(int(y))
            root[max(a, b)] = min(a, b)
    return pa.table({"a": pa.array(keys, pa.binary()), "b": pa.array([keys[find(i)] for i in range(len(keys))], pa.binary()),
                     "links": pa.array(links)})


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, mark (of the text), n_shingles, component_id, n_links, first.

    Words are split at white space and lower-cased (A-Z); shingles are five
    words, or the whole text if it has fewer. ``component_id`` is the smallest
    id reachable by links, ``n_links`` the number of linked documents and
    ``first`` tells whether the row is the component's document with the
    smallest id. Texts without words and null texts have no links. Rows equal
    in id and text count as separate documents but are ``first`` together.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), text_mark(F.col(text_col)).alias("mark"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.mapInArrow(_signed, f"doc_id {kind}, mark long, n long, key binary, short long"), "sets")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark")
    sets = stored(signed.filter("n > 0").groupBy("key", "short", "n")
                  .agg(F.min(place).alias("first"), F.count("*").alias("copies")), "distinct-sets")

    left = stored(_may_have_partner(docs, sets), "partners")
    texts = docs.join(left.select("key", F.col("first.doc_id").alias("named"), F.col("first.mark").alias("marked")),
                      F.col("doc_id").eqNullSafe(F.col("named")) & (F.col("mark") == F.col("marked")))
    full = stored(texts.select("key", "text").mapInArrow(_full, "key binary, tokens array<long>")
                  .dropDuplicates(["key"]).join(left.drop("first"), "key"), "full-sets")
    ranked = stored(_by_rarity(full), "ranked-sets")
    found = stored(_tasks(ranked, _clusters(ranked)).groupBy("cluster", "lo", "hi")
                   .applyInArrow(_search, "a binary, b binary, links long"), "links")

    roots = components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    named = stored(sets.join(roots, F.col("key") == F.col("node"), "left").join(links, "key", "left")
                   .select("key", "first", F.coalesce("root", "key").alias("root"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "set-components")
    lowest = named.groupBy("root").agg(F.min("first").alias("first"))
    by_key = named.drop("first").join(lowest, "root").drop("root")
    return signed.join(by_key, "key", "left").select(
        "doc_id", "mark", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n") > 0, F.col("first") == place).otherwise(True).alias("first"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those linked, directly or through others, to one with a smaller id."""
    mark, key, key_mark = fresh(docs, "mark", "stays", "stays_mark")
    stays = stored(similar_documents(docs, id_col, text_col).filter("first").select("doc_id", "mark").distinct(), "stays")
    return docs.withColumn(mark, text_mark(F.col(text_col))).join(
        stays.toDF(key, key_mark), F.col(id_col).eqNullSafe(F.col(key)) & (F.col(mark) == F.col(key_mark)), "left_semi",
    ).select(*docs.columns)
