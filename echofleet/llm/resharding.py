"""Moving a sharded corpus to other shard sizes with the fewest bytes on the move.

A corpus is a folder of Parquet files below ``shard=N`` folders. Its shards are
cut into blocks of consecutive rows, and a minimum-cost flow from old sizes to
new capacities says how many bytes go from which shard to which. Whole blocks
make up those bytes, so rows move together and few files are touched: only
files with a moving row are written again, all others stay in the new layout
as they are.

The flow and the choice of blocks work on block totals. Their number depends
on the number of shards, not on the size of the corpus.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from echofleet.llm.storage import stored
from echofleet.session import shared_dir

#: Blocks in a shard. Larger rows than a block of the new shards are blocks of their own.
BLOCKS = 512
#: Shards may differ by this share of their mean size, or by the smallest block that could still move.
TOLERANCE = 1 / 1000
SHARD = "shard"


@dataclass
class Layout:
    """Where a sharded corpus lies: for each folder the files in use, or None for all of them; and its columns."""

    folders: dict[str, list[str] | None]
    schema: T.StructType

    def rows(self, spark: SparkSession) -> DataFrame:
        """All rows as ``row``, with their shard, folder and file and the number in the file."""
        parts = []
        for folder, files in self.folders.items():
            if files is None or files:
                rows = spark.read.schema(self.schema).option("basePath", folder).parquet(*(files or [folder]))
                parts.append(rows.select(_row(rows), SHARD, F.lit(folder).alias("folder"),
                                         _plain(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.row_index").alias("place")))
        return reduce(DataFrame.union, parts)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows with their own columns, shard and slot, the row's place in its shard from 0 on."""
        rows = self.rows(spark)
        return with_slots(rows, file_starts(rows)).select("row.*", SHARD, "slot")


def _plain(path: Column) -> Column:
    """A file path as readers take it. Spark gives it percent-encoded, but leaves a plus sign as it is."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _row(docs: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != SHARD]).alias("row")


def write_shards(docs: DataFrame, shard: Column, folder: str) -> Layout:
    """Write documents to the shard that ``shard`` gives, 0 for null; a column named ``shard`` is replaced."""
    rows = docs.select(_row(docs), F.coalesce(shard, F.lit(0)).cast("int").alias(SHARD)).select("row.*", SHARD)
    rows.write.partitionBy(SHARD).parquet(folder)
    return Layout({folder: None}, rows.schema)


def even_capacities(total: int, shards: int) -> np.ndarray:
    return np.array([total // shards + (i < total % shards) for i in range(shards)], np.int64)


def cheapest_flow(supply: np.ndarray, room: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """What to send from each source to each target so that all supply is placed at the lowest total cost.

    Repeatedly sends as much as fits along the cheapest path from a source with
    supply left to a target with room left; paths may take back earlier sends.
    """
    if supply.sum() > room.sum():
        raise ValueError("the capacities hold less than there is")
    supply, room, flow = supply.copy(), room.copy(), np.zeros(cost.shape, np.int64)
    while supply.any():
        at_source, at_target = np.where(supply > 0, 0.0, np.inf), np.full(len(room), np.inf)
        came_from, returned = np.zeros(len(room), int), np.full(len(supply), -1)
        changed = True
        while changed:
            ways = at_source[:, None] + cost
            better = ways.min(axis=0) < at_target
            came_from[better], at_target[better] = ways.argmin(axis=0)[better], ways.min(axis=0)[better]
            back = np.where(flow > 0, at_target - cost, np.inf)
            shorter = back.min(axis=1) < at_source
            returned[shorter], at_source[shorter] = back.argmin(axis=1)[shorter], back.min(axis=1)[shorter]
            changed = better.any() or shorter.any()
        target = int(np.where(room > 0, at_target, np.inf).argmin())
        path, end = [], target
        while True:
            source = int(came_from[end])
            path.append((source, end))
            if returned[source] < 0:
                break
            end = int(returned[source])
        taken_back = [flow[s, path[n + 1][1]] for n, (s, _) in enumerate(path[:-1])]
        amount = min([supply[source], room[target], *taken_back])
        for n, (s, t) in enumerate(path):
            flow[s, t] += amount
            if n + 1 < len(path):
                flow[s, path[n + 1][1]] -= amount
        supply[source] -= amount
        room[target] -= amount
    return flow


def choose_moves(blocks: list[tuple[int, int, int]], shards: list[int], capacity: np.ndarray, cost: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """Blocks (shard, block, bytes) that change their shard, as (shard, block, new shard).

    ``shards`` are the old shards; the new ones are 0, 1, ... as many as
    ``capacity`` has. ``cost`` is the price of a byte from each old to each new
    shard; by default staying is free and every move costs the same. Each shard
    gives blocks from its end, rounded to the nearest whole block; single
    blocks then even out what the rounding left.
    """
    size = {s: 0 for s in shards}
    for shard, _, n in blocks:
        size[shard] += n
    if cost is None:
        cost = np.array([[float(old != new) for new in range(len(capacity))] for old in shards])
    flow = cheapest_flow(np.array([size[s] for s in shards], np.int64), capacity, cost.reshape(len(shards), -1))
    left = {s: {t: int(n) for t, n in enumerate(row) if n and t != s} for s, row in zip(shards, flow)}
    place = {}
    for shard, block, n in sorted(blocks, reverse=True):
        wanted = left[shard]
        target = max(wanted, key=wanted.get, default=shard)
        if target != shard and (n < 2 * wanted[target] or shard >= len(capacity)):
            place[shard, block] = target
            wanted[target] -= n
        else:
            place[shard, block] = shard
    _even_out(place, {(s, b): n for s, b, n in blocks}, capacity)
    return [(shard, block, new) for (shard, block), new in place.items() if new != shard]


def _even_out(place: dict[tuple[int, int], int], size: dict[tuple[int, int], int], capacity: np.ndarray) -> None:
    """Move the block that best halves the gap from the fullest to the emptiest shard until none narrows it."""
    over, held = -capacity, [set() for _ in capacity]
    for key, shard in place.items():
        over[shard] += size[key]
        held[shard].add(key)
    while True:
        full, low = int(over.argmax()), int(over.argmin())
        gap = int(over[full] - over[low])
        fitting = [key for key in held[full] if size[key] < gap]
        if gap <= capacity.mean() * TOLERANCE or not fitting:
            return
        key = min(fitting, key=lambda k: (abs(2 * size[k] - gap), k))
        held[full].remove(key)
        held[low].add(key)
        place[key] = low
        over[full] -= size[key]
        over[low] += size[key]


def file_starts(rows: DataFrame) -> DataFrame:
    """For each file the slot of its first row, and the rows of its shard. Only one row per file is sorted."""
    files = rows.groupBy(SHARD, "folder", "file").agg(F.count(F.lit(1)).alias("n"))
    shard = Window.partitionBy(SHARD)
    start = F.sum("n").over(shard.orderBy("file")) - F.col("n")
    return stored(files.select("folder", "file", start.alias("start"), F.sum("n").over(shard).alias("shard_rows")), "file-starts")


def with_slots(rows: DataFrame, starts: DataFrame) -> DataFrame:
    return rows.join(starts.drop("folder"), "file").withColumn("slot", F.col("start") + F.col("place"))


def reshard(spark: SparkSession, old: Layout, shards: int = 16, text_col: str = "text") -> Layout:
    """Spread a sharded corpus over shards 0 to ``shards - 1`` of near equal bytes.

    A row's size is the UTF-8 length of its text plus 1; null counts as empty.
    New shards differ by about a thousandth, more only where single rows are
    larger than that. The old files are left as they are: those without a
    moving row serve both layouts, the others are written anew elsewhere.
    Repeated rows and all columns are kept. An empty corpus keeps its layout.
    """
    rows = old.rows(spark)
    size = F.coalesce(F.octet_length(F.col("row")[text_col]), F.lit(0)).cast("long") + 1
    total = rows.agg(F.sum(size)).first()[0]
    if not total:
        return old
    starts = file_starts(rows)

    def blocks(layout: Layout) -> DataFrame:
        part = F.floor(F.col("slot") * BLOCKS / F.col("shard_rows"))
        own = size > total / shards / BLOCKS
        return with_slots(layout.rows(spark), starts).select("row", SHARD, "file", size.alias("bytes"), F.when(own, BLOCKS + F.col("slot")).otherwise(part).alias("block"))

    pieces = stored(blocks(old).groupBy(SHARD, "block", "file").agg(F.sum("bytes").alias("bytes")), "shard-blocks")
    sizes = [tuple(r) for r in pieces.groupBy(SHARD, "block").agg(F.sum("bytes")).collect()]
    moves = choose_moves(sizes, sorted({s[0] for s in sizes}), even_capacities(total, shards))
    plan = F.broadcast(spark.createDataFrame(moves, "shard int, block long, target int"))
    changed = {r["file"] for r in pieces.join(plan, [SHARD, "block"]).select("file").distinct().collect()}
    if not changed:
        return old
    used, touched = {f: [] for f in old.folders}, {f: [] for f in old.folders}
    for folder, file in starts.select("folder", "file").collect():
        (touched if file in changed else used)[folder].append(file)
    moved = blocks(Layout(touched, old.schema)).join(plan, [SHARD, "block"], "left")
    moved = moved.select("row.*", F.coalesce("target", SHARD).alias(SHARD))
    folder = f"{shared_dir(spark)}/echofleet/{spark.sparkContext.applicationId}/corpus/shards-{uuid.uuid4().hex}"
    return Layout(used | write_shards(moved, F.col(SHARD), folder).folders, old.schema)
