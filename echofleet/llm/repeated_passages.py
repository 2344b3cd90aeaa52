"""Long passages that several documents share, found with a sparse suffix array.

Of each document's suffixes, only those that begin at a minimiser are kept: the
word position whose eight-word hash is the lowest of sixteen in a row. The
choice depends on the words alone, so the copies of a 50-word window keep the
same suffix, which begins in the window's first sixteen words and shares at
least 35 words with its copies. Suffixes whose 35 words occur in one document
only are dropped by hash.

The others get the fifteen words that follow and the fifteen before. Equal ones
become one row with its lowest and highest document, so passages with very many
copies cost little. The rows are sorted, and neighbours are compared: their
match is extended to the right and left, and counts from 50 words on. That is
complete while only two different suffixes begin with the same 35 words. Where
there are more, or where they may lie in two tasks, the longest match need not
be a neighbour, so these suffixes are compared by the hashes of their 50-word
windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echofleet.llm.storage import stored
from echofleet.llm.words import NOT_SPACE, grams, mix, text_bytes, words_of
from echofleet.session import ship_package

#: Words from which a shared passage is reported.
LEAST_WORDS = 50
#: Words whose hash makes a position's rank, and positions that compete; a power of two.
SEED, RIVALS = 8, 16
#: Words that every copy of a window shares from its minimiser on.
SURE = LEAST_WORDS - RIVALS + 1
#: Words kept on either side of those; a longer match has its next minimiser within them.
MORE = RIVALS - 1

_PLACE = np.uint64(0xFFFFFFFF)


def _minimisers(hashes: np.ndarray) -> np.ndarray:
    """For each ``RIVALS`` positions in a row, the one with the lowest seed hash; of equal ones the first."""
    ranks = grams(hashes, SEED)
    ranks = (ranks & ~_PLACE) | np.arange(len(ranks), dtype=np.uint64)
    step = 1
    while step < RIVALS:
        ranks = np.minimum(ranks[:-step], ranks[step:])
        step *= 2
    return (ranks & _PLACE).astype(np.int64)


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The kept suffixes of every document: hash of the first words, document and position."""
    for batch in batches:
        who = batch.column("who").to_numpy()
        for words in words_of(batch.column("text"), NOT_SPACE):
            window = np.arange(max(0, len(words.hashes) - LEAST_WORDS + 1))
            row = np.searchsorted(words.bounds, window, "right") - 1
            inside = window + LEAST_WORDS <= words.bounds[row + 1]
            if not inside.any():
                continue
            at, first = np.unique(_minimisers(words.hashes)[window[inside]], return_index=True)
            row = row[inside][first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams(words.hashes, SURE)[at].view(np.int64)), pa.array(who[words.first + row]),
                 pa.array((at - words.bounds[row]).astype(np.int32))], ["head", "who", "at"])


def _packed(words: np.ndarray) -> pa.Array:
    """Rows of ``MORE`` short word hashes as binary values."""
    offsets = np.arange(len(words) + 1, dtype=np.int32) * (4 * MORE)
    return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(words))])


def _unpacked(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    return np.frombuffer(data[offsets[0] : offsets[-1]].tobytes(), np.uint32).reshape(-1, MORE)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chosen suffixes with the words after and, in reverse, before the first ones; 0 stands beyond the text."""
    step = np.arange(MORE)
    for batch in batches:
        who, chosen = batch.column("who").to_numpy(), batch.column("chosen")
        for words in words_of(batch.column("text"), NOT_SPACE):
            own = chosen.slice(words.first, len(words.bounds) - 1)
            row = np.repeat(np.arange(len(own)), pa.compute.list_value_length(own).to_numpy())
            place = own.flatten().to_numpy().astype(np.int64)
            at = (words.bounds[row] + place)[:, None]
            short = (words.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            after, before = at + SURE + step, at - 1 - step
            after = np.where(after < words.bounds[row + 1][:, None], short[np.minimum(after, len(short) - 1)], np.uint32(0))
            before = np.where(before >= words.bounds[row][:, None], short[before], np.uint32(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(who[words.first + row]), pa.array(place.astype(np.int32)),
                 pa.array(grams(words.hashes, SURE)[at[:, 0]].view(np.int64)), _packed(after), _packed(before)],
                ["who", "at", "head", "after", "before"])


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of words that rows of two tables share at their start."""
    return np.logical_and.accumulate((a == b) & (a != 0), 1).sum(1)


def _running(words: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, ... words of each row."""
    out = np.zeros((len(words), MORE + 1), np.uint64)
    for k in range(MORE):
        out[:, k + 1] = mix(out[:, k] + words[:, k])
    return out


def _matches(rows: list[np.ndarray], begin: int, end: int, split: list[int]) -> pa.RecordBatch:
    """What the rows from ``begin`` to ``end`` share with others, or their windows if neighbours can't tell.

    ``split`` lists first words whose suffixes may also lie in other tasks.
    """
    head, low, high, key, after, before = rows
    same = head[1:] == head[:-1]
    crowd = np.isin(head, split)
    for k in range(3):
        crowd[k : len(head) - 2 + k] |= same[:-1] & same[1:]
    mine = np.zeros(len(head), bool)
    mine[begin:end] = True

    copied = np.flatnonzero(mine & (low != high))
    parts = [(copied, _common(before[copied], before[copied]), _common(after[copied], after[copied]), copied, None)]
    pair = np.flatnonzero(same & ~crowd[1:])
    left, right = _common(before[pair], before[pair + 1]), _common(after[pair], after[pair + 1])
    for one, other in ((pair, pair + 1), (pair + 1, pair)):
        use = mine[one] & (low[one] == high[one]) & ((low[other] != low[one]) | (high[other] != low[one]))
        parts.append((one[use], left[use], right[use], other[use], None))
    crowd = np.flatnonzero(mine & crowd)
    n_before, n_after = (before[crowd] != 0).sum(1), (after[crowd] != 0).sum(1)
    h_before, h_after = _running(before[crowd]), _running(after[crowd])
    for k in range(MORE + 1):
        use = (n_before >= k) & (n_after >= MORE - k)
        window = mix(mix(head[crowd].view(np.uint64) + h_before[:, k]) + h_after[:, MORE - k] + np.uint64(k))[use]
        parts.append((crowd[use], np.full(use.sum(), k), np.full(use.sum(), MORE - k), crowd[use], window.view(np.int64)))

    columns = []
    for own, left, right, other, window in parts:
        long = left + right >= MORE
        own, left, right, other = own[long], left[long], right[long], other[long]
        window = pa.nulls(len(own), pa.int64()) if window is None else pa.array(window)
        columns.append([pa.array(key[own]), pa.array(left.astype(np.int32)), pa.array(right.astype(np.int32)),
                        pa.array(low[other]), pa.array(high[other]), window])
    return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*columns)], ["key", "left", "right", "low", "high", "window"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes with their neighbours; two rows on either side are kept across batches."""
    rows, done, split = None, 0, []
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            new = [batch.column(c).to_numpy() for c in ("head", "low", "high", "key")] + [_unpacked(batch.column(c)) for c in ("after", "before")]
            rows = [np.concatenate(c) for c in zip(rows, new)] if rows else new
            split = split or [rows[0][0]]
        if not rows:
            continue
        if batch is None:
            split.append(rows[0][-1])
        end = len(rows[0]) if batch is None else max(done, len(rows[0]) - 2)
        yield _matches(rows, done, end, split)
        keep = max(0, end - 2)
        rows, done = [c[keep:] for c in rows], end - keep


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per repeated passage: doc_id, start_word, end_word (exclusive), n_words, other_id (a document that has part of it too).

    Words are split at white space, and case (A-Z) does not count. Every run of
    50 or more words that another document has too is covered. Repeats within
    one document do not count, nor do rows equal in id and text. Null texts and
    texts under 50 words have no passages. Passages that touch or overlap are
    one row.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("who"), F.col(text_col).alias("text"))
    texts = rows.select("who", "text")
    ends = F.min("low").alias("low"), F.max("high").alias("high")

    marks = stored(texts.mapInArrow(_marks, "head long, who long, at int"), "suffix-marks")
    heads = stored(marks.groupBy("head").agg(F.min("who").alias("low"), F.max("who").alias("high")).filter("low != high").select("head"), "shared-heads")
    chosen = marks.join(heads, "head", "left_semi").groupBy("who").agg(F.collect_set("at").alias("chosen"))
    suffixes = stored(
        texts.join(chosen, "who").mapInArrow(_suffixes, "who long, at int, head long, after binary, before binary")
        .withColumn("key", F.xxhash64("head", "after", "before")), "suffixes")
    order = ["head", "after", "before"]
    distinct = stored(suffixes.groupBy(*order, "key").agg(F.min("who").alias("low"), F.max("who").alias("high")), "distinct-suffixes")
    compared = stored(distinct.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _compare, "key long, left int, right int, low long, high long, window long"), "compared-suffixes")
    windows = compared.filter("window is not null")
    shared = windows.groupBy("window").agg(*ends).filter("low != high")
    matches = compared.filter("window is null").drop("window").unionByName(
        windows.filter("low = high").drop("low", "high").join(shared, "window").drop("window"))
    spans = suffixes.select("key", "who", "at").join(matches, "key").select(
        "who", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + SURE + F.col("right")).alias("end"),
        F.when(F.col("who") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other"))

    order = Window.partitionBy("who").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    passages = (
        spans.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
        .withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("who", "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("other").alias("other"))
    )
    ids = stored(rows.select("who", "doc_id").distinct(), "document-ids")
    return (
        passages.join(ids, "who").join(ids.select(F.col("who").alias("other"), F.col("doc_id").alias("other_id")), "other")
        .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_id")
    )
