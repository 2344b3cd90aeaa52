"""Finds benchmark passages in a corpus.

Every ten consecutive words of a benchmark item form a window. A document
contains a window only if it contains the window's rarest shingle, so that
one shingle is the whole prefix that a join for full containment needs. The
steps are: count the items' shingles over the corpus, index each window by
its rarest one, look the documents' shingles up in that index, drop
candidates whose window would run over the document's ends, and compare the
window word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echofleet.llm.words import ALPHANUMERIC, Words, grams, words_of
from echofleet.session import ship_package

#: Words in a window; a shorter item is one window.
WINDOW = 10
#: Words in a shingle; a shorter window is one shingle.
SHINGLE = 3
#: Benchmark words that one scan of the corpus searches for; more take more scans.
BLOCK_WORDS = 2_000_000
#: Possible windows that are compared with a text at a time.
CANDIDATES = 1_000_000


class _Lookup:
    """Sorted hashes behind a bitmap that turns most misses away."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.bits = np.zeros(1 << 22, bool)
        self.bits[hashes >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are known, and their places in the sorted list."""
        maybe = np.flatnonzero(self.bits[hashes >> np.uint64(42)])
        place = np.searchsorted(self.hashes, hashes[maybe])
        place[place == len(self.hashes)] = 0
        known = self.hashes[place] == hashes[maybe]
        return maybe[known], place[known]


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[k]`` consecutive numbers from ``starts[k]``, for every k."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class _Holders(NamedTuple):
    """The items of each window: window k stands in ``items[first[k]:first[k + 1]]``."""

    first: np.ndarray
    items: np.ndarray

    def of(self, windows: np.ndarray) -> np.ndarray:
        """Distinct items that hold one of the windows."""
        windows = np.unique(windows)
        return np.unique(self.items[_spread(self.first[windows], self.first[windows + 1] - self.first[windows])])


def _distinct(words: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, _Holders]:
    """Each window once, with the items that hold it."""
    hashes = grams(words.reshape(-1), words.shape[1])[:: words.shape[1]]
    order = np.lexsort((items, hashes))
    new = np.append(True, np.diff(hashes[order]) != 0)
    once = new | np.append(True, np.diff(items[order]) != 0)
    order, new = order[once], new[once]
    return words[order[new]], _Holders(np.append(np.flatnonzero(new), len(order)), items[order])


def _windows(texts: list[str | None]) -> dict[int, tuple[np.ndarray, _Holders]]:
    """By length: the words of every distinct window (one per row), and the numbers of the items that hold it."""
    rows: dict[int, list] = {}
    for words in words_of(pa.array(texts, pa.string()), ALPHANUMERIC):
        for k, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            if b > a:
                size = min(WINDOW, int(b - a))
                view = np.lib.stride_tricks.sliding_window_view(words.hashes[a:b], size)
                rows.setdefault(size, []).append((view, np.full(len(view), words.first + k)))
    return {size: _distinct(np.concatenate([v for v, _ in parts]), np.concatenate([i for _, i in parts])) for size, parts in rows.items()}


def _window_shingles(windows: np.ndarray) -> np.ndarray:
    """Shingle hashes of each window, by position."""
    size = min(SHINGLE, windows.shape[1])
    return np.stack([grams(windows[:, k : k + size].reshape(-1), size)[::size] for k in range(windows.shape[1] - size + 1)], 1)


def _counts(texts: DataFrame, shingles: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each of the given shingles (by size) occurs in the corpus."""
    known = texts.sparkSession.sparkContext.broadcast(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {size: _Lookup(h) for size, h in known.value.items()}
        sums = {size: np.zeros(len(h), np.int64) for size, h in known.value.items()}
        for batch in batches:
            for words in words_of(batch.column(0), ALPHANUMERIC):
                for size, lookup in lookups.items():
                    places = lookup.find(grams(words.hashes, size))[1]
                    sums[size] += np.bincount(places, minlength=len(sums[size]))
        for size, n in sums.items():
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), size)), pa.array(some), pa.array(n[some])], ["size", "place", "n"])

    found = texts.mapInArrow(count, "size long, place long, n long").groupBy("size", "place").agg(F.sum("n").alias("n")).toPandas()
    out = {size: np.zeros(len(h), np.int64) for size, h in shingles.items()}
    for size, part in found.groupby("size"):
        out[size][part["place"].to_numpy()] = part["n"].to_numpy()
    known.unpersist()
    return out


def _index(texts: DataFrame, windows: dict[int, tuple[np.ndarray, _Holders]]) -> list[tuple]:
    """For each window length: sorted rarest shingles, the windows and offsets they stand for, and the windows' items."""
    shingles = {length: _window_shingles(w) for length, (w, _) in windows.items()}
    by_size: dict[int, list[np.ndarray]] = {}
    for length, s in shingles.items():
        by_size.setdefault(min(SHINGLE, length), []).append(s.ravel())
    distinct = {size: np.unique(np.concatenate(parts)) for size, parts in by_size.items()}
    counts = _counts(texts, distinct)
    out = []
    for length, (words, holders) in windows.items():
        size = min(SHINGLE, length)
        rarest = counts[size][np.searchsorted(distinct[size], shingles[length])].argmin(1)
        prefix = shingles[length][np.arange(len(words)), rarest]
        order = np.argsort(prefix, kind="stable")
        keys, first = np.unique(prefix[order], return_index=True)
        out.append((size, length, keys, np.append(first, len(order)), words[order], order, rarest[order], holders))
    return out


def _matches(words: Words, entry: tuple, lookup: _Lookup, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Verified occurrences of windows of one length in a group of rows: first word and window number.

    Candidates are compared in parts, so that a shingle which both sides repeat
    takes time but no memory. At most one window fits at each word.
    """
    _, length, _, first, known, number, offset, _ = entry
    at, place = lookup.find(shingles)
    many = first[place + 1] - first[place]
    parts = np.searchsorted(np.cumsum(many), np.arange(CANDIDATES, many.sum(), CANDIDATES))
    starts, windows = [np.empty(0, int)], [np.empty(0, int)]
    for part in np.split(np.arange(len(at)), parts):
        window = _spread(first[place[part]], many[part])
        here = np.repeat(at[part], many[part])
        start = here - offset[window]
        row = np.searchsorted(words.bounds, here, "right") - 1
        fits = np.flatnonzero((start >= words.bounds[row]) & (start + length <= words.bounds[row + 1]))
        for k in range(length):
            fits = fits[words.hashes[start[fits] + k] == known[window[fits], k]]
        starts.append(start[fits])
        windows.append(number[window[fits]])
    return np.concatenate(starts), np.concatenate(windows)


def _prepare(docs: DataFrame, text_col: str, items: DataFrame, item_col: str, item_text: str) -> list:
    """Indexes of the benchmark in blocks of about ``BLOCK_WORDS`` words, ready for the executors."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text).alias("text"))
    length = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = length // (4 * BLOCK_WORDS) + 1
    out = []
    for k in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toPandas()
        windows = _windows(part["text"].tolist())
        if windows:
            index = _index(docs.select(F.col(text_col)), windows)
            out.append(spark.sparkContext.broadcast((index, part["item"].fillna("").tolist())))
    return out


def _scan(batches: Iterator[pa.RecordBatch], block, column: str) -> Iterator[tuple]:
    """Per batch and row: number of words, merged spans of hit words, sorted items."""
    index, names = block.value if block else ([], [])
    lookups = [_Lookup(entry[2]) for entry in index]
    for batch in batches:
        n_words, spans, found = np.zeros(batch.num_rows, np.int64), [[]] * batch.num_rows, [[]] * batch.num_rows
        for words in words_of(batch.column(column), ALPHANUMERIC):
            rows = len(words.bounds) - 1
            n_words[words.first : words.first + rows] = np.diff(words.bounds)
            shingles = {size: grams(words.hashes, size) for size in {entry[0] for entry in index}}
            hits = [_matches(words, entry, lookup, shingles[entry[0]]) for entry, lookup in zip(index, lookups)]
            starts = np.concatenate([np.empty(0, int), *(start for start, _ in hits)])
            ends = np.concatenate([np.empty(0, int), *(start + entry[1] for entry, (start, _) in zip(index, hits))])
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], ends[order]
            cuts = np.searchsorted(starts, words.bounds)
            for row in np.flatnonzero(np.diff(cuts)):
                base, first, end = words.bounds[row], starts[cuts[row] : cuts[row + 1]], ends[cuts[row] : cuts[row + 1]]
                last = np.maximum.accumulate(end)
                new = np.append(True, first[1:] > last[:-1])
                close = np.append(np.flatnonzero(new)[1:] - 1, len(first) - 1)
                spans[words.first + row] = [{"start": int(a - base), "end": int(b - base)} for a, b in zip(first[new], last[close])]
                held = [entry[-1].of(window[(start >= base) & (start < words.bounds[row + 1])]) for entry, (start, window) in zip(index, hits)]
                found[words.first + row] = sorted({names[i] for i in np.concatenate(held)})
        yield batch, n_words, spans, found


def _merged(spans: Column) -> Column:
    """Overlapping spans of several scans as disjoint ones."""
    last = lambda acc: F.element_at(acc, -1)
    return F.aggregate(
        F.slice(spans, 2, F.greatest(F.size(spans) - 1, F.lit(0))), F.slice(spans, 1, 1),
        lambda acc, s: F.when(s["start"] > last(acc)["end"], F.concat(acc, F.array(s))).otherwise(
            F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.struct(
                last(acc)["start"].alias("start"), F.greatest(last(acc)["end"], s["end"]).alias("end"))))))


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, spans (start and end of hit words), items (ids as sorted strings).

    Words are runs of letters and digits, A-Z lower-cased. Null and empty
    texts have no words, and items without words have no windows. Items that
    share an id count as one.
    """
    blocks = _prepare(docs, text_col, items, item_col, item_text)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))

    def scan(block):
        def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kinds = [pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]
            for batch, n_words, spans, found in _scan(batches, block, "text"):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("row"), pa.array(n_words), pa.array(spans, kinds[0]), pa.array(found, kinds[1])],
                    ["doc_id", "row", "n_words", "spans", "items"])

        return rows.mapInArrow(hits, f"doc_id {kind}, row long, n_words long, spans array<struct<start:long,end:long>>, items array<string>")

    if len(blocks) < 2:
        return scan(blocks[0] if blocks else None).drop("row")
    return (
        reduce(DataFrame.unionByName, [scan(block) for block in blocks]).groupBy("doc_id", "row", "n_words")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
        .select("doc_id", "n_words", _merged(F.sort_array("spans")).alias("spans"), F.sort_array(F.array_distinct("items")).alias("items"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """The documents without any window of the benchmark, with their own columns."""
    for block in _prepare(docs, text_col, items, item_col, item_text):
        def clean(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch, _, spans, _ in _scan(batches, block, text_col):
                yield batch.filter(pa.array([not s for s in spans], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
