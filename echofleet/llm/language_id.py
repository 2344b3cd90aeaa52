"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over the letters of its
labelled documents, all of which are counted, and every n-gram stays in its
model. Models are split by the last character but one into parts, which lie in
files that each machine maps into memory, so that they can outgrow it. A text
goes to the language whose model needs the fewest bits per character.

Texts that even the best model finds far too hard are marked as rejected. How
hard texts of a known language can be is measured on labelled texts with
models that were not trained on them: each half is scored by models of the
other one. A text may lie twice as far above the typical one as the hardest
of these, since few labelled texts seldom include the hardest there are.
"""

from __future__ import annotations

import functools
import sys
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echofleet.llm.storage import stored
from echofleet.llm.words import row_groups
from echofleet.session import ship_package

#: Characters in the longest n-gram; 16 bits each fill a 64-bit number.
ORDER = 4
#: N-grams from which a new part of the models begins; bounds what is built at once.
PART_GRAMS = 2_000_000
#: Characters' worth of average entropy mixed into a text's own, which steadies short texts.
STEADY = 100
UNKNOWN = "und"

_PAD = "\0" * (ORDER - 1)
_letters: np.ndarray | None = None
_folders: list[tempfile.TemporaryDirectory] = []  # files of the models, served to the executors until the application ends


def _is_letter() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return _letters


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that end at each letter or gap between words, and the number of them per text."""
    low = [t.lower() for t in texts]
    codes = np.frombuffer((_PAD + _PAD.join(low) + _PAD).encode("utf-32-le", "replace"), np.uint32)
    sizes = np.array([len(t) for t in low])
    first = np.cumsum(sizes + len(_PAD)) - sizes
    letter = _is_letter()[codes]
    text = np.zeros(len(codes) + 1, np.int8)
    text[first] += 1
    np.subtract.at(text, first + sizes, 1)
    text = np.cumsum(text[:-1], dtype=np.int8).astype(bool)
    gap = text & ~letter
    keep = ~text | letter
    keep[1:] |= gap[1:] & letter[:-1]
    symbols = np.where(letter, codes & 0xFFFF, np.where(text, 32, 0))[keep].astype(np.uint64)
    grams = symbols.copy()
    for k in range(1, ORDER):
        grams[k:] |= symbols[:-k] << np.uint64(16 * k)
    counted = text[keep]
    before = np.concatenate([[0], np.cumsum(text & keep)])
    return grams[counted], before[first + sizes] - before[first]


def _text_groups(column: pa.Array, size: int = 3 << 20) -> Iterator[tuple[int, list[str]]]:
    column = column.fill_null("")
    offsets = np.concatenate([[0], np.cumsum(pa.compute.binary_length(column).to_numpy(zero_copy_only=False))])
    for i, j in row_groups(offsets, size):
        yield i, column.slice(i, j - i).to_pylist()


def _add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language over a task's documents."""
    sums: dict[str, list] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, texts in _text_groups(batch.column("text")):
            grams, sizes = _grams(texts)
            own = np.repeat(langs[first : first + len(texts)], sizes)
            for lang in set(langs[first : first + len(texts)]):
                parts = sums.setdefault(lang, [])
                parts.append(np.unique(grams[own == lang], return_counts=True))
                if len(parts) > 20:
                    sums[lang] = [_add_up(parts)]
    for lang, parts in sums.items():
        keys, n = _add_up(parts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])


class KneserNey:
    """Part of an interpolated Kneser-Ney model in sorted arrays, two pairs per n-gram length.

    ``levels`` run from single characters up: sorted n-grams with their
    discounted share, and sorted contexts with the weight of the next shorter
    n-gram. Below the longest length, an n-gram counts as often as different
    characters come before it.

    A part holds all n-grams with some last characters but one. Those have all
    their contexts and longer forms in the same part. What spans the parts is
    given: the discount of each length, and the single characters' counts.
    """

    def __init__(self, levels: list[tuple[np.ndarray, ...]]):
        self.levels = levels
        self.floor = 1 / (len(levels[0][0]) + 1)

    @classmethod
    def build(cls, grams: np.ndarray, counts: np.ndarray, discounts: dict[int, float], single: tuple[np.ndarray, np.ndarray]) -> KneserNey:
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        levels = []
        for size in range(ORDER, 0, -1):
            if size == 1:
                grams, counts = single
            contexts, place, kinds = np.unique(grams >> np.uint64(16), return_inverse=True, return_counts=True)
            # The context of the last character is what stands left of it.
            total = np.bincount(place, counts)
            levels.insert(0, (grams, ((counts - discounts[size]) / total[place]).astype(np.float32),
                              contexts, (discounts[size] * kinds / total).astype(np.float32)))
            grams, counts = np.unique(grams & np.uint64((1 << 16 * (size - 1)) - 1), return_counts=True)
        return cls(levels)

    def save(self, path: str) -> tuple[int, ...]:
        """Write the arrays, keys before values, and return their lengths."""
        with open(path, "wb") as file:
            for k in (0, 2, 1, 3):
                for level in self.levels:
                    level[k].tofile(file)
        return tuple(len(level[k]) for k in (0, 2, 1, 3) for level in self.levels)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that the last character of each n-gram needs after the others."""
        chance = np.full(len(grams), self.floor)
        for size, (known, share, contexts, rest) in enumerate(self.levels, 1):
            part = grams & np.uint64((1 << 16 * size) - 1)
            chance = _look_up(contexts, rest, part >> np.uint64(16), 1) * chance + _look_up(known, share, part, 0)
        return -np.log2(chance)


@functools.cache
def _mapped(name: str, lengths: tuple[int, ...]) -> KneserNey:
    """A saved part, read from disk only where it is looked up."""
    arrays, offset = [], 0
    for k, n in enumerate(lengths):
        kind = np.dtype(np.uint64 if k < 2 * ORDER else np.float32)
        arrays.append(np.asarray(np.memmap(SparkFiles.get(name), kind, "r", offset, (n,))))
        offset += n * kind.itemsize
    known, contexts, share, rest = (arrays[k : k + ORDER] for k in range(0, 4 * ORDER, ORDER))
    return KneserNey(list(zip(known, share, contexts, rest)))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], default)


@dataclass
class LanguageModels:
    names: list[str]
    #: For each language, its parts by first character covered: that character, the file and the lengths of its arrays.
    models: list[list[tuple[int, str, tuple[int, ...]]]]
    typical: float = 0.0
    limit: float = float("inf")

    def measure(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The closest language, its score, the bits it needs for the text and the number of characters scored."""
        grams, sizes = _grams(texts)
        best, score, bits = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts))
        if self.models and len(grams):
            distinct, place = np.unique(grams, return_inverse=True)
            ends = np.cumsum(sizes)
            total = np.empty((len(self.models), len(texts)))
            beside = (distinct >> np.uint64(16)) & np.uint64(0xFFFF)
            for k, parts in enumerate(self.models):
                own = np.searchsorted([first for first, *_ in parts], beside, "right") - 1
                need = np.empty(len(distinct))
                for i, (_, name, lengths) in enumerate(parts):
                    need[own == i] = _mapped(name, lengths).bits(distinct[own == i])
                sums = np.concatenate([[0], np.cumsum(need[place])])
                total[k] = sums[ends] - sums[ends - sizes]
            mean = total / np.maximum(1, sizes)
            best, low, bits = mean.argmin(0), mean.min(0), total.min(0)
            score = 1 / np.exp2((low - mean) * np.sqrt(sizes)).sum(0)
        return best, score, bits, sizes

    def judge(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether the text is rejected."""
        letters = _with_letters(texts)
        best, score, bits, sizes = self.measure(texts)
        known = letters & bool(self.models)
        names = [self.names[b] if k else UNKNOWN for b, k in zip(best, known)]
        return names, np.where(known, score, 0.0), ~letters | ((bits + STEADY * self.typical) / (sizes + STEADY) > self.limit)


def _with_letters(texts: list[str]) -> np.ndarray:
    return np.array([any(map(str.isalpha, t)) for t in texts], bool)


def held_out(id_col: Column) -> Column:
    """A fixed fifth of all ids, kept from training."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0


def _spanning(counts: DataFrame) -> tuple[dict[str, dict[int, float]], dict[str, tuple[np.ndarray, np.ndarray]]]:
    """By language, the discount of each n-gram length, and the single characters with their counts."""
    level, seen = counts.select("lang", "gram", "n"), []
    for size in range(ORDER, 0, -1):
        seen.append(level.groupBy("lang").agg(F.lit(size).alias("size"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")))
        if size > 1:
            level = level.groupBy("lang", F.col("gram").bitwiseAND(F.lit((1 << 16 * (size - 1)) - 1)).alias("gram")).agg(F.count("*").alias("n"))
    discounts: dict[str, dict[int, float]] = {}
    for r in functools.reduce(DataFrame.unionByName, seen).collect():
        discounts.setdefault(r.lang, {})[r.size] = min(0.95, max(0.1, r.once / max(1, r.once + 2 * r.twice)))
    single = {lang: (part["gram"].to_numpy().astype(np.uint64), part["n"].to_numpy())
              for lang, part in level.toPandas().sort_values("gram").groupby("lang")}
    return discounts, single


def _build(counts: DataFrame) -> LanguageModels:
    """Models from (lang, beside, gram, n), built and handed to the executors part by part."""
    spark = counts.sparkSession
    discounts, single = _spanning(counts)
    cuts, size = [], PART_GRAMS
    for r in counts.groupBy("lang", "beside").count().orderBy("lang", "beside").collect():
        if size + r["count"] > PART_GRAMS:
            cuts.append((r.lang, r.beside))
            size = 0
        size += r["count"]
    models: dict[str, list] = {}
    place = F.struct("lang", "beside")
    at = lambda cut: F.struct(F.lit(cut[0]).alias("lang"), F.lit(cut[1]).alias("beside"))
    for cut, following in zip(cuts, [*cuts[1:], None]):
        rows = counts.filter(place >= at(cut))
        table = (rows.filter(place < at(following)) if following else rows).toPandas()
        for lang, part in table.groupby("lang"):
            model = KneserNey.build(part["gram"].to_numpy().view(np.uint64), part["n"].to_numpy(), discounts[lang], single[lang])
            if not _folders:
                _folders.append(tempfile.TemporaryDirectory(prefix="echofleet-languages-"))
            name = f"{uuid.uuid4().hex}.ngrams"
            lengths = model.save(f"{_folders[0].name}/{name}")
            spark.sparkContext.addFile(f"{_folders[0].name}/{name}")
            parts = models.setdefault(lang, [])
            parts.append((int(part["beside"].min()) if parts else 0, name, lengths))
    return LanguageModels(list(models), list(models.values()))


def fit_languages(labelled: DataFrame) -> LanguageModels:
    """Models from (text, lang). Rows without a language or text are left out; no rows give no models.

    Repeated rows count as often as they occur. With labelled texts in one
    half only, nothing but texts without a letter is rejected.
    """
    ship_package(labelled.sparkSession)
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")  # copies of a text stay together
    labelled = labelled.filter("text is not null and lang is not null").select("text", "lang", half.alias("half"))
    marked = labelled.select("text", F.concat("half", "lang").alias("lang"))
    counts = marked.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    beside = F.shiftright("gram", 16).bitwiseAND(F.lit(0xFFFF)).cast("int")
    halves = stored(counts.select(F.left("lang", F.lit(1)).cast("int").alias("half"), F.expr("substring(lang, 2)").alias("lang"), beside.alias("beside"), "gram", "n"), "ngram-counts")
    found = _build(stored(halves.groupBy("lang", "beside", "gram").agg(F.sum("n").alias("n")), "ngram-counts"))
    others = [_build(halves.filter(F.col("half") == 1 - h).drop("half")) for h in (0, 1)]
    if all(other.models for other in others):
        found.typical, found.limit = _hardness(labelled, others)
    return found


def _hardness(labelled: DataFrame, others: list[LanguageModels]) -> tuple[float, float]:
    """Typical bits per character and the rejection limit, each text measured by the models of the other half."""
    known = labelled.sparkSession.sparkContext.broadcast(others)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for h, other in enumerate(known.value):
                for _, texts in _text_groups(batch.column("text").filter(pa.compute.equal(batch.column("half"), h))):
                    _, _, bits, sizes = other.measure(texts)
                    usable = _with_letters(texts)
                    yield pa.RecordBatch.from_arrays([pa.array(bits[usable]), pa.array(sizes[usable].astype(np.int64))], ["bits", "size"])

    seen = stored(labelled.select("text", "half").mapInArrow(measure, "bits double, size long"), "text-entropy")
    typical = seen.agg(F.expr("percentile_approx(bits / size, 0.5)")).first()[0]
    if typical is None:
        return 0.0, float("inf")
    hardest = seen.agg(F.max((F.col("bits") + STEADY * typical) / (F.col("size") + STEADY))).first()[0]
    return float(typical), float(2 * hardest - typical)


def _judged(batches: Iterator[pa.RecordBatch], known, column: str) -> Iterator[tuple]:
    for batch in batches:
        names, scores, rejected = [], [], []
        for _, texts in _text_groups(batch.column(column)):
            name, score, none = known.value.judge(texts)
            names += name
            scores.append(score)
            rejected.append(none)
        yield batch, names, np.concatenate([np.empty(0), *scores]), np.concatenate([np.empty(0, bool), *rejected])


def identify_languages(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score (0 to 1), rejected.

    Null texts and texts without a letter are ``und`` with score 0 and
    rejected. Any other text gets the closest known language, rejected or not.
    """
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(models)
    kind = docs.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, names, scores, rejected in _judged(batches, known, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(judge, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def keep_recognised(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """The documents that some language model accepts, with their own columns."""
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(models)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _, rejected in _judged(batches, known, text_col):
            yield batch.filter(pa.array(~rejected))

    return docs.mapInArrow(keep, docs.schema)
