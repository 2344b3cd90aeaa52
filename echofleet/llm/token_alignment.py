"""Alignment of two tokenizers over a corpus, with each distinct text done once.

Texts are shuffled whole and grouped, so copies are counted before any work is
done on them. Each distinct text is split by a byte-level BPE tokenizer (A) and
a sentence-piece tokenizer (B). Where tokens of both end at the same byte, the
text is cut into groups, and the two tokens that end there are linked. How
often each pair of ids is linked, copies included, says which ids stand for
each other.

Neither tokenizer joins the end of a word with a following blank or line
break, so texts are aligned word by word, and a task remembers the words that
it has seen. Linked tokens end together, so the shorter is a suffix of the
longer: there are at most as many linked pairs as the two vocabularies have
bytes, and their counts fit a broadcast however large the corpus is.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echofleet.llm.storage import stored
from echofleet.session import ship_package

#: A word with the white space before it. Each but the first starts with a blank
#: or a line break that follows another character than white space.
WORDS = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
#: How a byte-level tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a task remembers before it starts afresh.
REMEMBERED = 1 << 16
#: Texts aligned at once.
TEXTS = 128
#: A pair is one number: id A times this plus id B.
PAIR = 1 << 20
#: Texts that hold more than this share of all documents are joined apart.
FREQUENT_SHARE = 1 / 1000
BLANK = "▁"


def _byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others as characters from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Aligns texts word by word and remembers each word's alignment; None stands for words whose bytes a tokenizer loses."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        alphabet, model = _byte_alphabet(), json.loads(byte_bpe)["model"]
        merged = 256 + len(model["merges"])  # later ids are special tokens, which texts never give
        ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if i < merged}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = {i: token for token, i in ranks.items()}
        self.b_bytes = [self._piece_bytes(i) for i in range(len(self.b))]
        self.words: dict[str, tuple | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(BLANK, " ").encode("utf-8")

    def learn(self, words: set[str]) -> None:
        """B puts a blank before all it encodes: a word's own blank, or one to take away again."""
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > REMEMBERED:
            self.words.clear()
            new = list(words)
        for word, b in zip(new, self.b.encode([w.removeprefix(" ") for w in new], num_threads=1)):
            b = [self.b.piece_to_id(BLANK)] if word == " " else b if word[0] == " " else b[1:]
            self.words[word] = self.align(word.encode("utf-8"), self.a.encode_ordinary(word), b)

    def align(self, raw: bytes, a: list[int], b: list[int]) -> tuple | None:
        """Numbers of tokens, the groups as text and the linked pairs as 64-bit numbers."""
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_parts) != raw or b"".join(b_parts) != raw:
            return None
        groups, links, i, j, m, a_end, b_end = [], [], 0, 0, 0, 0, 0
        for n, part in enumerate(a_parts, 1):
            a_end += len(part)
            while b_end < a_end:
                b_end += len(b_parts[m])
                m += 1
            if a_end == b_end:
                groups.append(f"{','.join(map(str, a[i:n]))}|{','.join(map(str, b[j:m]))}")
                links.append(a[n - 1] * PAIR + b[m - 1])
                i, j = n, m
        return len(a), len(b), ";".join(groups), struct.pack(f"={len(links)}q", *links)

    def texts(self, texts: list[str]) -> list[tuple]:
        """Alignment of each text with a blank before it; a text without tokens has zeros."""
        split = [WORDS.findall(" " + t) if t else [] for t in texts]
        self.learn(set(chain.from_iterable(split)))
        out = []
        for words in split:
            parts = [self.words[w] for w in words]
            if not parts or None in parts:
                out.append((0, 0, "", b""))
            else:
                n_a, n_b, groups, links = zip(*parts)
                out.append((sum(n_a), sum(n_b), ";".join(groups), b"".join(links)))
        return out


_loaded: dict[str, Aligner] = {}


def _aligner(byte_bpe: str, piece_model: bytes) -> Aligner:
    """One aligner per Python worker and pair of tokenizers."""
    key = hashlib.sha256(byte_bpe.encode("utf-8") + piece_model).hexdigest()
    if key not in _loaded:
        _loaded[key] = Aligner(byte_bpe, piece_model)
    return _loaded[key]


def check_tokenizers(byte_bpe: str, piece_model: bytes) -> None:
    """Raise an error unless the two can be aligned word by word.

    A must split at words first and number its tokens in the order of its
    merges. No piece of B may run from a word into a blank or hold a line break.
    """
    from sentencepiece import SentencePieceProcessor

    about, pieces = json.loads(byte_bpe), SentencePieceProcessor(model_proto=piece_model)
    merges = [m if isinstance(m, list) else m.split(" ") for m in about["model"]["merges"]]
    in_order = all(about["model"]["vocab"].get(left + right) == i for i, (left, right) in enumerate(merges, 256))
    if (about.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or not in_order:
        raise ValueError("the first tokenizer is not a byte-level one with tokens in merge order")
    joined = re.compile(f"[^{BLANK}]{BLANK}|\n.|.\n", re.DOTALL)
    if any(joined.search(pieces.id_to_piece(i)) for i in range(len(pieces))):
        raise ValueError("the second tokenizer joins words with the white space after them")


def align_texts(texts: DataFrame, byte_bpe: str, piece_model: bytes) -> DataFrame:
    """The alignment of each row of (digest, text, copies)."""
    known = texts.sparkSession.sparkContext.broadcast((byte_bpe, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*known.value)
        for batch in batches:
            for part in range(0, batch.num_rows, TEXTS):
                some = batch.slice(part, TEXTS)
                n_a, n_b, groups, links = zip(*aligner.texts(some.column("text").to_pylist()))
                ends = np.concatenate([[0], np.cumsum([len(x) // 8 for x in links])]).astype(np.int32)
                pairs = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(links), np.int64))
                marks = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                yield pa.RecordBatch.from_arrays(
                    [some.column("digest"), some.column("copies"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(marks, pa.string()), pairs],
                    ["digest", "copies", "n_a", "n_b", "groups_sha256", "links"])

    return texts.mapInArrow(align, "digest string, copies bigint, n_a bigint, n_b bigint, groups_sha256 string, links array<bigint>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus: a_id, b_id, count."""
    links = aligned.select(F.explode("links").alias("pair"), "copies").groupBy("pair").agg(F.sum("copies").alias("count"))
    return links.select(F.floor(F.col("pair") / PAIR).cast("int").alias("a_id"), (F.col("pair") % PAIR).cast("int").alias("b_id"), "count")


def _with_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Each text's links seen from the corpus: those to their B id's most frequent partner, and the sum of their counts."""
    best = counts.groupBy("b_id").agg(F.max("count").alias("best"))
    table = counts.join(best, "b_id").select((F.col("a_id").cast("long") * PAIR + F.col("b_id")).alias("pair"), "count", (F.col("count") == F.col("best")).alias("is_best"))
    columns = table.orderBy("pair").toArrow()
    known = aligned.sparkSession.sparkContext.broadcast([columns.column(c).to_numpy() for c in columns.column_names])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, is_best = known.value
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(pair, links.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[ends]) for values in (is_best, count)]
            others = [batch.column(c) for c in batch.schema.names if c != "links"]
            yield pa.RecordBatch.from_arrays([*others, pa.array(np.diff(ends)), *map(pa.array, sums)], [c for c in batch.schema.names if c != "links"] + ["n_links", "n_best", "count_sum"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(look_up, f"{schema}, n_links bigint, n_best bigint, count_sum bigint")


def align_tokenizers(docs: DataFrame, byte_bpe_file: str, piece_model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers fall together in each document.

    One row per input row: doc_id, n_a and n_b (tokens), n_links (one for each
    group), n_best (links to the B id's most frequent partner), count_sum
    (corpus-wide counts of the links) and groups_sha256 (a digest of the ids,
    ``a1,a2|b1;a3|b2,b3``). Tokens cover a blank and the
    text. Null and empty texts, and texts that a tokenizer does not give back
    byte for byte, have zeros and an empty digest. Rows with equal texts get
    equal values, whatever their ids; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    byte_bpe, piece_model = Path(byte_bpe_file).read_text("utf-8"), Path(piece_model_file).read_bytes()
    check_tokenizers(byte_bpe, piece_model)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = rows.groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(F.sha2("text", 256).alias("digest"), "text", "copies")
    aligned = stored(align_texts(texts, byte_bpe, piece_model), "aligned-texts")
    measured = stored(_with_counts(aligned, stored(pair_counts(aligned), "linked-pairs")), "text-measures")
    total = measured.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    frequent = F.col("copies") > total * FREQUENT_SHARE
    # At most 1 / FREQUENT_SHARE texts can be frequent, so that side is small; their many rows stay where they are.
    marked = rows.select("doc_id", F.sha2("text", 256).alias("digest"))
    hot = F.broadcast(measured.filter(frequent))
    found = marked.join(hot, "digest").unionByName(marked.join(hot, "digest", "left_anti").join(measured.filter(~frequent), "digest"))
    return found.select("doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups_sha256")
