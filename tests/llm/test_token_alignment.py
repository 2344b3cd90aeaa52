"""Tokenizer alignment word by word against whole texts."""

import hashlib
import os
import random
from collections import Counter

import pytest

from echofleet.llm import token_alignment

#: Pieces of made-up texts that are hard on tokenizers: odd white space, control strings, lost characters.
PARTS = [" ", "\n", "\t", "\r", "  ", "a", "b", "word", "'s", "9", "é", " ", "▁", "世", "🙂", "\x1c", "\x85", "<s>", "<|endoftext|>", ".", "!!", "\x00", "<0x0A>", "'ll"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def whole(files):
    """Tokens of a whole text as (id, end) of both tokenizers, or None where bytes are lost."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    a.decoder = ByteLevel()

    def piece(i):
        return bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def tokens(text):
        coded = a.encode(" " + text, add_special_tokens=False)
        ends_a = [len((" " + text)[:end].encode()) for _, end in coded.offsets]
        pieces, end, ends_b = b.encode(text), 0, []
        for i in pieces:
            end += len(piece(i))
            ends_b.append(end)
        if not text or b"".join(map(piece, pieces)) != (" " + text).encode():
            return None
        return list(zip(coded.ids, ends_a)), list(zip(pieces, ends_b))

    return tokens


def _expected(whole, texts):
    """Measures of every text from its groups and the counts of all linked pairs."""
    groups, counts = {}, Counter()
    for text in texts:
        both = whole(text or "")
        groups[text] = []
        if both:
            a, b = both
            start = 0
            for end in sorted({e for _, e in a} & {e for _, e in b}):
                groups[text].append(([i for i, e in a if start < e <= end], [i for i, e in b if start < e <= end]))
                start = end
        counts.update((x[-1], y[-1]) for x, y in groups[text])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    out = []
    for text in texts:
        links = [(x[-1], y[-1]) for x, y in groups[text]]
        said = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups[text])
        out.append((sum(len(x) for x, _ in groups[text]), sum(len(y) for _, y in groups[text]), len(links), sum(counts[p] == best[p[1]] for p in links),
                    sum(counts[p] for p in links), hashlib.sha256(said.encode()).hexdigest() if said else ""))
    return out


def test_alignment(spark, files, whole):
    draw = random.Random(6)
    ascii_parts = [p for p in PARTS if p.isascii()]
    texts = [None, "", " ", "word ", "plain words\nand lines", "a " * 3000] + ["one text in many copies"] * 40
    texts += ["".join(draw.choices(ascii_parts, k=draw.randint(1, 12))) for _ in range(300)]
    docs = spark.createDataFrame([(i % 200, t, "own", 1) for i, t in enumerate(texts)], "doc_id long, text string, digest string, copies int").repartition(3)
    rows = token_alignment.align_tokenizers(docs, *files).collect()
    got = Counter((r["doc_id"], r["n_a"], r["n_b"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"]) for r in rows)
    assert got == Counter((i % 200, *e) for i, e in enumerate(_expected(whole, texts)))


def test_words_give_the_tokens_of_whole_texts(files):
    from pathlib import Path

    from tokenizers import Tokenizer

    aligner = token_alignment.Aligner(Path(files[0]).read_text("utf-8"), Path(files[1]).read_bytes())
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    draw = random.Random(7)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(1, 9))) for _ in range(5000)]
    for text, got in zip(texts, aligner.texts(texts)):
        ids = a.encode(" " + text, add_special_tokens=False).ids
        assert got == (aligner.align((" " + text).encode(), ids, aligner.b.encode(text)) or (0, 0, "", b""))


def test_no_documents(spark, files):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_unfit_tokenizer_is_an_error(spark, files):
    other = os.path.join(os.path.dirname(files[0]), "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        token_alignment.align_tokenizers(spark.createDataFrame([(1, "x")], "doc_id long, text string"), other, files[1])
