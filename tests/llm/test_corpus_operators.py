"""Corpus operators against brute-force versions on small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from echofleet.llm import (
    decontamination,
    exact_copies,
    language_id,
    near_copies,
    repeated_lines,
    repeated_passages,
    secret_scan,
    source_mixing,
    toxicity,
)
from echofleet.llm.chat_format import escape, format_chats, read_loss_texts, read_turns, unescape

SCHEMA = "doc_id long, text string, source string, kept string"


def _words(draw, n, alphabet="abcdefgh"):
    return ["".join(draw.choices(alphabet, k=draw.randint(3, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, nulls, empties and an odd column name."""
    draw = random.Random(4)
    base, passage = _words(draw, 120), _words(draw, 60)
    out = [(0, None), (1, ""), (2, " \n\t"), (3, "One word"), (4, "one  WORD"), (5, "x " * 300)]
    for k in range(6, 30):
        text = list(base)
        for _ in range(k % 6):
            text[draw.randrange(len(text))] = "changed"
        out.append((k, " ".join(text)))
    for k in range(30, 36):
        out.append((k, " ".join(_words(draw, 50) + passage + _words(draw, 40))))
    out += [(k, "\n".join(f"line {k} {j}" for j in range(3)) + "\nshared a\nshared b\nshared c\nend " + str(k)) for k in range(36, 40)]
    out += [(k, " ".join(_words(draw, 200))) for k in range(40, 50)]
    return [(i, t, f"s{i % 3}", "x") for i, t in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(i)
    want = {i: (min(g), len(g), i == min(g), d) for d, g in groups.items() for i in g}
    got = exact_copies.copy_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
    stay = exact_copies.drop_copies(docs.union(docs))
    assert stay.columns == docs.columns and stay.count() == len(groups)
    assert exact_copies.copy_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1_000_000, 700])
def test_near_copies(docs, rows, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    sets = {}
    for i, text, *_ in rows:
        w = _tokens(text)
        sets[i] = {tuple(w[j : j + 5]) for j in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    root = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    for i in sets:
        for j in sets:
            if i != j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                links[i] += 1
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = near_copies.similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == {i: (len(sets[i]), root[i], links[i]) for i in sets}
    if block > 1000:
        assert {r.doc_id for r in near_copies.drop_near_copies(docs).collect()} == set(root.values())


@pytest.mark.parametrize("block", [2_000_000, 10])
def test_benchmark_hits(spark, docs, rows, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    texts = {i: t for i, t, *_ in rows}
    items = [(1, " ".join(_tokens(texts[31])[60:85])), (2, "One, WORD!"), (3, None), (4, ""), (5, " ".join(_tokens(texts[44])[5:15]))]
    want = {}
    windows = [(n, (w := _tokens(re.sub(r"[,!]", "", t or "")))[j : j + min(10, len(w))]) for n, t in items for j in range(max(1, len(_tokens(t)) - 9))]
    for i, text in texts.items():
        w = _tokens(text)
        hit, found = set(), set()
        for n, window in windows:
            for j in range(len(w) - len(window) + 1) if window else ():
                if w[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(str(n))
        want[i] = (len(w), len(hit), sorted(found))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_hits(docs, table).collect()
    assert {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in got} == want
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, table).collect()} == {i for i, v in want.items() if not v[1]}


def test_repeated_lines_keep_the_first(docs, rows):
    got = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert got[36].text == rows[36][1] and got[36].lines_removed == 0
    assert got[38].text == "line 38 0\nline 38 1\nline 38 2\nend 38" and got[38].lines_removed == 3
    assert got[0].text is None and len(got) == len(rows)


def _shared_positions(rows):
    """Words of each document that lie in a 50-word window which another document has too."""
    owners = defaultdict(set)
    windows = [(i, j, tuple(w[j : j + 50])) for i, text, *_ in rows for w in [_tokens(text)] for j in range(len(w) - 49)]
    for i, _, window in windows:
        owners[window].add(i)
    return {(i, k) for i, j, window in windows if len(owners[window]) > 1 for k in range(j, j + 50)}


@pytest.mark.parametrize("tasks", [4, 60])
def test_shared_passages(spark, docs, rows, tasks):
    usual = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:  # with many tasks, copies of a passage meet in different ones
        spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = repeated_passages.repeated_passages(docs).collect()
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
    assert {(r.doc_id, k) for r in got for k in range(r.start_word, r.end_word)} == _shared_positions(rows)
    assert all((r.start_word, r.end_word) == (50, 110) for r in got if 30 <= r.doc_id < 36)
    assert all(r.other_id != r.doc_id for r in got)


@pytest.mark.parametrize("most", [1, 3])
def test_shared_passages_among_partial_copies(spark, most):
    """Made-up texts that hold different parts of one passage, up to ``most`` times each."""
    draw = random.Random(7)
    passage = _words(draw, 80)
    texts = []
    for _ in range(60):
        a = draw.randrange(30)
        part = passage[a : a + draw.randint(36, 60)]
        texts.append([w for _ in range(draw.randint(1, most)) for w in _words(draw, draw.randint(0, 9)) + part] + _words(draw, 5))
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, k) for r in got for k in range(r.start_word, r.end_word)} == _shared_positions(rows)


def test_mixing_reaches_the_targets(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"),
                                    F.when(F.col("id") < 5000, "big").when(F.col("id") < 5990, "small").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(docs, weights=weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert None not in counts and all(abs(n - 3000) < 300 for n in counts.values())
    assert mixed.exceptAll(source_mixing.mix_sources(docs, weights=weights)).count() == 0
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_chats_read_back(spark):
    # Made-up turns, some of which imitate the template's markers.
    hostile = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|", "<<||", "a<", None, ""]
    turns = [(1, k, "user" if k % 2 == 0 else "assistant", t) for k, t in enumerate(hostile)] + [(2, 0, "assistant", "x"), (3, 0, None, "y\n")]
    done = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in done.select("conv_id", "valid", read_turns(F.col("formatted")).alias("turns"), read_loss_texts(F.col("segments")).alias("loss")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert got[1].loss == ["<\\|", "a<", ""] and got[1].valid and not got[2].valid and not got[3].valid
    assert spark.range(1).select(unescape(escape(F.lit("<|<\\\\|")))).first()[0] == "<|<\\\\|"


def test_languages(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(_words(draw, 40, "abcde" if i % 2 else "vwxyz")), "low" if i % 2 else "high") for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None, "low"), (201, "12 ?!", None), (202, "", "high")], "doc_id long, text string, lang string")
    models = language_id.fit_languages(docs.filter("doc_id < 100"))
    got = {r.doc_id: r for r in language_id.identify_languages(docs, models).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert all(got[i].lang_pred == "und" and got[i].rejected for i in (200, 201, 202))
    assert language_id.identify_languages(docs, language_id.fit_languages(docs.limit(0))).filter("lang_pred != 'und'").count() == 0


def test_languages_keep_rare_ngrams(spark, monkeypatch):
    """Models in many parts score like whole ones, and a language with little text keeps its n-grams."""
    draw = random.Random(5)
    rows = [(i, " ".join(_words(draw, 40, "abcde")), "big") for i in range(60)] + [(60 + i, " ".join(_words(draw, 5, "vwxyz")), "small") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    whole = language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()
    monkeypatch.setattr(language_id, "PART_GRAMS", 100)
    models = language_id.fit_languages(docs)
    assert max(map(len, models.models)) > 3
    assert language_id.identify_languages(docs, models).collect() == whole
    assert [r.lang_pred for r in whole] == [lang for *_, lang in rows]


def test_no_labelled_text_is_rejected(spark):
    """Among many plain texts, a few rare but labelled ones still set the limit."""
    draw = random.Random(6)
    rows = [(i, " ".join(_words(draw, 6, "abc")), "plain") for i in range(20_000)]
    rows += [(20_000 + i, " ".join(_words(draw, 4, "abcdefghijklmnopqrstuvwxyz"[i:])), "plain") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.identify_languages(docs, language_id.fit_languages(docs)).filter("rejected").count() == 0


def test_few_labels_reject_no_good_text(spark):
    """Texts harder than the few labelled ones stay; random symbols of another script go."""
    draw = random.Random(8)
    vocabulary = _words(draw, 4000, "abcdefghijklmnop")
    rows = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(3, 60))), "plain" if i % 50 == 0 else None) for i in range(3000)]
    noise = [(5000 + i, " ".join(_words(draw, 30, [chr(c) for c in range(0x4E00, 0x5E00)])), None) for i in range(20)]
    docs = spark.createDataFrame(rows + noise, "doc_id long, text string, lang string")
    rejected = language_id.identify_languages(docs, language_id.fit_languages(docs)).filter("rejected").select("doc_id").collect()
    assert sorted(r.doc_id for r in rejected) == [i for i, *_ in noise]


def test_toxicity_of_unseen_spellings(spark):
    draw = random.Random(2)
    usual = _words(draw, 80)  # ordinary words recur from text to text
    texts = [" ".join(draw.choices(usual, k=30) + (["horrid"] if i % 4 == 0 else [])) for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, None), (1001, " ".join(draw.choices(usual, k=30) + ["horrrid"]))], "doc_id long, text string")
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) >= 95
    assert scores[1001] > 0.5 and 0 <= scores[1000] <= 1


def test_secret_candidates(spark):
    # Made-up strings in the shape of credentials.
    docs = spark.createDataFrame([(1, 'set token = "a1b2c3d4e5f6a7b8c9d0" and go on', "app/config.py"), (2, None, None), (3, "1234567890123456 and thisisoneverylongword", "x")],
                                 "doc_id long, text string, source string")
    found = secret_scan.find_candidates(docs).collect()
    assert [(r.doc_id, r.candidate) for r in sorted(found)] == [(1, "a1b2c3d4e5f6a7b8c9d0"), (3, "1234567890123456")]
    assert found[0].before.endswith('token = "')
    both = secret_scan.find_candidates(docs).withColumn("label", (F.col("doc_id") == 1).cast("int"))
    model = secret_scan.train_filter(both.union(both).union(both), ["and"])
    scores = {r.doc_id: r.score for r in secret_scan.judge(both.drop("label"), model, ["and"]).collect()}
    assert scores[1] > 0.5 > scores[3]
    for labels in (both.withColumn("label", F.lit(0)), both.limit(0)):  # no secret to learn from
        assert [r.score for r in secret_scan.judge(both, secret_scan.train_filter(labels, ["and"]), ["and"]).collect()] == [0.0, 0.0]


@pytest.mark.parametrize(("text", "values"), [  # made-up credentials
    ('password = "hunter2"', ["hunter2"]),
    ("{'db_password': 'p@ss \\'w0rd\\' !', 'user': 'me'}", ["p@ss \\'w0rd\\' !"]),
    ("API_KEY=short!1, next", ["short!1"]),
    ("password=Long.er-Than$16/characters", ["Long.er-Than$16/characters"]),
    ("http://x/?token=abcdef&page=2", ["abcdef"]),
    ("see QwErTyUiOpAsDfGhJk there", ["QwErTyUiOpAsDfGhJk"]),
    ("the key point of a long sentence", []),
])
def test_short_and_odd_secrets_are_candidates(spark, text, values):
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, source string")
    assert [r.candidate for r in secret_scan.find_candidates(docs).orderBy("place").collect()] == values
