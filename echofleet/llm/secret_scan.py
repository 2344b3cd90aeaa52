"""Secret scanning with a random forest that removes false positives.

Candidates are long tokens with a digit or in mixed case, and whatever is
assigned to a name such as password or key. The forest judges them by
length, changes between kinds of characters, how much is made of frequent
words, the path of the document and the words next to them. It is
trained on findings that people or other tools have labelled. Everything runs
as DataFrame expressions and JVM-side ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echofleet.llm.storage import stored

#: Names whose values are candidates, and what may stand between such a name and its value.
_NAME = r"(?i:passw|passphrase|pwd|secret|token|key|credential|auth)[\w-]{0,24}[\"'`\]]{0,2}"
_QUOTED = rf"(?<=[\"'`])(?<={_NAME}[\s=:(,>]{{1,12}}[\"'`])"
_BARE = rf"(?<=[\s=:>])(?<=[=:]>?\s{{0,8}})(?<={_NAME}\s{{0,8}}[=:]>?\s{{0,8}})(?![\s\"'`=:>])"
#: A quoted value up to its closing quote.
_TO_QUOTE = "|".join(rf"(?<={q})[^\r\n]+?(?=(?<!\\){q}|[\r\n]|\z)" for q in "\"'`")
#: A bare value up to a blank, a quote, a tag or the next assignment, without closing punctuation.
_TO_BLANK = r"[^\s\"'`]+?(?=[,;.)\]}>]*(?:[\s\"'`<]|\z)|[&;,][\w.-]{1,40}=)"
#: A token of 16 or more characters with a digit or in mixed case that doesn't itself assign a value to such a name.
_LONG = (r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z0-9_+/=-]{16})(?=[A-Za-z_+/=-]*[0-9]|(?=[A-Z_+/=-]*[a-z])[a-z_+/=-]*[A-Z])"
         r"(?![\w-]*?(?i:passw|passphrase|pwd|secret|token|key|credential|auth)[\w-]{0,24}=[^\s=])[A-Za-z0-9_+/=-]+")
CANDIDATE = f"{_QUOTED}(?:{_TO_QUOTE})|{_BARE}{_TO_BLANK}|{_LONG}"
#: Characters kept on either side of a candidate, for its neighbouring words.
CONTEXT = 60
#: Frequent words that count as dictionary words.
DICTIONARY_WORDS = 2000
#: Labelled findings that the forest is trained on at most.
TRAINING_ROWS = 20_000

NUMBERS = ["length", "digits", "capitals", "kinds", "letter_digit", "case_changes", "repeats", "coverage"]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate: doc_id, path, place (its number in the text), candidate, before, after.

    ``before`` and ``after`` are the text next to it. Null and empty texts
    have no candidates.
    """
    found = F.regexp_extract_all(text_col, F.lit(CANDIDATE), F.lit(0))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(path_col).cast("string").alias("path"), F.col(text_col).alias("text"), found.alias("found"))
    around = F.split("text", CANDIDATE, -1)
    return (
        rows.filter(F.size("found") > 0)
        .withColumn("around", F.transform(around, lambda s: F.struct(F.right(s, F.lit(CONTEXT)).alias("end"), F.left(s, F.lit(CONTEXT)).alias("start"))))
        .select("doc_id", "path", F.posexplode(F.transform("found", lambda c, i: F.struct(
            c.alias("candidate"), F.col("around")[i]["end"].alias("before"), F.col("around")[i + 1]["start"].alias("after")))).alias("place", "f"))
        .select("doc_id", "path", "place", "f.*")
    )


def frequent_words(docs: DataFrame, text_col: str = "text", most: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three or more ASCII letters, from a frequent-items sketch over all texts."""
    words = docs.select(F.explode(F.split(F.lower(text_col), "[^a-z]+")).alias("word")).filter(F.length("word").between(3, 30))
    top = words.agg(F.expr(f"approx_top_k(word, {most}, {16 * most})").alias("top")).first()["top"]
    return sorted(item["item"] for item in top or [])


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.length(text)


def describe(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's inputs: numbers about the candidate, and the words around it and in its path."""
    c = F.col("candidate")
    runs = F.array_distinct(F.split(F.lower(c), "[^a-z]+"))
    known = F.array_intersect(runs, F.split(F.lit(" ".join(dictionary)), " "))
    words = lambda text, name: F.transform(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+"), lambda w: w != ""),
                                           lambda w: F.concat(F.lit(name), w))
    return findings.withColumns({
        "length": F.length(c).cast("double"),
        "digits": _share(c, "[0-9]"),
        "capitals": _share(c, "[A-Z]"),
        "kinds": F.size(F.array_distinct(F.split(c, ""))) / F.length(c),
        "letter_digit": _share(c, "(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"),
        "case_changes": _share(c, "(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "repeats": _share(c, r"(.)(?=\1)"),
        "coverage": F.aggregate(known, F.lit(0), lambda n, w: n + F.length(w)) / F.length(c),
        "words": F.concat(F.slice(F.reverse(words(F.col("before"), "before ")), 1, 3), F.slice(words(F.col("after"), "after "), 1, 3),
                          words(F.col("path"), "path ")),
    })


def train_filter(findings: DataFrame, dictionary: list[str], trees: int = 40, depth: int = 8, seed: int = 3) -> PipelineModel | None:
    """A forest from findings with a ``label`` (1 for a real secret), of which at most about 20,000 are used.

    Findings without a label are left out; if none remain, there is no forest.
    """
    labelled = stored(findings.filter("label is not null"), "labelled-findings")
    share = max(1.0, labelled.count() / TRAINING_ROWS)
    if labelled.isEmpty():
        return None
    sample = labelled.filter(F.pmod(F.xxhash64("candidate", "before", "after"), F.lit(1_000_000)) < 1_000_000 / share)
    stages = [
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=512, binary=True),
        VectorAssembler(inputCols=[*NUMBERS, "word_counts"], outputCol="inputs"),
        RandomForestClassifier(featuresCol="inputs", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed,
                               featureSubsetStrategy="0.2"),
    ]
    return Pipeline(stages=stages).fit(describe(sample.withColumn("label", F.col("label").cast("double")), dictionary))


def judge(findings: DataFrame, model: PipelineModel | None, dictionary: list[str]) -> DataFrame:
    """The findings with ``score``, the forest's probability that a candidate is a secret.

    Without a forest, or with one that has seen no secret, every score is 0.
    """
    if model is None:
        return findings.withColumn("score", F.lit(0.0))
    scored = model.transform(describe(findings, dictionary))
    return scored.select(*findings.columns, F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)).alias("score"))
