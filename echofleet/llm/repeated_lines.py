"""Removal of passages of three or more lines that an earlier document has.

Every three consecutive lines form a window, hashed to 128 bits. Windows that
occur more than once are found over the whole corpus; all occurrences but the
first (by document, then position) mark their lines, and overlapping marks
merge into spans that are cut out. The first occurrence of a line can never
lie in a later occurrence of a window, so each distinct line survives at least
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echofleet.llm.storage import fresh, stored, text_mark

#: Lines in a window.
WINDOW = 3


def _windows(text: Column) -> Column:
    """Windows of a text: start line and two hashes. Lines count without outer
    blanks; a window of blank lines only is none."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), F.trim)
    marks = F.transform(lines, lambda x: F.struct(
        F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"), (x != "").cast("int").alias("full")))

    def window(start: Column, marks: Column) -> Column:
        part = [marks[start + i] for i in range(WINDOW)]
        return F.struct(
            start.alias("start"),
            F.xxhash64(*[p["a"] for p in part]).alias("a"),
            F.xxhash64(*[p["b"] for p in part]).alias("b"),
            sum((p["full"] for p in part), F.lit(0)).alias("full"))

    # A one-element array binds the marks to a name, so that they are computed once.
    per_text = F.transform(F.array(marks), lambda m: F.when(
        F.size(m) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(m) - WINDOW), lambda i: window(i, m))))
    return F.filter(per_text[0], lambda w: w["full"] > 0)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Line spans to cut: doc_id, mark (of the text), spans (sorted array of start and end line, end exclusive).

    Only documents with a later occurrence have a row. Rows equal in id and
    text count as one document.
    """
    windows = stored(
        docs.select(F.col(id_col).alias("doc_id"), text_mark(F.col(text_col)).alias("mark"),
                    F.explode(_windows(F.col(text_col))).alias("w"))
        .select("doc_id", "mark", "w.start", "w.a", "w.b"), "line-windows")
    place = F.struct("doc_id", "mark", "start")
    repeated = (
        windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .filter("first != last").drop("last")
    )
    later = (
        windows.join(repeated, ["a", "b"]).filter(place > F.col("first"))
        .select("doc_id", "mark", "start").distinct()
    )
    by_doc = Window.partitionBy("doc_id", "mark").orderBy("start")
    gap = F.coalesce(F.col("start") > F.lag("start").over(by_doc) + WINDOW, F.lit(True))
    return (
        later.withColumn("gap", gap.cast("int")).withColumn("span", F.sum("gap").over(by_doc))
        .groupBy("doc_id", "mark", "span").agg(F.min("start").alias("start"), (F.max("start") + WINDOW).alias("end"))
        .groupBy("doc_id", "mark").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents with repeated passages cut from their text, and the number of lines cut.

    Adds ``lines_removed`` (long; with an underscore appended if taken). Null
    texts stay null, texts under three lines stay as they are, and a text of
    which every line is cut becomes empty.
    """
    mark, key, key_mark, spans, removed = fresh(docs, "mark", "span_doc", "span_mark", "spans", "lines_removed")
    cut = repeated_spans(docs, id_col, text_col).toDF(key, key_mark, spans)
    joined = docs.withColumn(mark, text_mark(F.col(text_col))).join(
        cut, F.col(id_col).eqNullSafe(F.col(key)) & (F.col(mark) == F.col(key_mark)), "left")

    def rest(lines: Column) -> Column:
        found = F.col(spans)
        before = F.transform(found, lambda s, i: F.slice(
            lines, F.when(i > 0, found[i - 1]["end"]).otherwise(0) + 1,
            s["start"] - F.when(i > 0, found[i - 1]["end"]).otherwise(0)))
        end = F.element_at(found, -1)["end"]
        return F.array_join(F.concat(F.flatten(before), F.slice(lines, end + 1, F.size(lines) - end)), "\n")

    cleaned = F.transform(F.array(F.split(F.col(text_col), "\n", -1)), rest)[0]
    count = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return joined.select(
        *[F.when(F.col(spans).isNull(), F.col(c)).otherwise(cleaned).alias(c) if c == text_col else F.col(c)
          for c in docs.columns],
        F.coalesce(count, F.lit(0).cast("long")).alias(removed))
