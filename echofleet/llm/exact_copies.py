"""Exact de-duplication that takes frequent texts out before the shuffle.

Texts are compared by the SHA-256 of their white-space-normalised form. A
frequent-items sketch (a mergeable Misra-Gries summary, built inside Spark's
``approx_top_k`` aggregate) proposes the digests that many rows share. Their
exact count and first row are then computed and broadcast, so that copies of
frequent texts are decided where they are read. All other digests go through
an ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echofleet.llm.storage import fresh, stored

#: Runs of white space that are not already a single blank.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of a text with each run of white space as one blank; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")
    return F.unhex(F.sha2(plain, 256))


def frequent_digests(digests: DataFrame, id_col: str, digest_col: str, most: int = 1000,
                     tracked: int = 20_000) -> DataFrame:
    """Exact size and smallest id of the groups that the sketch finds frequent.

    At most ``most`` rows: digest, first_id, copies. A frequent digest that
    the sketch misses is no error; its group takes the ordinary way.
    """
    key = F.xxhash64(digest_col)
    found = (
        digests.agg(F.expr(f"approx_top_k(xxhash64(`{digest_col}`), {most}, {tracked})").alias("top"))
        .select(F.inline("top"))
        .filter("count > 1")
        .select(F.col("item").alias("candidate"))
    )
    return (
        digests.join(F.broadcast(found), key == F.col("candidate"), "left_semi")
        .groupBy(F.col(digest_col).alias("digest"))
        .agg(F.min(id_col).alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def label_copies(rows: DataFrame, frequent: DataFrame, id_col: str, digest_col: str, keep_id: str = "keep_id",
                 group_size: str = "group_size", kept: str = "kept") -> DataFrame:
    """Add to each row the id that stays for its digest, the group's size and whether this row stays.

    Exactly one row of each group stays: the one with the smallest id, nulls
    last; of rows equal in id and digest, any one. ``frequent`` comes from
    ``frequent_digests`` over the same rows.
    """
    first, copies = fresh(rows, "first_id", "copies")
    winners = frequent.select(F.col("digest").alias("digest__"), F.col("first_id").alias(first),
                              F.col("copies").alias(copies))
    known = rows.join(F.broadcast(winners), F.col(digest_col) == F.col("digest__"), "left").drop("digest__")
    is_copy = F.col(copies).isNotNull() & ~F.col(id_col).eqNullSafe(F.col(first))
    columns = [F.col(c) for c in rows.columns]

    decided = known.filter(is_copy).select(
        *columns, F.col(first).alias(keep_id), F.col(copies).alias(group_size), F.lit(False).alias(kept))
    group = Window.partitionBy(digest_col)
    others = known.filter(~is_copy).select(
        *columns,
        F.coalesce(F.col(first), F.min(id_col).over(group)).alias(keep_id),
        F.coalesce(F.col(copies), F.count("*").over(group)).alias(group_size),
        (F.row_number().over(group.orderBy(F.col(id_col).asc_nulls_last())) == 1).alias(kept))
    return decided.unionByName(others)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the hex digest text_sha256.

    Null and empty texts form one group. An empty table gives an empty result.
    """
    digests = stored(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    frequent = stored(frequent_digests(digests, "doc_id", "digest"), "frequent")
    return label_copies(digests, frequent, "doc_id", "digest").select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one per distinct normalised text, with their own columns."""
    digest, keep_id, size, kept = fresh(docs, "digest", "keep_id", "group_size", "kept")
    marked = docs.withColumn(digest, text_digest(F.col(text_col)))
    frequent = stored(frequent_digests(marked.select(id_col, digest), id_col, digest), "frequent")
    return label_copies(marked, frequent, id_col, digest, keep_id, size, kept).filter(kept).select(*docs.columns)
