"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of the mixed
text to the target. A document's number of copies is drawn from a Poisson
distribution with that mean, by inverting the distribution at a number hashed
from the document, so reruns and retried tasks draw the same copies. The
copies are then shuffled over the whole output.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echofleet.llm.storage import fresh, stored


def _log_factorial(k: Column) -> Column:
    """ln k!, from the exact factorial up to 20 and Stirling's series above (error below 1e-9)."""
    x = F.greatest(k, F.lit(1)).cast("double")
    series = x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(k <= 20, F.log(F.factorial(F.least(k, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def poisson_table(rate: Column) -> tuple[Column, Column]:
    """The first count worth tabulating and the cumulative probabilities from there on.

    The table spans ten standard deviations around the mean on either side,
    so its length grows with the root of the rate.
    """
    spread = F.ceil(10 * F.sqrt(rate) + 12).cast("long")
    first = F.greatest(F.floor(rate).cast("long") - spread, F.lit(0).cast("long"))
    counts = F.sequence(first, F.floor(rate).cast("long") + spread)
    chance = F.transform(counts, lambda k: F.exp(k * F.log(rate) - rate - _log_factorial(k)))
    sums = F.aggregate(chance, F.array(F.lit(0.0)), lambda acc, p: F.concat(acc, F.array(F.element_at(acc, -1) + p)))
    return first, F.slice(sums, 2, F.size(sums) - 1)


def source_rates(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                 weights: DataFrame | None = None, flatten: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """Repetition rate of each source: source, chars, share (target), rate, first, cumulative.

    ``weights`` (source, weight) gives the targets; sources without a weight
    get none. Without it, a source's target is its amount of text to the power
    ``flatten``, which lifts small sources. The mixed corpus holds about
    ``epochs`` times the characters of the input. Null is a source like any
    other; a source without text is repeated at rate ``epochs``.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.coalesce(F.sum(F.length(text_col)), F.lit(0)).cast("long").alias("chars"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow(F.col("chars").cast("double"), F.lit(flatten)))
    else:
        given = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0.0, ["weight"])
    sizes = stored(sizes, "source-sizes")
    total = sizes.agg(F.sum("chars").alias("chars"), F.sum(F.when(F.col("chars") > 0, F.col("weight"))).alias("w")).first()
    share = F.col("weight") / F.lit(total["w"] or 1.0)
    rate = F.when(F.col("chars") > 0, share * float(total["chars"] or 0) * epochs / F.col("chars")).otherwise(epochs)
    rated = sizes.withColumn("share", share).withColumn("rate", rate)
    first, sums = poisson_table(F.greatest(F.col("rate"), F.lit(1e-300)))
    return rated.select("source", "chars", "share", "rate", first.alias("first"), sums.alias("cumulative"))


def mix_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                weights: DataFrame | None = None, flatten: float = 0.5, epochs: float = 1.0,
                seed: int = 17) -> DataFrame:
    """Documents repeated to their source's target and shuffled; adds ``copy`` (1, 2, ...).

    Rows equal in id and text draw the same number of copies. The rates table
    has one row per source and is joined by whatever way its size allows; a
    source with much of the corpus is split by adaptive execution.
    """
    named, first, sums, copy, order = fresh(docs, "rated_source", "first_count", "cumulative", "copy", "order")
    rates = stored(source_rates(docs, source_col, text_col, weights, flatten, epochs), "source-rates")
    rates = rates.select(F.col("source").alias(named), F.col("first").alias(first), F.col("cumulative").alias(sums))

    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11) / float(2**53)
    copies = F.transform(F.array(drawn), lambda u: F.col(first) + F.size(F.filter(sums, lambda c: c <= u)))[0]
    repeated = (
        docs.join(rates, F.col(source_col).eqNullSafe(F.col(named)))
        .withColumn(copy, copies.cast("int")).filter(F.col(copy) > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
        .select(*docs.columns, copy)
    )
    # A random partition and a random place in it: one shuffle, no sampling pass.
    key = F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(copy), F.xxhash64(text_col))
    return repeated.withColumn(order, key).repartition(order).sortWithinPartitions(order).drop(order)
