"""Exact and approximate quantiles that never hold a whole column in one task.

Linear interpolation between order statistics: over n sorted values
x[0..n-1], the p-th percentile sits at h = (n - 1) * p / 100 and equals
x[floor(h)] + (h - floor(h)) * (x[ceil(h)] - x[floor(h)]).

``grouped_exact_percentiles`` first counts rows per (group, value), a map-side
combined aggregate, then ranks the distinct values of each group. A group
that holds a third of all rows costs one task only as many rows as it has
distinct values.

``exact_quantiles`` finds global order statistics: an approximate quantile
brackets each wanted rank, counts confirm the bracket, and only the rows
inside a bracket, whose number is checked against a bound, are ranked.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_exact_percentiles(df: DataFrame, group_col: str, value_col: str, percentiles: list[float],
                              names: list[str]) -> DataFrame:
    """One row per group with an exact percentile column per entry of ``percentiles``.

    Null values are ignored; a group with no values gets nulls.
    """
    values = df.filter(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col).cast("double")))
    counts = values.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group_col).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group_col)
    ranked = (counts.withColumn("_hi", F.sum("_c").over(w))
              .withColumn("_lo", F.col("_hi") - F.col("_c"))
              .withColumn("_n", F.sum("_c").over(whole)))
    aggs = []
    for p, name in zip(percentiles, names):
        h = (F.col("_n") - F.lit(1)).cast("double") * F.lit(p / 100.0)
        k0 = F.floor(h)
        k1 = F.ceil(h)
        x0 = F.max(F.when((F.col("_lo") <= k0) & (k0 < F.col("_hi")), F.col(value_col).cast("double")))
        x1 = F.max(F.when((F.col("_lo") <= k1) & (k1 < F.col("_hi")), F.col(value_col).cast("double")))
        frac = F.max(h - k0)
        aggs += [x0.alias(f"_{name}_0"), x1.alias(f"_{name}_1"), frac.alias(f"_{name}_f")]
    found = ranked.groupBy(group_col).agg(*aggs)
    groups = df.select(group_col).distinct()
    out = groups.join(found, group_col, "left")
    return out.select(group_col, *[
        (F.col(f"_{n}_0") + F.col(f"_{n}_f") * (F.col(f"_{n}_1") - F.col(f"_{n}_0"))).alias(n) for n in names])


def _sketch_accuracy(n: int, max_collect: int) -> int:
    """Accuracy whose bracket (about 6 n / accuracy rows) fits ``max_collect``
    after one or two rounds, within bounded sketch memory."""
    return int(min(1_000_000, max(10_000, 8 * n // max(max_collect, 1))))


def kth_run(vals: DataFrame, k: int, n: int, width: int = 2, max_collect: int = 100_000,
            accuracy: int | None = None) -> list[float]:
    """Values at ranks k .. k + width - 1 (0-based, clipped to n) of column ``v``.

    Small inputs are ranked directly with a bounded top-k. Larger ones are
    bracketed: ``percentile_approx`` proposes values around rank k, one
    aggregate counts the rows below and inside the bracket, and the search
    continues inside the bracket only, which shrinks the input by about the
    accuracy each round. Every round is a distributed aggregate; the driver
    receives scalars and, at the end, at most ``max_collect`` values.
    """
    last = min(n, k + width) - 1
    if n <= max_collect:
        rows = vals.orderBy("v").offset(k).limit(last - k + 1).collect()
        return [r["v"] for r in rows]
    accuracy = accuracy or _sketch_accuracy(n, max_collect)
    slack = 3.0 / accuracy
    q_lo = max(0.0, k / n - slack)
    q_hi = min(1.0, (last + 1) / n + slack)
    lo, hi = vals.agg(F.percentile_approx("v", [q_lo, q_hi], accuracy).alias("a")).first()["a"]
    c = vals.agg(F.count_if(F.col("v") < F.lit(lo)).alias("below"),
                 F.count_if(F.col("v") <= F.lit(hi)).alias("upto")).first()
    below, upto = c["below"], c["upto"]
    if k < below:
        lo, below = None, 0
    if last >= upto:
        hi, upto = None, n
    inside = vals
    if lo is not None:
        inside = inside.filter(F.col("v") >= F.lit(lo))
    if hi is not None:
        inside = inside.filter(F.col("v") <= F.lit(hi))
    m = upto - below
    if lo is not None and hi is not None and lo == hi:
        return [lo] * (last - k + 1)
    if m >= n:
        if accuracy < 10_000_000:
            # No progress at this accuracy: refine the sketch.
            return kth_run(vals, k, n, width, max_collect, accuracy * 10)
        return _kth_by_value_counts(vals, k, last, max_collect)
    return kth_run(inside, k - below, m, width, max_collect)


def _kth_by_value_counts(vals: DataFrame, k: int, last: int, max_collect: int) -> list[float]:
    """Ranks k..last from (value, count) pairs, for inputs made of few distinct values."""
    pairs = vals.groupBy("v").count()
    if pairs.limit(max_collect + 1).count() > max_collect:
        raise RuntimeError("cannot bracket the requested rank within the collection bound")
    out, seen = [], 0
    for r in sorted(pairs.collect(), key=lambda r: r["v"]):
        lo, seen = seen, seen + r["count"]
        out += [r["v"]] * max(0, min(seen, last + 1) - max(lo, k))
        if seen > last:
            break
    return out


def _runs(vals: DataFrame, ranks: list[int], n: int, max_collect: int) -> list[list[float]]:
    """The values at ranks k and k + 1 of column ``v`` for each k; all ranks share the same three passes.

    A rank whose bracket misses it or holds more than ``max_collect`` rows is
    searched on its own.
    """
    if n <= max_collect:
        return [kth_run(vals, k, n, 2, max_collect) for k in ranks]
    accuracy = _sketch_accuracy(n, max_collect)
    slack = 3.0 / accuracy
    around = [f for k in ranks for f in (max(0.0, k / n - slack), min(1.0, (k + 2) / n + slack))]
    edges = vals.agg(F.percentile_approx("v", around, accuracy)).first()[0]
    brackets = list(zip(edges[::2], edges[1::2]))
    counts = vals.agg(*[c for lo, hi in brackets for c in (F.count_if(F.col("v") < F.lit(lo)), F.count_if(F.col("v") <= F.lit(hi)))]).first()
    found, wanted = {}, {}
    for k, (lo, hi), below, upto in zip(ranks, brackets, counts[::2], counts[1::2]):
        last = min(n, k + 2) - 1
        if below <= k and last < upto:
            if lo == hi:
                found[k] = [lo] * (last - k + 1)
            elif upto - below <= max_collect:
                wanted[k] = (lo, hi, k - below, last - below + 1)
    if wanted:
        inside = reduce(or_, [F.col("v").between(lo, hi) for lo, hi, _, _ in wanted.values()])
        values = sorted(r["v"] for r in vals.filter(inside).collect())
        for k, (lo, _, start, end) in wanted.items():
            first = bisect_left(values, lo)
            found[k] = values[first + start:first + end]
    return [found.get(k) or kth_run(vals, k, n, 2, max_collect) for k in ranks]


def exact_quantiles(df: DataFrame, col: str, qs: list[float], max_collect: int = 100_000) -> list[float | None]:
    """Global quantiles of ``col`` by linear interpolation; the driver gets at most ``max_collect`` values for each."""
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.nanvl("v", F.lit(None).cast("double")).isNotNull())
    n = vals.count()
    if n == 0:
        return [None for _ in qs]
    places = [(n - 1) * q for q in qs]
    out = []
    for h, run in zip(places, _runs(vals, [math.floor(h) for h in places], n, max_collect)):
        x0 = run[0]
        x1 = run[1] if (h > math.floor(h) and len(run) > 1) else x0
        out.append(x0 + (h - math.floor(h)) * (x1 - x0))
    return out


def approx_quantiles(df: DataFrame, col: str, qs: list[float], accuracy: int = 100_000) -> list[float | None]:
    """Bounded-memory quantiles interpolated between approximate order statistics.

    For each q the two order statistics around h = (n - 1) q are approximated
    by ``percentile_approx`` at fractions that select ranks floor(h) and
    ceil(h); their rank error is at most n / accuracy.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    n = vals.count()
    if n == 0:
        return [None for _ in qs]
    fracs = []
    for q in qs:
        h = (n - 1) * q
        for k in (math.floor(h), math.ceil(h)):
            # percentile_approx(p) returns the value at rank ceil(p n) - 1.
            fracs.append(min(1.0, (k + 0.5) / n))
    got = vals.agg(F.percentile_approx("v", fracs, accuracy).alias("a")).first()["a"]
    out = []
    for i, q in enumerate(qs):
        h = (n - 1) * q
        x0, x1 = got[2 * i], got[2 * i + 1]
        out.append(x0 + (h - math.floor(h)) * (x1 - x0))
    return out


def grouped_approx_percentiles(df: DataFrame, group_col: str, value_col: str, percentiles: list[float],
                               names: list[str], accuracy: int = 10_000, exact_below: int = 10_000) -> DataFrame:
    """Per-group percentiles in bounded memory, each an actual value of the group.

    Large groups use ``percentile_approx`` sketches (rank error at most
    n / accuracy). Groups with at most ``exact_below`` values take the value
    at the rank nearest to (n - 1) p / 100 from their (group, value) counts,
    since a sketch's rank rule can be half a rank further off, which matters
    only when n is small. Values never decrease from one percentile to the
    next.
    """
    vals = df.filter(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col).cast("double")))
    approx = vals.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value_col, [p / 100.0 for p in percentiles], accuracy).alias("_sketch"))
    small = approx.filter(F.col("_n") <= F.lit(exact_below)).select(group_col, "_n")
    counts = vals.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_c")).join(small, group_col, "inner")
    w = Window.partitionBy(group_col).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_hi", F.sum("_c").over(w)).withColumn("_lo", F.col("_hi") - F.col("_c"))
    picks = []
    for p, name in zip(percentiles, names):
        k = F.floor((F.col("_n") - F.lit(1)).cast("double") * F.lit(p / 100.0) + F.lit(0.5))
        picks.append(F.max(F.when((F.col("_lo") <= k) & (k < F.col("_hi")), F.col(value_col).cast("double")))
                     .alias(f"_exact_{name}"))
    exact = ranked.groupBy(group_col).agg(*picks)
    groups = df.select(group_col).distinct()
    out = groups.join(approx, group_col, "left").join(exact, group_col, "left")
    return out.select(group_col, *[F.coalesce(F.col(f"_exact_{n}"), F.col("_sketch")[i].cast("double")).alias(n)
                                   for i, n in enumerate(names)])
