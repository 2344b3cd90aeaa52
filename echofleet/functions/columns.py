"""Column helpers shared by the operators. All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; Spark otherwise orders NaN above every number."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clip(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp into [lo, hi]; either bound optional; null stays null."""
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo).cast("double") if isinstance(lo, float) else F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi).cast("double") if isinstance(hi, float) else F.lit(hi)).otherwise(out)
    return out



def round_half_even(c: Column, places: int = 2) -> Column:
    """NumPy-style rounding of a double: rint(x * 10^p) / 10^p."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def pct_half_up(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """100 * k / n computed exactly in integers and rounded half away from zero.

    Uses (2 * 10^(p+2) * k + n) div (2 * n) for k, n >= 0, then divides by 10^p.
    """
    scale = 10 ** places
    k = numerator.cast("decimal(38,0)")
    n = denominator.cast("decimal(38,0)")
    above, below = F.lit(2 * 100 * scale).cast("decimal(38,0)") * k + n, F.lit(2).cast("decimal(38,0)") * n
    scaled = (above - above % below) / below  # an exact multiple, whatever places the quotient keeps
    return scaled.cast("double") / F.lit(float(scale))


def safe_pct(numerator: Column, denominator: Column) -> Column:
    """Percentage with a zero guard: 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0), F.lit(0.0))


def file_date(source_file: Column) -> Column:
    """Date of a landed file from the YYYYMMDD at the end of its name."""
    return F.to_date(F.regexp_extract(source_file, r"_(\d{8})\.[A-Za-z]+$", 1), "yyyyMMdd")


def device_slug(device_id: Column) -> Column:
    """Lower-case device id with hyphens removed, for file and chart names."""
    return F.replace(F.lower(device_id), F.lit("-"), F.lit(""))



def follow_up_target(outcome_label: Column) -> Column:
    """1 when the outcome is exactly 'follow_up_required', else 0 (null included)."""
    return F.when(outcome_label == F.lit("follow_up_required"), F.lit(1)).otherwise(F.lit(0))


def rule_list(*checks: tuple[Column, str]) -> Column:
    """Array of the names of the rules whose condition is true, in order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))


def percent_label(rate_pct: Column, places: int = 2) -> Column:
    """A rate in percent as text, e.g. '17.62%'."""
    return F.concat(F.format_number(rate_pct, places), F.lit("%"))


def joined_names(names: Column, sep: str = ", ") -> Column:
    """An array of names as one text."""
    return F.array_join(names, sep)


def default_source(source: Column) -> Column:
    """Source label of a retrieved chunk; 'unknown' when missing."""
    return F.coalesce(source, F.lit("unknown"))


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, without any
    time-zone conversion (the session zone does not matter)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, c.cast("timestamp_ntz"))
