"""Column expressions shared by the cleaning, metric and quality steps.

Every function here returns a ``pyspark.sql.Column`` built from built-in
functions only, so the expressions stay inside whole-stage code generation.
Missing values are SQL NULL throughout: NaN is turned into NULL when a table is
read, and every flag is coalesced so that it is never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
# A date text must look like yyyy-MM-dd before it is parsed; the formatter is
# lenient about digit counts, the pattern is not.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def parse_date_lenient(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Text to date; text that is not a valid calendar date becomes NULL."""
    c = col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, fmt))


def parse_date_strict(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Text to date; NULL stays NULL and any other unreadable text fails the job.

    The failure is raised with ``raise_error`` so it does not depend on the
    session's ANSI setting.
    """
    c = col(c)
    parsed = parse_date_lenient(c, fmt)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("not a valid yyyy-MM-dd date: "), c)),
    ).otherwise(parsed)


def is_future_date(d: str | Column, as_of: str | Column | None = None) -> Column:
    """True when a date is after ``as_of`` (default: today); today and NULL give false."""
    ref = F.current_date() if as_of is None else F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    return F.coalesce(col(d) > ref, F.lit(False))


def fill_null(c: str | Column, value: float = 0.0) -> Column:
    return F.coalesce(col(c), F.lit(value))


def rate_per_population(count: str | Column, population: str | Column, per: float = 100_000) -> Column:
    """count / population x per; NULL when population is NULL or 0, never infinite."""
    return F.try_divide(col(count), col(population)) * F.lit(float(per))


def null_below_floor(c: str | Column, floor: float = 10.0) -> Column:
    """Values under ``floor`` (zero and negatives included) become NULL; ``floor`` is kept."""
    c = col(c)
    return F.when(c >= F.lit(floor), c)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    return F.try_divide(col(num), col(den))


def any_null(*cols: str | Column) -> Column:
    """True when any of the columns is NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | col(c).isNull()
    return out


def above(c: str | Column, limit: float) -> Column:
    """``c > limit`` with NULL giving false."""
    return F.coalesce(col(c) > F.lit(limit), F.lit(False))


def below(c: str | Column, limit: float) -> Column:
    """``c < limit`` with NULL giving false."""
    return F.coalesce(col(c) < F.lit(limit), F.lit(False))


def at_most(c: str | Column, limit: float) -> Column:
    """``c <= limit`` with NULL giving false."""
    return F.coalesce(col(c) <= F.lit(limit), F.lit(False))


def outside_range(c: str | Column, lo: float, hi: float) -> Column:
    """True when ``c`` is below ``lo`` or above ``hi``; both bounds and NULL pass."""
    return below(c, lo) | above(c, hi)


def percent_rounded(part: str | Column, total: str | Column) -> Column:
    """part / total x 100 to two places, ties to even on the binary value.

    ``round`` and ``bround`` round the decimal value instead, which differs on
    values such as 3.125; ``rint`` of the scaled double does not.
    """
    pct = F.try_divide(col(part).cast("double"), col(total).cast("double")) * F.lit(100.0)
    return F.rint(pct * F.lit(100.0)) / F.lit(100.0)


def status_note(failed_count: str | Column, message: str) -> Column:
    return F.when(col(failed_count) > 0, F.lit(message)).otherwise(F.lit("OK"))


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))
