"""Cleaning the raw panel: dropping incomplete rows, keep-first deduplication,
entity filtering and the typed five-column clean table.

"First" always means the smallest ``seq`` (arrival order), never storage
order, so results do not depend on how files were split or listed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.expressions import any_null, nan_to_null, parse_date_strict

KEYS = ("country", "date")
REQUIRED = ("new_cases", "people_vaccinated")
CLEAN_COLUMNS = ("location", "date", "new_cases", "people_vaccinated", "population")

LITERAL_NAMES = 200

Allowed = DataFrame | Iterable[str] | None


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Renames by mapping; a name that is absent is ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keeps the listed columns in the listed order; an absent name is an error."""
    return df.select(*cols)


def drop_null_rows(df: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Drops a row when any required column is NULL (or NaN)."""
    return df.dropna(how="any", subset=list(required))


def filter_entities(df: DataFrame, column: str, allowed: Allowed) -> DataFrame:
    """Keeps rows whose ``column`` exactly equals an allowed name; NULL never matches.

    ``allowed`` is a list of names, a DataFrame whose first column holds them,
    or ``None`` to keep every non-NULL entity.  Either way a filter reaches the
    scan: up to ``LITERAL_NAMES`` names are read and become a literal ``IN``;
    of longer tables only the smallest and largest name are, and a left-semi
    join does the rest.
    """
    c = F.col(column)
    if allowed is None:
        return df.where(c.isNotNull())
    if isinstance(allowed, DataFrame):
        names = allowed.select(F.col(allowed.columns[0]).alias("__allowed_name")).where(F.col("__allowed_name").isNotNull()).distinct()
        few = [r[0] for r in names.limit(LITERAL_NAMES + 1).collect()]
        if len(few) <= LITERAL_NAMES:
            return df.where(c.isin(few))
        least, most = names.agg(F.min("__allowed_name"), F.max("__allowed_name")).first()
        return df.where(c.between(least, most)).join(names, c == names["__allowed_name"], "left_semi")
    return df.where(c.isin(list(dict.fromkeys(allowed))))


def keep_first(df: DataFrame, keys: Sequence[str] = KEYS, order: str = "seq") -> DataFrame:
    """Keeps, per key, the row with the smallest ``order``; NULL keys equal each other.

    A ``row_number() = 1`` filter is planned with a partial group limit on the
    map side, so a key that holds many copies sends at most one row per input
    partition through the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def clean_panel(
    raw: DataFrame,
    allowed: Allowed,
    required: Sequence[str] = REQUIRED,
    keep_seq: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """The clean five-column table of a raw panel whose entity column is ``country`` or already ``location``.

    In this order: rows missing any ``required`` figure are dropped; of the
    rest, the first arrival per (country, date) text pair is kept; only
    allowed entities are kept.  The entity filter is applied before the
    deduplication because it tests part of the deduplication key, which gives
    the same rows while shuffling fewer.  ``location`` is the entity, ``date``
    the text parsed strictly as yyyy-MM-dd (unreadable text fails the job).
    Negative cases, zero or NULL population and future dates are kept.
    ``extra`` names further columns of the kept raw rows to add.
    """
    raw = raw if "country" in raw.columns else rename_columns(raw, {"location": "country"})
    df = drop_null_rows(raw, required)
    df = filter_entities(df, "country", allowed)
    df = keep_first(df, KEYS, "seq")
    cols = [
        F.col("country").alias("location"),
        parse_date_strict("date").alias("date"),
        F.col("new_cases").cast("double"),
        F.col("people_vaccinated").cast("double"),
        F.col("population").cast("double"),
    ]
    if keep_seq:
        cols.append(F.col("seq"))
    return df.select(*cols, *extra)


def clean_step_audit(raw: DataFrame, allowed: Allowed, required: Sequence[str] = REQUIRED) -> DataFrame:
    """For every raw row, the cleaning step that removed it, or ``kept``.

    ``outcome`` is the first that applies: ``incomplete``, ``repeated`` (a
    complete row with the same country and date text arrived earlier),
    ``not_allowed``, ``kept``.  ``first_seq`` is the earliest arrival among the
    complete rows with the row's country and date, NULL for incomplete rows.
    The earliest arrivals are a grouped minimum that is joined back, so a key
    with many copies is combined before it is shuffled.
    """
    complete = ~any_null(*[nan_to_null(F.col(c).cast("double")) for c in required])
    rows = raw.select("seq", *KEYS, complete.alias("complete"))
    names = [F.col(k).alias(f"__{k}") for k in KEYS]
    firsts = rows.where("complete").groupBy(*names).agg(F.min("seq").alias("first_seq"))
    same_key = rows["country"].eqNullSafe(firsts["__country"]) & rows["date"].eqNullSafe(firsts["__date"])
    joined = rows.join(firsts, same_key & rows["complete"], "left")
    if isinstance(allowed, DataFrame):
        listed = allowed.select(F.col(allowed.columns[0]).alias("__name")).distinct()
        joined, is_allowed = joined.join(listed, F.col("country") == F.col("__name"), "left"), F.col("__name").isNotNull()
    else:
        is_allowed = F.col("country").isNotNull() if allowed is None else F.coalesce(F.col("country").isin(list(allowed)), F.lit(False))
    outcome = (
        F.when(~F.col("complete"), "incomplete").when(F.col("first_seq") < F.col("seq"), "repeated").when(~is_allowed, "not_allowed").otherwise("kept")
    )
    return joined.select("seq", *KEYS, outcome.alias("outcome"), "first_seq")


def dedupe_keep_first(raw: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The earliest-arrived raw row for every key pair, over all rows."""
    return keep_first(raw, keys, "seq")


def key_copies(raw: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows per key, aggregated with a map-side combine so hot keys stay cheap."""
    return raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def mark_duplicates(raw: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every raw row with ``is_repeated_key``: true when its key occurs more than once.

    The counts are joined back by a NULL-safe equi-join rather than taken with
    a window, so a key holding a large share of the rows is split by adaptive
    skew-join handling instead of landing in one task.
    """
    counts = key_copies(raw, keys)
    counts = counts.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "copies")
    cond = None
    for k in keys:
        term = raw[k].eqNullSafe(counts[f"__k_{k}"])
        cond = term if cond is None else cond & term
    joined = raw.join(counts, cond, "inner")
    return joined.select(*raw.columns, (F.col("copies") > 1).alias("is_repeated_key"))


def content_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """128 bits that stand for the row's values in ``columns``: NULL, NaN and other values differ, -0.0 equals 0.0."""
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    values = [F.col(f"`{c}`") + F.lit(0.0) if c in floating else F.col(f"`{c}`") for c in columns]
    # Hashing skips NULLs, so their places are hashed as well.
    nulls = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values]) if values else F.lit("")
    return F.struct(F.xxhash64(nulls, *values).alias("a"), F.xxhash64(F.lit("second"), *values, nulls).alias("b"))


def content_copies(raw: DataFrame, keys: Sequence[str] = KEYS, ignore: Sequence[str] = ("seq", "fetched_at")) -> DataFrame:
    """Per key pair and digest of the other columns outside ``ignore``: copies, first and last seq."""
    columns = [c for c in raw.columns if c not in (*ignore, *keys)]
    return raw.groupBy(*keys, content_digest(raw, columns).alias("content")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def repeated_keys(by_content: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Of rows as ``content_copies`` gives, one for each content, the keys held by more than one raw row."""
    grouped = by_content.groupBy(*keys).agg(
        F.sum("copies").alias("copies"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return grouped.where(F.col("copies") > 1).select(
        *keys,
        F.col("copies").cast("bigint"),
        "first_seq",
        "last_seq",
        (F.col("copies") - F.col("distinct_rows")).cast("bigint").alias("exact_copies"),
    )


def duplicate_key_groups(raw: DataFrame, keys: Sequence[str] = KEYS, ignore: Sequence[str] = ("seq", "fetched_at")) -> DataFrame:
    """Each key pair held by more than one row: copies, first and last seq, exact copies.

    ``exact_copies`` is copies minus the number of distinct rows once arrival
    columns are ignored.  Rows are grouped first by key and a digest of their
    content, then by key, so no other column is shuffled, both levels combine
    map-side, and a hot key adds one partial row per distinct content and
    partition.  NaN equals NaN (but not NULL) and -0.0 equals 0.0; give this
    the panel as stored, without NaN turned into NULL.
    """
    return repeated_keys(content_copies(raw, keys, ignore), keys)


def distinct_values(df: DataFrame, column: str = "country") -> DataFrame:
    """Distinct values of a column as exact text; NULL is one value."""
    return df.select(column).distinct()


def values_outside_domain(df: DataFrame, column: str, allowed: DataFrame | Iterable[str] | None) -> DataFrame:
    """Distinct values of ``column`` not exactly equal to an allowed name; NULL is outside.

    ``None`` allows every name, leaving only NULL outside.
    """
    values = df.select(column).distinct()
    if allowed is None:
        return values.where(F.col(column).isNull())
    if isinstance(allowed, DataFrame):
        names = allowed.select(F.col(allowed.columns[0]).alias("__allowed_name")).distinct()
        return values.join(names, values[column] == names["__allowed_name"], "left_anti")
    return values.where(~F.coalesce(F.col(column).isin(list(allowed)), F.lit(False)))
