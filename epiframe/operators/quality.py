"""Data-quality rules and check suites.

Rules only report: they count violating rows and never remove a row or stop
a run.  A rule passes when its count is 0, so every rule passes on an empty
table.  Counts are taken with ``count_if`` and sums coalesced to 0, because a
SQL ``sum`` over no rows is NULL.

The five input rules run over the whole raw panel as one aggregation: rows
are first reduced per (country, date) key with a map-side combine, which also
yields each key's copy count for the uniqueness rule, and the per-key partial
counts are then summed.  A key held by many copies therefore costs one
partial row per input partition, never a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.functions.expressions import (
    any_null,
    at_most,
    below,
    fill_null,
    is_future_date,
    outside_range,
    parse_date_strict,
)
from epiframe.operators.clean import KEYS, key_copies

# Input rules in their fixed order: (number, name, message when violated).
INPUT_RULES = (
    (1, "no_future_dates", "rows dated after the reference day"),
    (2, "keys_not_null", "rows missing country, date or population"),
    (3, "unique_key", "rows whose (country, date) pair is repeated"),
    (4, "population_positive", "rows with zero or negative population"),
    (5, "new_cases_non_negative", "rows with negative new cases"),
)
INPUT_RULE_NAMES = tuple(name for _, name, _ in INPUT_RULES)

# Tests of the clean table, in their fixed order.
CLEAN_TESTS = ("null_values", "duplicate_rows", "outside_allowed")

GROWTH_NOTE = (
    "Growth factors above 10 may come from very small case counts in the previous week, "
    "not from real outbreaks."
)

INCIDENCE_LO = 0.0
INCIDENCE_HI = 2000.0
MAX_FACTOR = 10.0


def _count(pred: Column) -> Column:
    return F.count_if(F.coalesce(pred, F.lit(False)))


def rule_result(affected: Column) -> list[Column]:
    """The (passed, affected_rows) pair of a rule from its violation count."""
    n = F.coalesce(affected, F.lit(0)).cast("bigint")
    return [(n == 0).alias("passed"), n.alias("affected_rows")]


def count_rule(df: DataFrame, violates: Column) -> DataFrame:
    """One row (passed, affected_rows) for a row-level violation predicate."""
    return df.agg(_count(violates).alias("n")).select(*rule_result(F.col("n")))


# --- row-level violation predicates of the input rules ---------------------


def future_date_flag(date_col: str = "date", as_of: str | Column | None = None) -> Column:
    """Date text after ``as_of``; NULL passes and unreadable text fails the job."""
    return is_future_date(parse_date_strict(date_col), as_of)


def null_keys_flag(cols: Sequence[str] = ("country", "date", "population")) -> Column:
    return any_null(*cols)


def population_flag(c: str = "population") -> Column:
    return at_most(c, 0.0)


def negative_cases_flag(c: str = "new_cases") -> Column:
    return below(fill_null(c, 0.0), 0.0)


def input_flags(as_of: str | Column | None = None) -> dict[str, Column]:
    """Row-level flags of the four input rules that need no grouping."""
    return {
        "no_future_dates": future_date_flag("date", as_of),
        "keys_not_null": null_keys_flag(),
        "population_positive": population_flag(),
        "new_cases_non_negative": negative_cases_flag(),
    }


# --- single rules -----------------------------------------------------------


def rule_no_future_dates(raw: DataFrame, as_of: str | Column | None = None) -> DataFrame:
    return count_rule(raw, future_date_flag("date", as_of))


def rule_keys_not_null(raw: DataFrame, cols: Sequence[str] = ("country", "date", "population")) -> DataFrame:
    return count_rule(raw, null_keys_flag(cols))


def rule_positive(raw: DataFrame, c: str = "population") -> DataFrame:
    return count_rule(raw, population_flag(c))


def rule_non_negative(raw: DataFrame, c: str = "new_cases") -> DataFrame:
    return count_rule(raw, negative_cases_flag(c))


def rule_unique_key(raw: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows whose key occurs more than once, every copy counted (3 copies count 3)."""
    copies = key_copies(raw, keys)
    total = F.sum(F.when(F.col("copies") > 1, F.col("copies")))
    return copies.agg(total.alias("n")).select(*rule_result(F.col("n")))


def rule_no_nulls(df: DataFrame) -> DataFrame:
    """Rows holding a NULL in any column, each counted once."""
    return count_rule(df, any_null(*df.columns))


def duplicate_row_count(df: DataFrame) -> Column:
    return F.sum(F.col("copies") - 1)


def rule_no_duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows equal to another in every column; all copies but one count (3 copies count 2)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(duplicate_row_count(groups).alias("n")).select(*rule_result(F.col("n")))


def outside_allowed_count(df: DataFrame, column: str, allowed: DataFrame | Iterable[str] | None) -> DataFrame:
    """One-column ``n``: rows whose ``column`` is NULL or not an allowed name (``None`` allows every name)."""
    if allowed is None:
        return df.agg(F.count_if(F.col(column).isNull()).alias("n"))
    if isinstance(allowed, DataFrame):
        names = allowed.select(F.col(allowed.columns[0]).alias("__allowed")).distinct()
        outside = df.join(names, df[column] == names["__allowed"], "left_anti")
        return outside.agg(F.count(F.lit(1)).alias("n"))
    inside = F.coalesce(F.col(column).isin(list(allowed)), F.lit(False))
    return df.agg(F.count_if(~inside).alias("n"))


def rule_allowed_values(df: DataFrame, allowed: DataFrame | Iterable[str] | None, column: str = "location") -> DataFrame:
    return outside_allowed_count(df, column, allowed).select(*rule_result(F.col("n")))


def rule_in_range(df: DataFrame, c: str = "incidence_7d", lo: float = INCIDENCE_LO, hi: float = INCIDENCE_HI) -> DataFrame:
    """Values below ``lo`` or above ``hi``; both bounds and NULL pass."""
    return count_rule(df, outside_range(c, lo, hi))


def rule_no_outliers(df: DataFrame, c: str = "growth_factor_7d", max_factor: float = MAX_FACTOR) -> DataFrame:
    """Values above ``max_factor``; exactly ``max_factor``, negatives and NULL pass."""
    return count_rule(df, F.col(c) > F.lit(max_factor))


# --- the input suite --------------------------------------------------------


def key_rule_counts(raw: DataFrame, as_of: str | Column | None = None, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per key: its copies and how many of its rows break each row-level input rule."""
    flags = input_flags(as_of)
    return raw.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        *[_count(pred).alias(name) for name, pred in flags.items()],
    )


def _repeated_rows(copies: Column) -> Column:
    return F.when(copies > 1, copies).otherwise(F.lit(0))


def check_input(raw: DataFrame, as_of: str | Column | None = None) -> DataFrame:
    """The five input rules over every raw row: rule_no, rule, passed, affected_rows, note."""
    return rule_summary(key_rule_counts(raw, as_of))


def rule_totals(per_key: DataFrame) -> DataFrame:
    """One row from per-key counts: ``rows`` checked and the affected rows of each input rule."""
    return per_key.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.sum("no_future_dates").alias("no_future_dates"),
        F.sum("keys_not_null").alias("keys_not_null"),
        F.sum(_repeated_rows(F.col("copies"))).alias("unique_key"),
        F.sum("population_positive").alias("population_positive"),
        F.sum("new_cases_non_negative").alias("new_cases_non_negative"),
    )


def rule_summary(per_key: DataFrame) -> DataFrame:
    """The five-row rule summary from per-key counts (``key_rule_counts``), however they were gathered."""
    totals = rule_totals(per_key)
    records = [
        F.struct(
            F.lit(no).cast("int").alias("rule_no"),
            F.lit(name).alias("rule"),
            F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("n"),
            F.lit(message).alias("message"),
        )
        for no, name, message in INPUT_RULES
    ]
    stacked = totals.select(F.inline(F.array(*records)))
    return stacked.select(
        "rule_no",
        "rule",
        (F.col("n") == 0).alias("passed"),
        F.col("n").alias("affected_rows"),
        F.when(F.col("n") > 0, F.col("message")).otherwise(F.lit("OK")).alias("note"),
    )


def input_verdict(summary: DataFrame) -> DataFrame:
    """One row from a rule summary: passed, total_rules and the failed rule names in rule order."""
    failed = F.sort_array(F.collect_list(F.when(~F.col("passed"), F.struct("rule_no", "rule"))))
    return summary.agg(
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"),
        F.count(F.lit(1)).alias("total_rules"),
        F.transform(failed, lambda s: s["rule"]).alias("failed_rules"),
    )


def rule_counts_by_location(raw: DataFrame, as_of: str | Column | None = None) -> DataFrame:
    """The input rule counts per exact country text (NULL is one group).

    Repeated keys are judged over the whole table; a key never spans
    countries, so summing per-key counts by country is exact.
    """
    per_key = key_rule_counts(raw, as_of)
    return per_key.groupBy("country").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.sum("no_future_dates").cast("bigint").alias("future_dates"),
        F.sum("keys_not_null").cast("bigint").alias("null_keys"),
        F.sum(_repeated_rows(F.col("copies"))).cast("bigint").alias("repeated_key_rows"),
        F.sum("population_positive").cast("bigint").alias("population_not_positive"),
        F.sum("new_cases_non_negative").cast("bigint").alias("negative_cases"),
    )


def quarantine_input_rows(raw: DataFrame, as_of: str | Column | None = None, keys: Sequence[str] = KEYS) -> DataFrame:
    """Raw rows breaking at least one input rule, with the names of the rules broken, in rule order.

    The repeated-key flag comes from joining per-key copy counts back to the
    rows (NULL-safe), so a hot key is split by adaptive skew handling rather
    than sorted into one window partition.
    """
    flags = input_flags(as_of)
    counts = key_copies(raw, keys).select(*[F.col(k).alias(f"__k_{k}") for k in keys], "copies")
    cond = None
    for k in keys:
        term = raw[k].eqNullSafe(counts[f"__k_{k}"])
        cond = term if cond is None else cond & term
    joined = raw.join(counts, cond, "inner")
    repeated = F.col("copies") > 1
    ordered = [
        ("no_future_dates", flags["no_future_dates"]),
        ("keys_not_null", flags["keys_not_null"]),
        ("unique_key", repeated),
        ("population_positive", flags["population_positive"]),
        ("new_cases_non_negative", flags["new_cases_non_negative"]),
    ]
    violations = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in ordered]))
    return (
        joined.select("seq", "country", "date", violations.alias("violations"))
        .where(F.size("violations") > 0)
    )


# --- suites over the clean table and the metrics ----------------------------


def _mark_allowed(df: DataFrame, column: str, allowed: DataFrame | Iterable[str] | None) -> DataFrame:
    """``df`` with ``__inside``: true when ``column`` exactly equals an allowed name (``None`` allows any name)."""
    if allowed is None:
        return df.withColumn("__inside", F.col(column).isNotNull())
    if isinstance(allowed, DataFrame):
        names = allowed.select(F.col(allowed.columns[0]).alias("__allowed")).distinct()
        joined = df.join(names, df[column] == names["__allowed"], "left")
        return joined.withColumn("__inside", F.col("__allowed").isNotNull()).drop("__allowed")
    return df.withColumn("__inside", F.coalesce(F.col(column).isin(list(allowed)), F.lit(False)))


def check_clean(clean: DataFrame, allowed: DataFrame | Iterable[str] | None, column: str = "location") -> DataFrame:
    """One row: passed, total_rows and the names of the failing tests, in test order.

    The three tests share one aggregation over the groups of equal rows: a
    group with a NULL holds null rows, a group of several rows holds
    duplicates, and a group outside the allowed list holds offenders.
    """
    cols = clean.columns
    groups = _mark_allowed(clean.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")), column, allowed)
    totals = groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(any_null(*cols), F.col("copies"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(~F.col("__inside"), F.col("copies"))), F.lit(0)).alias("outside_rows"),
    )
    errors = F.array_compact(
        F.array(
            F.when(F.col("null_rows") > 0, F.lit(CLEAN_TESTS[0])),
            F.when(F.col("duplicate_rows") > 0, F.lit(CLEAN_TESTS[1])),
            F.when(F.col("outside_rows") > 0, F.lit(CLEAN_TESTS[2])),
        )
    )
    return totals.select((F.size(errors) == 0).alias("passed"), "total_rows", errors.alias("errors"))


def check_incidence(incidence: DataFrame, c: str = "incidence_7d", lo: float = INCIDENCE_LO, hi: float = INCIDENCE_HI) -> DataFrame:
    """One row: passed, total_rows and out_of_range (both bounds and NULL pass)."""
    agg = incidence.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count(outside_range(c, lo, hi)).alias("out_of_range"),
    )
    return agg.select(
        (F.col("out_of_range") == 0).alias("passed"),
        F.col("total_rows").cast("bigint"),
        F.col("out_of_range").cast("bigint"),
    )


def filter_out_of_range(df: DataFrame, c: str = "incidence_7d", lo: float = INCIDENCE_LO, hi: float = INCIDENCE_HI) -> DataFrame:
    """Rows strictly below ``lo`` or strictly above ``hi``; NULL rows are not returned."""
    return df.where(outside_range(c, lo, hi))


def incidence_examples(incidence: DataFrame, n: int = 5, c: str = "incidence_7d") -> DataFrame:
    """Up to ``n`` out-of-range rows, first by country then date (a top-k, not a full sort)."""
    return filter_out_of_range(incidence, c).orderBy(
        F.col("country").asc_nulls_first(), F.col("date").asc_nulls_first()
    ).limit(n)


def check_growth(growth: DataFrame, c: str = "growth_factor_7d", max_factor: float = MAX_FACTOR, note: str = GROWTH_NOTE) -> DataFrame:
    """One row: passed, outliers (factor above ``max_factor``) and a fixed note on small bases."""
    agg = growth.agg(_count(F.col(c) > F.lit(max_factor)).alias("outliers"))
    return agg.select(
        (F.col("outliers") == 0).alias("passed"),
        F.col("outliers").cast("bigint"),
        F.lit(note).alias("note"),
    )
