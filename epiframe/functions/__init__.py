"""Column expressions: date parsing, rates, ratios, thresholds and rounding."""

from epiframe.functions.expressions import (
    DATE_FORMAT,
    above,
    any_null,
    at_most,
    below,
    fill_null,
    is_future_date,
    nan_to_null,
    null_below_floor,
    outside_range,
    parse_date_lenient,
    parse_date_strict,
    percent_rounded,
    rate_per_population,
    safe_ratio,
    status_note,
    utc_day,
)

__all__ = [
    "DATE_FORMAT",
    "above",
    "any_null",
    "at_most",
    "below",
    "fill_null",
    "is_future_date",
    "nan_to_null",
    "null_below_floor",
    "outside_range",
    "parse_date_lenient",
    "parse_date_strict",
    "percent_rounded",
    "rate_per_population",
    "safe_ratio",
    "status_note",
    "utc_day",
]
