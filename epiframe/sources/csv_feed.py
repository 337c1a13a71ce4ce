"""Landed CSV files, stored one physical line per row, read into the panel schema.

The input has ``file_name``, ``line_no`` (1 is the header), ``line`` and a
unique ``line_id``.  Parsing runs as column expressions on the executors:

* a leading byte-order mark (header only) and a trailing carriage return are
  dropped, and empty lines are skipped;
* fields are split on commas outside double quotes, and a quoted field loses
  its quotes with a doubled quote read as one;
* a field that is empty or exactly one of ``MISSING_TOKENS`` is NULL;
* columns bind by header name, never by position, so files whose headers
  order or extend the columns differently read the same.

Each file's header is parsed once into the position of every panel column,
and joined to the file's data lines by ``file_name``.  A file holding a large
share of the lines is a skewed join key that adaptive execution splits; the
header side is one row per file.

A data line is accepted when its field count equals its header's, its date
is NULL or a valid yyyy-MM-dd calendar date, and every figure is NULL or a
decimal number.  Every other non-empty data line goes to quarantine with the
first reason that applies, so the two outputs partition the data lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.functions.expressions import parse_date_lenient
from epiframe.sources.panel import NUMERIC_COLUMNS

# Field texts read as missing values, case-sensitive, in addition to the empty field.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

TEXT_FIELDS = ("country", "date", "code", "continent")

# One CSV field after a comma: a double-quoted run in
# which "" stands for a quote (an unclosed quote runs to the end of the line),
# or an unquoted run up to the next comma.
FIELD_PATTERN = r',("(?:[^"]|"")*+"?|[^,]*+)'
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

QUARANTINE_REASONS = ("field_count", "bad_date", "bad_number")


def strip_line(line: Column, header: bool = False) -> Column:
    """The line without its trailing carriage return (and, for a header, a leading byte-order mark)."""
    out = F.regexp_replace(line, "\r$", "")
    if header:
        out = F.regexp_replace(out, "^\ufeff", "")
    return out


def unquote(field: Column) -> Column:
    """A field's text: a quoted field loses its outer quotes and reads "" as one quote."""
    inner = F.regexp_replace(F.regexp_replace(field, '^"', ""), '"$', "")
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(text: Column) -> Column:
    """The unquoted fields of one CSV line, as an array of strings.

    A line without a double quote is split on its commas directly; only
    lines with quotes take the slower field pattern.
    """
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1), unquote)
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(quoted)


def missing_to_null(value: Column) -> Column:
    """NULL for an empty field or a missing-value token; other text unchanged."""
    return F.when((value == F.lit("")) | value.isin(list(MISSING_TOKENS)), F.lit(None).cast("string")).otherwise(value)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names and the 0-based position of every panel column (-1 if absent).

    ``__num_pos`` holds the positions of the numeric panel columns in
    ``NUMERIC_COLUMNS`` order, so each data line picks all of its figures with
    one array expression instead of one expression per column.
    """
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", split_fields(strip_line(F.col("line"), header=True)).alias("header")
    )

    def position(c: str) -> Column:
        return (F.array_position("header", F.lit(c)) - 1).cast("int")

    return head.select(
        "file_name",
        "header",
        F.size("header").alias("header_width"),
        *[position(c).alias(f"__pos_{c}") for c in TEXT_FIELDS],
        F.array(*[position(c) for c in NUMERIC_COLUMNS]).alias("__num_pos"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines with their fields split."""
    body = lines.where(F.col("line_no") > 1).withColumn("__text", strip_line(F.col("line")))
    body = body.where(F.col("__text") != F.lit(""))
    return body.withColumn("__fields", split_fields(F.col("__text")))


def bound_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Data lines joined to their file's header, with the field count checked.

    ``heads`` is the output of ``headers`` for the files of these lines; by
    default it is taken from the header lines among ``lines`` themselves, and
    lines of files without one fail the count.
    ``__nums`` holds the numeric panel columns picked from the split fields
    by header position, missing-value tokens and absent columns as NULL; each
    element reads one field, so a line costs one pass over its fields.
    """
    how = "left" if heads is None else "inner"
    heads = headers(lines) if heads is None else heads
    joined = data_lines(lines).join(heads, "file_name", how)
    return joined.withColumns(
        {
            "__width_ok": F.coalesce(F.size("__fields") == F.col("header_width"), F.lit(False)),
            "__nums": F.transform("__num_pos", lambda p: missing_to_null(F.get(F.col("__fields"), p))),
        }
    )


def _field(name: str) -> Column:
    """The missing-normalised value of text column ``name`` on a line, NULL if its header lacks it."""
    return missing_to_null(F.get(F.col("__fields"), F.col(f"__pos_{name}")))


def classified(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Bound data lines with ``reason``: NULL when the line is accepted, else the first failure."""
    bound = bound_lines(lines, heads)
    date = _field("date")
    bad_date = date.isNotNull() & parse_date_lenient(date).isNull()
    bad_number = F.exists("__nums", lambda v: v.isNotNull() & ~v.rlike(DECIMAL_PATTERN))
    reason = (
        F.when(~F.col("__width_ok"), F.lit(QUARANTINE_REASONS[0]))
        .when(bad_date, F.lit(QUARANTINE_REASONS[1]))
        .when(bad_number, F.lit(QUARANTINE_REASONS[2]))
    )
    return bound.withColumn("reason", reason)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line, parsed once: the text columns and ``figures`` in ``NUMERIC_COLUMNS`` order, or ``reason`` and the ``line``."""
    rows, rejected = classified(lines), F.col("reason").isNotNull()
    figures = F.when(~rejected, F.transform("__nums", lambda v: v.try_cast("double")))
    return rows.select(
        "file_name", "line_no", "reason", F.when(rejected, F.col("line")).alias("line"), *[_field(c).alias(c) for c in TEXT_FIELDS], figures.alias("figures"),
    )


def ingest_csv_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Accepted data lines in the panel schema: file_name, line_no, location, date, code, continent, figures.

    ``figures`` maps every numeric panel column to its value, NULL where the
    field is missing or the header lacks the column.
    """
    accepted = classified(lines, heads).where(F.col("reason").isNull())
    figures = F.map_from_arrays(
        F.array(*[F.lit(c) for c in NUMERIC_COLUMNS]),
        F.transform("__nums", lambda v: v.cast("double")),
    )
    return accepted.select(
        "file_name",
        "line_no",
        _field("country").alias("location"),
        _field("date").alias("date"),
        _field("code").alias("code"),
        _field("continent").alias("continent"),
        figures.alias("figures"),
    )


def quarantine_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Rejected non-empty data lines with the first reason each fails and the line as stored."""
    rejected = classified(lines, heads).where(F.col("reason").isNotNull())
    return rejected.select("file_name", "line_no", "reason", "line")


def normalize_missing_fields(lines: DataFrame) -> DataFrame:
    """One row per field of every data line whose field count matches its header.

    ``value`` is NULL for a missing-value token or an empty field and the
    unquoted text otherwise; tokens are matched exactly, so ``Null`` and
    `` NA`` stay text.
    """
    ok = bound_lines(lines).where(F.col("__width_ok"))
    values = F.transform("__fields", missing_to_null)
    pairs = F.arrays_zip(F.col("header").alias("column_name"), values.alias("value"))
    exploded = ok.select("file_name", "line_no", F.explode(pairs).alias("__p"))
    return exploded.select(
        "file_name",
        "line_no",
        F.col("__p.column_name").alias("column_name"),
        F.col("__p.value").alias("value"),
    )
