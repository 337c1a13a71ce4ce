"""Writing a table as CSV files with a header, and reading such files back as text.

Quotes inside a field are written doubled (RFC 4180), not backslash-escaped,
so any CSV reader reads the text back exactly; a field holding a comma, a
quote or a line break is quoted.  NULL is written as an empty field and read
back as NULL.  Dates are written as yyyy-MM-dd and doubles in Java's shortest
round-trip form, which reads back to the same double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as CSV files with a header under ``path``, replacing what was there.

    Each task writes its own part file; no row passes through the driver.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str], multi_line: bool = False) -> DataFrame:
    """CSV files under ``path`` read back with every column as text, in ``columns`` order.

    Fields that hold line breaks need ``multi_line``, which keeps Spark from
    splitting files.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = spark.read.options(**CSV_OPTIONS, multiLine=multi_line).schema(schema).csv(path)
    return df.select(*[F.col(f"`{c}`") for c in columns])
