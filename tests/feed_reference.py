"""A plain-Python reading of landed CSV lines, used to check the Spark reader line by line."""

from __future__ import annotations

import csv
import datetime
import re

from epiframe.sources.csv_feed import MISSING_TOKENS, TEXT_FIELDS
from epiframe.sources.panel import NUMERIC_COLUMNS

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def fields(text: str) -> list[str]:
    return next(csv.reader([text], strict=False))


def missing(v: str | None) -> str | None:
    return None if v is None or v == "" or v in MISSING_TOKENS else v


def valid_date(v: str) -> bool:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        datetime.date.fromisoformat(v)
    except ValueError:
        return False
    return True


def read_lines(rows):
    """rows: (file_name, line_no, line).  Returns (accepted, quarantined, normalized) lists."""
    heads = {}
    for f, n, line in rows:
        if n == 1:
            heads[f] = fields(line.lstrip("﻿").removesuffix("\r"))
    accepted, quarantined, normalized = [], [], []
    for f, n, line in rows:
        if n == 1:
            continue
        text = line.removesuffix("\r")
        if text == "":
            continue
        head = heads[f]
        vals = fields(text)
        if len(vals) != len(head):
            quarantined.append((f, n, "field_count", line))
            continue
        normalized.extend((f, n, c, missing(v)) for c, v in zip(head, vals))
        rec = {}
        for c, v in zip(head, vals):
            rec.setdefault(c, missing(v))
        date = rec.get("date")
        if date is not None and not valid_date(date):
            quarantined.append((f, n, "bad_date", line))
            continue
        if any(rec.get(c) is not None and not DECIMAL.match(rec[c]) for c in NUMERIC_COLUMNS):
            quarantined.append((f, n, "bad_number", line))
            continue
        figures = {c: (float(rec[c]) if rec.get(c) is not None else None) for c in NUMERIC_COLUMNS}
        accepted.append((f, n, rec.get("country"), date, rec.get("code"), rec.get("continent"), figures))
    return accepted, quarantined, normalized
