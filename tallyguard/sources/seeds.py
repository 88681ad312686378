"""Seed files: delimited text loaded into typed tables, bad lines quarantined.

Seeds arrive as raw lines (``seed_name``, ``line_no``, ``line``), so parsing
stays row-local and runs in parallel; a bad line never fails the load.
Line 1 is the header.  Fields split on the delimiter outside double quotes; a
quoted field loses its quotes (a doubled quote inside stands for one quote);
nothing is trimmed; an empty field is null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands in a field of its own after the line's last one, which shows how many fields the line has.
END_MARK = "\x01"
INTEGER = r"^-?[0-9]+$"
BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


@dataclass(frozen=True)
class SeedColumn:
    """A seed column and its type: ``bigint``, ``binary`` (base64), ``date`` (YYYY-MM-DD) or ``string``."""

    name: str
    kind: str
    reason: str | None = None


def _typed(raw: Column, column: SeedColumn) -> tuple[Column, Column]:
    """(value, ok) for one field; an empty field is a valid null."""
    empty = raw.isNull()
    if column.kind == "bigint":
        value = F.when(raw.rlike(INTEGER), raw.try_cast("bigint"))
    elif column.kind == "binary":
        value = F.when(raw.rlike(BASE64), F.unbase64(raw))
    elif column.kind == "date":
        value = F.when(raw.rlike(ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    else:
        value = raw
    return value, empty | value.isNotNull()


def parse_seed(lines: DataFrame, columns: Sequence[SeedColumn], delimiter: str = ",") -> DataFrame:
    """Parse raw seed lines into typed columns plus ``reason`` (null when the line loads).

    Reasons, first applying: ``field_count`` (not exactly one field per
    column), then each column's own reason in column order.  The header
    (line 1) and blank lines are dropped.
    """
    body = lines.where((F.col("line_no") != F.lit(1)) & ~F.col("line").rlike(r"^\s*$"))
    n = len(columns)
    options = {"sep": delimiter, "quote": '"', "escape": '"', "maxCharsPerColumn": "-1"}
    schema = ", ".join(f"f{i} string" for i in range(n + 2))
    fields = F.from_csv(F.concat("line", F.lit(delimiter + END_MARK)), schema, options)
    parsed = body.withColumn("__fields", fields)
    complete = F.coalesce(F.col(f"__fields.f{n}") == F.lit(END_MARK), F.lit(False)) & F.col(f"__fields.f{n + 1}").isNull()
    reason = F.when(~complete, F.lit("field_count"))
    values = {}
    for i, column in enumerate(columns):
        raw = F.col(f"__fields.f{i}")
        raw = F.when(raw == F.lit(""), F.lit(None).cast("string")).otherwise(raw)
        value, ok = _typed(raw, column)
        values[column.name] = value
        if column.reason:
            reason = reason.when(~ok, F.lit(column.reason))
    return parsed.select("seed_name", "line_no", "line", *[v.alias(k) for k, v in values.items()], reason.alias("reason"))


# The owner_labels seed: id, base64 owner bytes, label and validity date.
OWNER_LABELS = (
    SeedColumn("id", "bigint", "bad_id"),
    SeedColumn("bytes_field_name", "binary", "bad_bytes"),
    SeedColumn("label", "string"),
    SeedColumn("valid_from", "date", "bad_date"),
)


def loaded_rows(parsed: DataFrame, columns: Sequence[SeedColumn]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("line_no", *[c.name for c in columns])


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
