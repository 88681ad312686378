"""Text and message-body helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def body_text(data: Column) -> Column:
    """Bytes reinterpreted as text without validation (checked by ``body_status``)."""
    return data.cast("string")


def is_json(text: Column) -> Column:
    """Whether text is exactly one JSON value (empty text is not).

    The parser ignores what follows a complete value.  So the text is parsed as
    the first of two array elements, and the second, its own hash, must be found.
    """
    mark = F.md5(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == mark, F.lit(False))


def body_status(data: Column) -> Column:
    """``bad_utf8``, ``bad_json`` or ``ok`` for a message body."""
    text = body_text(data)
    return (
        F.when(data.isNull(), F.lit("bad_json"))
        .when(~F.is_valid_utf8(text), F.lit("bad_utf8"))
        .when(~is_json(text), F.lit("bad_json"))
        .otherwise(F.lit("ok"))
    )


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def attribute(attributes: Column, key: str) -> Column:
    """A message attribute, null when missing."""
    return F.try_element_at(attributes, F.lit(key))
