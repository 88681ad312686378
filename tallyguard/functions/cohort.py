"""Cohort keys: a stable 60-bit ``row_id`` and a readable ``row_cohort`` JSON.

``row_id`` hashes the compact JSON object of every snapshot dimension, sorted
by name, followed by the label; nulls are kept as JSON null.  The first 15 hex
digits of its MD5 digest, read as an integer, make the key.  It is a key only:
adding a dimension to a snapshot changes every id and starts a new history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_KEEP_NULLS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def sort_names(names) -> list[str]:
    """Dimension order used in keys and output: by name, ignoring case."""
    return sorted(names, key=lambda n: (n.lower(), n))


def compact_json(fields: Sequence[tuple[str, Column]]) -> Column:
    """Compact JSON object of the given (name, value) pairs in order, nulls kept."""
    return F.to_json(F.struct(*[value.alias(name) for name, value in fields]), JSON_KEEP_NULLS)


def cohort_id(dimensions: Sequence[str], label: Column | str = "label") -> Column:
    """``row_id`` over all snapshot dimensions, sorted, then the label."""
    label = F.col(label) if isinstance(label, str) else label
    fields = [(d, F.col(d)) for d in sort_names(dimensions)] + [("label", label)]
    digest = F.md5(F.encode(compact_json(fields), "UTF-8"))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def cohort_json(labels: dict[str, Sequence[str]], label: Column | str = "label") -> Column:
    """``row_cohort``: the label, then only that label's own dimensions, sorted."""
    label = F.col(label) if isinstance(label, str) else label
    out = F.lit("unknown_cohort")
    for name in reversed(list(labels)):
        fields = [("label", label)] + [(d, F.col(d)) for d in sort_names(labels[name])]
        out = F.when(label == F.lit(name), compact_json(fields)).otherwise(out)
    return out
