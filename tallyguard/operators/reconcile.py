"""Table reconciliation: an origin table against its rebuilt copy.

Both sides are reduced to one aggregate row each (row count and logical
bytes) in a single pass per table; column names are compared from the
schemas.  Sizes are logical (see ``functions.sizes``), so they do not vary
with file layout or compression.

``value_differences`` compares the values themselves, column by column and key
by key, and so finds changes that leave counts and sizes as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.sizes import row_size


def table_totals(df: DataFrame) -> DataFrame:
    """One row: number of rows and logical bytes of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_size(df.schema)), F.lit(0)).cast("long").alias("bytes"))


def compare_tables(origin: DataFrame, rebuilt: DataFrame, table_name: str) -> DataFrame:
    """Row and byte differences (origin minus rebuilt) and origin columns missing from the copy.

    Column names compare case-sensitively at the top level; extra columns
    in the copy and type changes are ignored.
    """
    missing = sorted(c for c in origin.columns if c not in set(rebuilt.columns))
    sides = table_totals(origin).withColumn("__sign", F.lit(1)).unionByName(
        table_totals(rebuilt).withColumn("__sign", F.lit(-1))
    )
    # Two one-row aggregates folded into one row: origin counts minus rebuilt counts.
    return sides.agg(
        F.sum(F.col("rows") * F.col("__sign")).alias("row_diff"),
        F.sum(F.col("bytes") * F.col("__sign")).alias("byte_diff"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.col("row_diff").cast("long").alias("row_diff"),
        F.col("byte_diff").cast("long").alias("byte_diff"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
    )


#: Types that compare as the whole numbers they are stored as.
_NUMBERS = {"bigint": lambda value: value, "int": lambda value: value, "date": F.unix_date, "timestamp": F.unix_micros}


def _comparable(name: str, kind: str, other_kind: str) -> Column:
    """A value as a number or as bytes that are equal only for equal values; long ones become a digest longer than any value left as it is."""
    value = F.col(f"`{name}`")
    if kind == other_kind and kind in _NUMBERS:
        return _NUMBERS[kind](value)
    if kind.startswith(("array", "map", "struct")):
        value = F.when(value.isNotNull(), F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"}))
    raw = value if kind == "binary" else value.cast("string").cast("binary")
    return F.when(F.octet_length(raw) > 32, F.concat(F.unhex(F.lit("00")), F.unhex(F.sha2(raw, 256)))).otherwise(raw)


def value_differences(origin: DataFrame, rebuilt: DataFrame, key: str) -> DataFrame:
    """For every column that both tables have, how many keys hold other values in the copy.

    A key may have several rows on either side: a column differs when the sets
    of its distinct values differ, null being a value.  Rows without a key are
    left out.  Returns ``column_name``, ``matched`` (keys in both tables),
    ``differing``, the least differing key as ``first_<key>``, and
    ``only_origin`` and ``only_rebuilt``, the keys of just one table.

    Whole rows are shuffled once, by key.  Most keys have one row on a side,
    and these are compared as they are; only where a side has more rows are
    the values told apart one by one, which needs no further shuffle.
    """
    columns = [c for c in origin.columns if c != key and c in set(rebuilt.columns)]
    values = [f"v{i}" for i in range(len(columns))]
    kinds = dict(origin.dtypes), dict(rebuilt.dtypes)

    def side_of(df: DataFrame, side: int) -> DataFrame:
        own, other = kinds[side - 1], kinds[2 - side]
        comparable = [_comparable(c, own[c], other[c]).alias(v) for c, v in zip(columns, values)]
        return df.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.lit(side).alias("side"), *comparable)

    rows = side_of(origin, 1).union(side_of(rebuilt, 2)).repartition("key")
    row, first_side = F.struct(*values), F.col("side") == 1
    judged = rows.groupBy("key").agg(
        F.count_if(first_side).alias("n"), F.count_if(~first_side).alias("m"),
        F.max(F.when(first_side, row)).alias("a"), F.max(F.when(~first_side, row)).alias("b"),
    )
    both, single = (F.col("n") > 0) & (F.col("m") > 0), (F.col("n") == 1) & (F.col("m") == 1)
    differs = [single & ~F.col("a")[v].eqNullSafe(F.col("b")[v]) for v in values]
    totals = judged.agg(
        F.count_if(both).alias("matched"), F.count_if(F.col("m") == 0).alias("only_origin"), F.count_if(F.col("n") == 0).alias("only_rebuilt"),
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.count_if(d).alias("differing"), F.min(F.when(d, F.col("key"))).alias("first"))
            for c, d in zip(columns, differs)
        ]).alias("columns"),
    ).select("matched", "only_origin", "only_rebuilt", F.inline("columns"))

    stored = dict(rows.dtypes)
    raw = {v: F.col(v) if stored[v] == "binary" else F.col(v).cast("string").cast("binary") for v in values}
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), raw[v].alias("value")) for c, v in zip(columns, values)])
    open_keys = judged.where(both & ~single).select(F.col("key").alias("open_key")).hint("shuffle_hash")
    held = rows.join(open_keys, F.col("key") == F.col("open_key")).select("key", "side", F.inline(entries))
    sides = held.groupBy("key", "column_name", "value").agg(F.bit_or("side").alias("sides"))
    compared = sides.groupBy("key", "column_name").agg(F.bool_or(F.col("sides") != 3).alias("uneven"))
    others = compared.where("uneven").groupBy("column_name").agg(F.count(F.lit(1)).alias("more"), F.min("key").alias("other"))
    return totals.join(others, "column_name", "left").select(
        "column_name", "matched", (F.col("differing") + F.coalesce("more", F.lit(0))).alias("differing"),
        F.least("first", "other").alias(f"first_{key}"), "only_origin", "only_rebuilt",
    )
