"""Storing a table so that lookups by either of two keys skip most files.

Rows are cut into slices of equal size along the first key, and every slice
into files of equal size along the second.  With s slices of s files, a lookup
by either key then opens about s of the s * s files.  Frequent values are
split by a hash of the row's place, so one value can fill many files and no
file grows beyond its share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.session import cut_lineage

#: Rows looked at to place the cuts.  They settle only how even the files are: with a thousand rows a file, within some percent.
SAMPLE_ROWS = 64_000

TIE = "__tie"


def _with_ties(df: DataFrame) -> DataFrame:
    return df.withColumn(TIE, F.xxhash64(F.monotonically_increasing_id()))


def _cuts(rows: list, parts: int) -> list:
    """The first row of every part but the first, when sorted rows are cut into equal parts."""
    return [rows[i * len(rows) // parts] for i in range(1, parts)] if rows else []


def _nulls_first(row, keys: tuple[str, str]) -> tuple:
    return tuple((row[k] is not None, row[k] if row[k] is not None else 0) for k in (*keys, TIE))


def file_of_row(df: DataFrame, first: str, second: str, slices: int) -> Column:
    """The number of the file that a row of ``_with_ties(df)`` belongs to, from 0 to slices * slices - 1."""
    kinds = dict(df.dtypes)
    share = min(1.0, SAMPLE_ROWS / max(1, df.count()))
    keys = _with_ties(df).select(first, second, TIE)
    rows = (keys.sample(share, seed=7) if share < 1 else keys).collect()

    def place(order: tuple[str, str], row=None) -> Column:
        return F.struct(*[(F.col(k) if row is None else F.lit(row[k]).cast(kinds.get(k, "bigint"))).alias(k) for k in (*order, TIE)])

    def passed(cuts: list[Column], at: Column) -> Column:
        return sum((F.coalesce(at >= cut, F.lit(False)).cast("int") for cut in cuts), F.lit(0))

    across, along = (first, second), (second, first)
    rows.sort(key=lambda r: _nulls_first(r, across))
    ends = [i * len(rows) // slices for i in range(slices + 1)]
    slice_no = passed([place(across, r) for r in _cuts(rows, slices)], place(across))
    inner = [_cuts(sorted(rows[a:b], key=lambda r: _nulls_first(r, along)), slices) for a, b in zip(ends, ends[1:])]
    if not all(inner):  # fewer rows than slices
        return slice_no * slices
    cuts = [F.get(F.array(*[place(along, of_slice[j]) for of_slice in inner]), slice_no) for j in range(slices - 1)]
    return slice_no * slices + passed(cuts, place(along))


def write_for_two_keys(df: DataFrame, first: str, second: str, path: str, slices: int = 8) -> None:
    """Write all rows and columns of ``df`` as slices * slices files, or one for each row if there are fewer.

    The keys may hold nulls.  A value is found in few files by either key as
    long as it doesn't fill many of them itself.
    """
    placed = _with_ties(df).withColumn("__file", file_of_row(df, first, second, slices))
    placed.repartitionById(slices * slices, "__file").sortWithinPartitions(second, first).select(*df.columns).write.parquet(path)


def files_per_lookup(table: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """For every value of some columns: its rows, and the files whose range of values encloses it.

    ``table`` is read from files.  ``keys`` maps each column to how its values
    are written.  Returns ``field``, ``value``, ``rows`` and ``files``.
    """
    found = table.groupBy(F.col("_metadata.file_path").alias("file"), *keys).agg(F.count(F.lit(1)).alias("rows"))
    found = cut_lineage(found)
    ranges = found.groupBy("file").agg(*[f(k).alias(f"{k}_{f.__name__}") for k in keys for f in (F.min, F.max)])
    out = []
    for key, written in keys.items():
        values = found.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("rows").alias("rows"))
        spans = F.broadcast(ranges.select(F.col(f"{key}_min").alias("low"), F.col(f"{key}_max").alias("high")))  # a row for each file
        opened = values.join(spans, F.col(key).between(F.col("low"), F.col("high"))).groupBy(key, "rows").agg(F.count(F.lit(1)).alias("files"))
        out.append(opened.select(F.lit(key).alias("field"), written.alias("value"), "rows", "files"))
    return reduce(DataFrame.union, out)
