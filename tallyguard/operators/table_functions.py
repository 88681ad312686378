"""Table functions: parameterized queries published as SQL functions, and owner filters.

Owner ids are given as lower-case hexadecimal strings and compared with the
binary ``data_owner_id`` column.  ``owner_filter`` decodes the ids on the
driver (they are arguments, not data) so the comparison is a plain binary
``IN`` list that reaches the Parquet scan; for long lists it switches to a
semi join.  Upper-case, odd-length, malformed and null ids match nothing,
and a repeated id does not repeat rows.  The empty id is that of an owner without bytes.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.sources.sinks import quote_name

HEX_ID = re.compile(r"(?:[0-9a-f]{2})*")
IN_LIST_LIMIT = 1000


def decode_owner_ids(ids: Sequence[str | None] | None) -> list[bytes]:
    """Distinct byte strings of the well-formed lower-case hex ids."""
    out = []
    for value in ids or []:
        if isinstance(value, str) and HEX_ID.fullmatch(value):
            raw = bytes.fromhex(value)
            if raw not in out:
                out.append(raw)
    return out


def owner_filter(df: DataFrame, ids: Sequence[str | None] | None, column: str = "data_owner_id") -> DataFrame:
    """Rows whose owner id, as lower-case hex, equals one of ``ids``."""
    owners = decode_owner_ids(ids)
    if not owners:
        return df.where(F.lit(False))
    if len(owners) <= IN_LIST_LIMIT:
        return df.where(F.col(column).isin(*[bytearray(o) for o in owners]))
    keys = df.sparkSession.createDataFrame([(bytearray(o),) for o in owners], f"{column} binary")
    return df.join(keys, column, "left_semi").select(df.columns)


def create_table_function(spark: SparkSession, name: str, arguments: str, query: str) -> None:
    """Create or replace a SQL table function ``name(arguments)`` returning ``query``."""
    spark.sql(f"CREATE OR REPLACE FUNCTION {quote_name(name)}({arguments}) RETURNS TABLE RETURN {query}")


def create_owner_function(spark: SparkSession, relation: str, function: str | None = None) -> str:
    """Publish ``tf_<relation>(data_owner_id_array ARRAY<STRING>)`` over an owner-scoped relation.

    The function returns the rows whose owner id, written as lower-case hex,
    is in the array.  Recreate it after every rebuild of the relation, since
    a SQL table function records its result columns when it is created.
    """
    function = function or "tf_" + relation.split(".")[-1]
    query = (
        f"SELECT * FROM {quote_name(relation)} "
        "WHERE array_contains(data_owner_id_array, lower(hex(data_owner_id)))"
    )
    create_table_function(spark, function, "data_owner_id_array ARRAY<STRING>", query)
    return function


def call_owner_function(spark: SparkSession, function: str, ids: Sequence[str | None]) -> DataFrame:
    """Call an owner table function from SQL with a literal id array."""
    items = ", ".join("NULL" if i is None else "'" + i.replace("'", "''") + "'" for i in ids)
    array = f"CAST(array({items}) AS ARRAY<STRING>)"
    return spark.sql(f"SELECT * FROM {quote_name(function)}({array})")
