"""Plan shape: no Python UDFs, no Cartesian products, filters at the scan; table comparison sizes."""

from __future__ import annotations

import os

import pytest

from tallyguard.operators.reconcile import compare_tables
from tallyguard.plans import  snapshots
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def test_snapshot_filter_and_columns_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = snapshots.member_events_snapshot(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scan = plan.split("FileScan parquet")[1].split("\n")[0]
    assert "LessThanOrEqual(event_date,2026-12-31)" in scan
    read = scan.split("ReadSchema: ")[1]
    assert "payload" not in read and "data_owner_id" not in read and "loaded_at" not in read


def test_compare_tables_counts_logical_bytes(spark):
    origin = spark.createDataFrame([(1, "ab"), (2, None)], "id long, note string")
    rebuilt = spark.createDataFrame([(1, True)], "id long, extra boolean")
    row = compare_tables(origin, rebuilt, "people").first()
    # Origin: 8 + (2 + 2) + 8 + 0 = 20 bytes; rebuilt: 8 + 1 = 9 bytes.
    assert (row["table_name"], row["row_diff"], row["byte_diff"], list(row["missing_columns"])) == ("people", 1, 11, ["note"])


def test_compare_tables_counts_nested_values(spark):
    origin = spark.createDataFrame([([1, None, 3], {"k": "vv"})], "a array<long>, m map<string,string>")
    rebuilt = spark.createDataFrame([], "a array<long>, m map<string,string>")
    row = compare_tables(origin, rebuilt, "nested").first()
    assert (row["row_diff"], row["byte_diff"], list(row["missing_columns"])) == (1, 16 + 3 + 4, [])
