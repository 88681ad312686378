"""Seed parsing, staging views, owner filters and table functions."""

from __future__ import annotations

import base64
import csv
import datetime as dt
import io
import re

import pytest

from tallyguard.operators.table_functions import (
    call_owner_function,
    create_owner_function,
    decode_owner_ids,
    owner_filter,
)
from tallyguard.plans import events
from tallyguard.sources import seeds
from tallyguard.sources.sinks import materialize_table
from tallyguard.sources.staging import lower_case_columns, stage_source

# Made-up seed lines for the test: quoted commas, doubled quotes, short lines,
# bad ids, bad base64, impossible dates, blanks and a repeated line.
LINES = [
    "id,bytes_field_name,label,valid_from",
    "1,q80=,plain,2024-01-31",
    '2,,"comma, inside",2024-02-29',
    '3,AQID,"say ""hi""",',
    "4,AQID,short",
    "x5,AQID,bad id,2024-01-01",
    "6,AQI*,bad bytes,2024-01-01",
    "7,AQI,bad padding,2024-01-01",
    "8,AQID,bad date,2023-02-29",
    "9,AQID,bad format,2024-1-01",
    "",
    "   ",
    "10,AQID,café,2024-03-01",
    "10,AQID,café,2024-03-01",
    "11,AQID,too,many,fields",
    ",AQID,null id,2024-03-01",
]


def brute_force(lines):
    loaded, rejected = {}, {}
    for no, line in enumerate(lines, start=1):
        if no == 1 or not line.strip():
            continue
        fields = next(csv.reader(io.StringIO(line)))
        if len(fields) != 4:
            rejected[no] = "field_count"
            continue
        values = [f if f != "" else None for f in fields]
        fid, fbytes, label, fdate = values
        if fid is not None and not re.fullmatch(r"-?[0-9]+", fid):
            rejected[no] = "bad_id"
            continue
        raw = None
        if fbytes is not None:
            try:
                if not re.fullmatch(r"[A-Za-z0-9+/=]*", fbytes) or len(fbytes) % 4:
                    raise ValueError
                raw = base64.b64decode(fbytes, validate=True)
            except ValueError:
                rejected[no] = "bad_bytes"
                continue
        day = None
        if fdate is not None:
            try:
                if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fdate):
                    raise ValueError
                day = dt.date.fromisoformat(fdate)
            except ValueError:
                rejected[no] = "bad_date"
                continue
        loaded[no] = (None if fid is None else int(fid), raw, label, day)
    return loaded, rejected


def test_seed_parsing_matches_a_plain_csv_reader(spark):
    lines = spark.createDataFrame([("owner_labels", i + 1, line) for i, line in enumerate(LINES)], "seed_name string, line_no long, line string")
    parsed = seeds.parse_seed(lines, seeds.OWNER_LABELS)
    loaded = {r["line_no"]: (r["id"], None if r["bytes_field_name"] is None else bytes(r["bytes_field_name"]), r["label"], r["valid_from"])
              for r in seeds.loaded_rows(parsed, seeds.OWNER_LABELS).collect()}
    rejected = {r["line_no"]: r["reason"] for r in seeds.rejected_rows(parsed).collect()}
    exp_loaded, exp_rejected = brute_force(LINES)
    assert loaded == exp_loaded
    assert rejected == exp_rejected
    assert loaded[2][0:3] == (1, bytes([0xAB, 0xCD]), "plain")
    assert loaded[3][2] == "comma, inside"
    assert loaded[4][2] == 'say "hi"'


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seed_load_and_rejects_partition_the_lines(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    lines = spark.read.parquet(f"{d}/seed_lines.parquet").orderBy("line_no").collect()
    exp_loaded, exp_rejected = brute_force([r["line"] for r in lines])
    loaded = events.seed_load(spark, d)
    rejected = events.seed_rejects(spark, d)
    assert sorted(r["line_no"] for r in loaded.collect()) == sorted(exp_loaded)
    assert {r["line_no"]: r["reason"] for r in rejected.collect()} == exp_rejected


def test_staging_rejects_colliding_names(spark):
    assert lower_case_columns(["A", "b"]) == [("A", "a"), ("b", "b")]
    with pytest.raises(ValueError):
        lower_case_columns(["Id", "ID"])
    df = spark.createDataFrame([(1, 2)], "Event_Id long, CLIENT long")
    assert stage_source(df).columns == ["event_id", "client"]


OWNER_ROWS = [(1, bytes.fromhex("abcd"), "eu", dt.date(2024, 1, 1)),
              (2, bytes.fromhex("0abc"), "us", dt.date(2024, 1, 2)),
              (3, None, "eu", dt.date(2024, 1, 3))]
OWNER_SCHEMA = "id long, data_owner_id binary, cluster_field string, event_date date"


@pytest.mark.parametrize(
    "ids,expected",
    [(["abcd"], [1]), (["abcd", "abcd"], [1]), (["abcd", None], [1]), (["0abc"], [2]),
     (["ABCD"], []), (["abc"], []), ([], []), (None, [])],
)
def test_owner_filter(spark, ids, expected):
    df = spark.createDataFrame(OWNER_ROWS, OWNER_SCHEMA)
    assert sorted(r["id"] for r in owner_filter(df, ids).collect()) == expected


def test_owner_filter_reaches_the_parquet_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = spark.read.parquet(f"{sf001}/member_events.parquet")
    ids = ["1f43dae16646c19bcbd9b9e7f30b4c32", "550a203abc94c9dbe888a0e8fdbf1922"]
    plan = owner_filter(df, ids)._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: ")[1].split("ReadSchema")[0]
    assert "In(data_owner_id" in pushed


def test_decode_owner_ids_keeps_only_lower_case_even_hex():
    assert decode_owner_ids(["abcd", "ABCD", "abc", "zz", None, "abcd"]) == [bytes.fromhex("abcd")]


@pytest.mark.parametrize(
    "ids,expected",
    [(["abcd"], [1]), (["abcd", "abcd"], [1]), (["abcd", None], [1]), (["0abc"], [2]),
     (["ABCD"], []), (["abc"], []), ([], [])],
)
def test_owner_table_function(spark, tmp_path, ids, expected):
    df = spark.createDataFrame(OWNER_ROWS, OWNER_SCHEMA)
    materialize_table(df, "owner_fixture", cluster_by=["cluster_field"], path=str(tmp_path / "owner_fixture"))
    function = create_owner_function(spark, "owner_fixture")
    assert function == "tf_owner_fixture"
    assert sorted(r["id"] for r in call_owner_function(spark, function, ids).collect()) == expected


def test_seed_lines_with_thousands_of_quoted_fields_are_rejected(spark):
    # Made-up lines: one with far too many quoted pairs, one with another delimiter.
    rows = [("s", 2, ",".join(['"a"'] * 20000)), ("s", 3, '7,QQ==,"x, ""y""",2026-01-02')]
    parsed = seeds.parse_seed(spark.createDataFrame(rows, "seed_name string, line_no long, line string"), seeds.OWNER_LABELS)
    found = {r["line_no"]: (r["reason"], r["label"]) for r in parsed.collect()}
    assert found[2][0] == "field_count"
    assert found[3] == (None, 'x, "y"')
    other = spark.createDataFrame([("s", 2, "7;QQ==;x,y;2026-01-02")], "seed_name string, line_no long, line string")
    assert seeds.parse_seed(other, seeds.OWNER_LABELS, delimiter=";").first()["label"] == "x,y"


def test_only_one_whole_json_value_is_json(spark):
    from pyspark.sql import functions as F

    from tallyguard.functions.text import is_json
    from tallyguard.session import use_utc

    use_utc(spark)
    cases = {"{}": True, '{"a":1,"a":2}': True, "1": True, "{} garbage": False, "{}{}": False, "1 2": False, "1,2": False, "": False, "1]": False}
    df = spark.createDataFrame([(k,) for k in cases], "body string")
    assert {r[0]: r[1] for r in df.select("body", is_json(F.col("body"))).collect()} == cases


def test_long_and_short_owner_lists_return_the_same_columns(spark):
    from tallyguard.operators.table_functions import IN_LIST_LIMIT, owner_filter

    df = spark.createDataFrame([(1, bytearray(b"\x00\x01"), "x")], "a int, data_owner_id binary, b string")
    ids = [f"{i:04x}" for i in range(IN_LIST_LIMIT + 1)]
    short, long = owner_filter(df, ids[:-1]), owner_filter(df, ids)
    assert short.columns == long.columns == df.columns
    assert short.collect() == long.collect() == df.collect()
