"""Drift-check rules, reasons and validation on hand-made histories."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyguard.operators.checks import CounterCheck, check_counters, compile_checks

UTC = dt.timezone.utc
T1 = dt.datetime(2024, 3, 1, tzinfo=UTC)
T2 = dt.datetime(2024, 3, 2, tzinfo=UTC)
T3 = dt.datetime(2024, 3, 3, tzinfo=UTC)
SCHEMA = "updated_at timestamp, label string, all_count long, extra long, row_id long, row_cohort string, valid_from timestamp, valid_to timestamp"

# (previous, current, fails range [50, 200], fails diff 0.1, fails not decreased, fails not zero)
TABLE = [
    (100, 100, False, False, False, False),
    (100, 110, False, True, False, False),
    (100, 90, False, False, True, False),
    (100, 0, True, True, True, True),
    (0, 0, True, True, False, True),
    (0, 60, False, True, False, False),
    (100, None, False, True, False, True),
    (200, 200, False, False, False, False),
    (200, 201, True, False, False, False),
]


def history(spark, pairs):
    rows = []
    for key, (prev, cur) in enumerate(pairs):
        rows.append((T1, "total", prev, 1, key, f"c{key}", T1, T2))
        if cur is not None:
            rows.append((T2, "total", cur, 1, key, f"c{key}", T2, None))
    return spark.createDataFrame(rows, SCHEMA)


def test_rule_table(spark):
    h = history(spark, [(p, c) for p, c, *_ in TABLE])
    check = CounterCheck(
        label="total", limit_range={"all_count": (50, 200)}, ctl_values_list=("all_count",),
        all_diff_limit=0.1, all_not_decreased=True, all_not_zero=True,
    )
    out = {r["row_id"]: list(r["failed_checks_all_count"]) for r in check_counters(h, [check]).collect()}
    for key, (_, _, rng, diff, dec, zero) in enumerate(TABLE):
        expected = [
            reason for flag, reason in (
                (rng, "limit_range: [50, 200]"), (diff, "diff_limit: 0.1"), (dec, "not decreased"), (zero, "not zero"),
            ) if flag
        ]
        assert out.get(key, []) == expected, (key, TABLE[key])


def test_range_only_counter_is_reported_and_open_bound_prints_none(spark):
    h = history(spark, [(100, 10)])
    check = CounterCheck(label="total", limit_range={"extra": (5, None)}, ctl_values_list=("all_count",), all_diff_limit=0.5)
    rows = check_counters(h, [check]).collect()
    assert len(rows) == 1
    assert rows[0]["failed_checks_all_count"] == ["diff_limit: 0.5"]
    assert rows[0]["failed_checks_extra"] == ["limit_range: [5, None]"]


def test_default_ranges_do_not_leak_between_checks(spark):
    default = CounterCheck(ctl_values_list=("all_count",), limit_range={"all_count": (0, 1000)})
    first = CounterCheck(label="a", limit_range={"extra": (10, None)}, all_diff_limit=0.1)
    second = CounterCheck(label="b", all_diff_limit=0.2)
    compiled = compile_checks(default, [first, second], ["all_count", "extra"])
    assert compiled[0].limit_range == {"all_count": (0, 1000), "extra": (10, None)}
    assert compiled[1].limit_range == {"all_count": (0, 1000)}
    assert default.limit_range == {"all_count": (0, 1000)}


def test_every_check_gets_its_own_row(spark):
    h = history(spark, [(100, 0)])
    checks = [CounterCheck(label="total", ctl_values_list=("all_count",), all_not_zero=True),
              CounterCheck(label="total", ctl_values_list=("all_count",), all_diff_limit=0.1)]
    rows = check_counters(h, checks).collect()
    assert sorted(r["failed_checks_all_count"][0] for r in rows) == ["diff_limit: 0.1", "not zero"]


@pytest.mark.parametrize(
    "checks",
    [
        [],
        [CounterCheck(label="total", ctl_values_list=("missing",), all_diff_limit=0.1)],
        [CounterCheck(label="total")],
        [CounterCheck(label="total", limit_range={"all_count": (None, None)})],
    ],
    ids=["no checks", "unknown counter", "no rules", "open range"],
)
def test_invalid_checks_fail_before_running(spark, checks):
    with pytest.raises(ValueError):
        check_counters(history(spark, [(1, 1)]), checks)


def test_first_run_and_new_cohorts_are_never_checked(spark):
    rows = [(T3, "total", 0, 1, 9, "new", T3, None)]
    h = spark.createDataFrame(rows, SCHEMA)
    check = CounterCheck(label="total", ctl_values_list=("all_count",), all_not_zero=True)
    assert check_counters(h, [check]).count() == 0


def test_check_order_does_not_matter(spark):
    h = history(spark, [(p, c) for p, c, *_ in TABLE])
    a = CounterCheck(label="total", ctl_values_list=("all_count",), all_diff_limit=0.1)
    b = CounterCheck(label="total", limit_range={"all_count": (50, 200)})
    one = sorted(map(repr, check_counters(h, [a, b]).collect()))
    two = sorted(map(repr, check_counters(h, [b, a]).collect()))
    assert one == two
