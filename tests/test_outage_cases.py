"""Outage detection, totals and roll-ups on hand-written logs, at several chunk widths.

Chunk widths 1 and 2 force every run and every stamp to be carried across chunks, so the
results must not depend on them.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logs import DAY, log_df, log_rows
from probe_analytics.operators import availability, periods, runs

CASES = [
    # (log, min_fails, outages as (start clock, end clock, fails), ok, lost)
    # a router restarts: first the network, then the host is gone
    (
        "N@18:59:58 S@18:59:59 U@19:00:00 U@19:00:01 H@19:00:09 F@19:00:11 F@19:00:12 S@19:03:40 S@19:03:41",
        4, [("19:00:00", "19:03:40", 5)], 3, 5,
    ),
    # a flapping link, of which only the middle loss is long enough
    ("F@07:15:30 S@07:15:31 F@07:15:32 F@07:15:33 S@07:15:34 F@07:15:35", 2, [("07:15:32", "07:15:34", 2)], 2, 4),
    ("H@22:10:07 S@22:10:08 F@22:10:20", 1, [("22:10:07", "22:10:08", 1), ("22:10:20", None, 1)], 1, 2),
    ("N@05:00:00 S@05:00:01 N@05:30:00 S@05:30:02", 1, [], 2, 0),
    ("U@13:00:00 U@13:00:01", 5, [], 0, 2),
    # the monitor restarts within the second outage
    (
        "S@08:00:00 H@08:01:00 H@08:01:01 S@08:02:00 S@08:02:01 F@09:10:00 N@09:12:00 F@09:12:05 H@09:12:06 S@09:12:07",
        2, [("08:01:00", "08:02:00", 2), ("09:10:00", "09:12:07", 3)], 4, 5,
    ),
    ("F@10:00:01 F@10:00:02 N@18:00:00 F@18:00:01 S@18:00:02", 3, [("10:00:01", "18:00:02", 3)], 1, 3),
    ("N@10:00:00 F F F N@10:00:09 S", 3, [("10:00:00", "10:00:09", 3)], 1, 3),
    ("F F@10:00:02 F@10:00:03 S@10:00:04", 3, [(None, "10:00:04", 3)], 1, 3),
    ("F F F S", 3, [(None, None, 3)], 1, 3),
    ("F@10:00:01 B@10:00:02 F@10:00:03 S@10:00:04", 3, [("10:00:01", "10:00:04", 3)], 2, 3),
    (
        "F@11:00:00 S@11:00:00 F@10:00:05 F@10:00:01 S@10:00:02", 1,
        [("11:00:00", "11:00:00", 1), ("10:00:05", "10:00:02", 2)], 2, 3,
    ),
    ("F@10:59:59 F@11:00:00 F@11:00:01 S@11:00:02", 3, [("10:59:59", "11:00:02", 3)], 1, 3),
]


def stamp(clock):
    return None if clock is None else f"{DAY} {clock}"


@pytest.mark.parametrize("chunk_width", [1, 2, 1 << 15])
def test_outages_and_totals(spark, chunk_width):
    rows, expected, totals = [], [], []
    for i, (tokens, min_fails, outages, ok, lost) in enumerate(CASES):
        target = f"t{i:02d}"
        # seq steps of 3 leave gaps: seq need not be dense
        rows += log_rows(target, tokens, first_seq=100, step=3)
        expected += [(target, min_fails, stamp(s), stamp(e), f) for s, e, f in outages]
        totals.append((target, ok, lost))
    # a copy of every line is delivered twice
    log = log_df(spark, rows + rows[::2])
    found = runs.failure_runs(log, chunk_width=chunk_width, block_width=2).collect()
    got = []
    for i, (_, min_fails, _, _, _) in enumerate(CASES):
        target = f"t{i:02d}"
        for r in sorted((r for r in found if r.target == target), key=lambda r: r.run_id):
            if r.fails >= min_fails:
                got.append((target, min_fails, r.start_ts, r.end_ts, r.fails))
    assert got == expected
    got_totals = {
        (r.target, r.ok, r.lost) for r in availability.availability_totals(log, chunk_width=chunk_width).collect()
    }
    assert got_totals == {t for t in totals if t[1] + t[2] > 0}


def test_open_flag_tells_missing_end_apart(spark):
    log = log_df(spark, log_rows("a", "F F F S") + log_rows("b", "S@10:00:00 F@10:00:01 F F"))
    got = {(r.target, r.end_ts, r.is_open) for r in runs.detect_outages(log, 3).collect()}
    assert got == {("a", None, False), ("b", None, True)}


def test_run_ids_count_recoveries_before(spark):
    log = log_df(spark, log_rows("a", "S S F F F S S F F F"))
    got = [(r.run_id, r.fails, r.is_open) for r in runs.detect_outages(log, 3).orderBy("run_id").collect()]
    assert got == [(2, 3, False), (4, 3, True)]


def test_fill_timestamps_carries_any_stamp(spark):
    rows = [("a", 1, "64 bytes from x"), ("a", 2, "[2026-13-45 25:61:61] junk"), ("a", 3, "no answer yet"),
            ("a", 4, None), ("b", 1, "[2031-09-03 10:00:00] PING x"), ("b", 2, "")]
    got = {(r.target, r.seq, r.effective_ts, r.status) for r in runs.fill_timestamps(log_df(spark, rows)).collect()}
    assert got == {
        ("a", 1, None, "success"), ("a", 2, "2026-13-45 25:61:61", "other"),
        ("a", 3, "2026-13-45 25:61:61", "failure"), ("a", 4, "2026-13-45 25:61:61", "other"),
        ("b", 1, "2031-09-03 10:00:00", "other"), ("b", 2, "2031-09-03 10:00:00", "other"),
    }


@pytest.mark.parametrize("min_fails", [0, -1, 1.5, True])
def test_threshold_must_be_positive(spark, min_fails):
    log = log_df(spark, log_rows("a", "F F F"))
    with pytest.raises(ValueError):
        runs.detect_outages(log, min_fails)


def outage_rows(spark, items):
    return spark.createDataFrame(
        [("t", i, s, None, f, False) for i, (s, f) in enumerate(items)],
        "target string, run_id bigint, start_ts string, end_ts string, fails bigint, is_open boolean",
    )


@pytest.mark.parametrize(
    "items, granularity, expected",
    [
        (
            [("2031-09-03 06:59:59", 2), ("2031-09-03 07:00:00", 1), ("2031-09-03 06:00:00", 11)], "hour",
            [("2031-09-03 06", 2, 13), ("2031-09-03 07", 1, 1)],
        ),
        (
            [("2031-08-31 23:59:59", 6), ("2031-09-03 00:00:00", 1), ("2031-08-31 12:00:00", 2)], "day",
            [("2031-08-31", 2, 8), ("2031-09-03", 1, 1)],
        ),
        ([(None, 9), ("2031-09-03 14:20:00", 4), (None, 1)], "hour", [("unknown", 2, 10), ("2031-09-03 14", 1, 4)]),
        ([("2031-09-03 11:00:00", 1), ("2031-09-03 10:00:05", 2)], "hour", [("2031-09-03 11", 1, 1), ("2031-09-03 10", 1, 2)]),
        ([], "day", []),
    ],
)
def test_buckets_in_first_seen_order(spark, items, granularity, expected):
    buckets = periods.outages_by_period(outage_rows(spark, items), granularity)
    got = [(r.period, r.outages, r.total_fails) for r in buckets.orderBy("first_run_id").collect()]
    assert got == expected


def test_bad_granularity_is_rejected_before_running(spark):
    with pytest.raises(ValueError, match="granularity"):
        periods.outages_by_period(outage_rows(spark, [("2031-09-03 10:00:00", 3)]), "minute")


def test_hourly_availability_floor(spark):
    buckets = periods.outages_by_period(outage_rows(spark, [("2031-09-03 10:00:00", 4000)]), "hour")
    assert buckets.select("availability_pct").first()[0] == 0.0
    unknown = periods.outages_by_period(outage_rows(spark, [(None, 5)]), "hour")
    assert unknown.select("availability_pct").first()[0] is None


def test_sum_of_failure_runs_equals_lost_lines(spark, small_dir):
    from probe_analytics.sources.tables import probe_log

    log = probe_log(spark, small_dir)
    fails = runs.failure_runs(log).groupBy("target").agg(F.sum("fails").alias("s"))
    lost = availability.availability_totals(log).select("target", "lost")
    mismatched = fails.join(lost, "target", "full_outer").where(
        F.coalesce(F.col("s"), F.lit(0)) != F.coalesce(F.col("lost"), F.lit(0))
    )
    assert mismatched.count() == 0


def test_chunk_width_does_not_change_results(spark, small_dir):
    from probe_analytics.sources.tables import probe_log

    log = probe_log(spark, small_dir)
    wide = set(map(tuple, runs.failure_runs(log).collect()))
    narrow = set(map(tuple, runs.failure_runs(log, chunk_width=64, block_width=4).collect()))
    assert wide == narrow
