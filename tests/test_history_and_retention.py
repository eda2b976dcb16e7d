"""Outage history, watched time, shortened logs and silent monitors on small made-up logs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from logs import DAY, log_df, log_rows
from probe_analytics.operators import history, reports, runs, watched
from probe_analytics.operators.retirement import continue_from_record
from probe_analytics.plans import retention
from probe_analytics.streaming import silence


def rows_of(df) -> set:
    return {tuple(r) for r in df.collect()}


def made_up_log(seed: int = 4) -> list[tuple]:
    """Lines of two targets over three hours: gaps, unstamped lines, clocks that step back, an open end."""
    pick, rows = random.Random(seed), []
    for target in ("a", "b"):
        second, tokens = 0, []
        for _ in range(150):
            second = max(0, second + pick.choice([0, 1, 1, 1, 2, 30, 60, 61, 900, -40]))
            clock = f"@{second // 3600:02d}:{second // 60 % 60:02d}:{second % 60:02d}"
            tokens.append(pick.choice("SFFFHNB") + pick.choice([clock, clock, clock, ""]))
        rows += log_rows(target, " ".join(tokens), step=2)
    return rows + log_rows("undated", "F F F S") + log_rows("down", "F@01:00:00 F@01:00:01 F@01:00:02 N@03:00:00")


def test_watched_seconds_equal_those_counted_one_by_one(spark):
    log = log_df(spark, made_up_log())
    outages = {(r.target, r.run_id) for r in runs.detect_outages(log).collect()}
    last, seconds, lost_in = {}, {}, {}
    for line in sorted(runs.annotate_lines(watched.probe_flags(log)).collect(), key=lambda r: (r.target, r.seq)):
        run = line.target, line.run_id
        lost_in[run] = lost_in.get(run, False) or line.is_failure
        if line.ts is None:
            continue
        now = datetime.fromisoformat(line.ts)
        since, down = last.get(line.target, (now, False))
        if 1 <= (now - since).total_seconds() <= 60:
            for n in range(int((now - since).total_seconds())):
                key = line.target, since + timedelta(seconds=n)
                seconds[key] = seconds.get(key, False) or down
        last[line.target] = now, run in outages and lost_in[run] and not line.recovery
    expected = {}
    for (target, _), down in seconds.items():
        up_and_down = expected.setdefault((target, DAY), [0, 0])
        up_and_down[down] += 1
    for widths in ({}, {"chunk_width": 7, "block_width": 3}):
        found = watched.watched_time_by_day(log, **widths).collect()
        assert {(r.target, r.day): [r.up_seconds, r.down_seconds] for r in found} == expected
        assert all(r.up_seconds + r.down_seconds + r.unwatched_seconds == 86_400 for r in found)


def test_watching_over_midnight(spark):
    rows = [("a", 1, "[2031-12-31 23:59:30] 64 bytes from"), ("a", 2, "[2032-01-01 00:00:30] 64 bytes from")]
    assert rows_of(watched.watched_time_by_day(log_df(spark, rows))) == {("a", "2031-12-31", 30, 0, 86_370), ("a", "2032-01-01", 30, 0, 86_370)}


def test_entries_that_share_a_second_are_one_outage(spark):
    def at(clock):
        return clock and f"{DAY} {clock}"

    entries = [
        ("a", "10:00:00", None, 3, "archive"),  # first listed as still down
        ("a", "10:00:00", "10:05:00", 9, "archive"),
        ("a", "10:05:00", "10:06:00", 4, "log"),  # shares the last second
        ("a", "10:06:01", "10:07:00", 5, "log"),  # shares none
        ("a", "10:08:00", "10:07:30", 6, "log"),  # ends before it starts
        ("b", "10:00:00", "23:00:00", 7, "log"),
        ("b", "12:00:00", "12:00:09", 8, "archive"),
        ("b", "23:00:00", None, 1, "archive"),
    ]
    df = spark.createDataFrame([(t, at(s), at(e), n, source) for t, s, e, n, source in entries], "target string, start_ts string, end_ts string, fails bigint, source string")
    expected = {
        ("a", at("10:00:00"), at("10:06:00"), 9, 2, 1), ("a", at("10:06:01"), at("10:07:00"), 5, 0, 1),
        ("a", at("10:08:00"), None, 6, 0, 1), ("b", at("10:00:00"), at("23:00:00"), 8, 2, 1),
    }
    assert rows_of(history.merge_entries(df)) == rows_of(history.merge_entries(df, block_seconds=60)) == expected


@pytest.mark.parametrize("clock", ["00:00:00", "00:40:00", "02:00:00", "23:00:00"])
def test_a_shortened_log_tells_the_same(spark, tmp_path, clock):
    log, folder = log_df(spark, made_up_log()), str(tmp_path / "short")
    record = retention.retire_lines(log, f"{DAY} {clock}", folder)
    kept, closed = (spark.read.parquet(f"{folder}/{name}") for name in ("log", "outages"))
    assert kept.count() + sum(r.retired_lines for r in record.collect()) == log.count()
    outages, _ = continue_from_record(record, closed, kept)
    assert rows_of(outages) == rows_of(runs.detect_outages(log))
    assert not record.where("target = 'undated'").count()


def test_nothing_is_retired_if_reports_would_change(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(retention, "coarse_report", lambda log, **_: reports.coarse_report(log.where("target <> 'a'"), granularity="day"))
    with pytest.raises(RuntimeError):
        retention.retire_lines(log_df(spark, made_up_log()), f"{DAY} 00:40:00", str(tmp_path))
    assert not (tmp_path / "record").exists()


def test_silence_is_reported_once_and_so_is_its_end(spark, tmp_path):
    folder = str(tmp_path)

    def batch(*heard):
        rows = [(target, None if minute is None else datetime(2031, 9, 3, 10, minute)) for target, minute in heard]
        return spark.createDataFrame(rows, "target string, received_at timestamp_ntz")

    silence.expect_monitors(spark.createDataFrame([("a",), ("never",)], "target string"), folder)
    batches = [batch(("a", 0), ("b", 0), ("c", None)), batch(("b", 11)), batch(("b", 5), ("b", 12)), batch(("a", 12)), batch()]
    reported = []
    for version, rows in enumerate(batches):
        for _ in range(1 + version % 2):  # some batches are repeated after a failure
            silence.update_silence(rows, folder, version)
        reported.append({(r.target, r.silent) for r in silence.silence_reports(spark, folder, version).collect()})
    assert reported == [{("never", True), ("c", True)}, {("a", True)}, set(), {("a", False)}, set()]
    assert rows_of(silence.silent_now(spark, folder)) == {("never", None, None), ("c", None, None)}
