"""Reports that follow the log: what new lines change in them, reports of text files, and windows."""

from __future__ import annotations

import pytest

from logs import log_df, log_rows
from probe_analytics.operators.replies import message_patterns, round_trip_times_by_hour
from probe_analytics.operators.reports import coarse_report
from probe_analytics.operators.sweep import targets_down_over_time
from probe_analytics.plans.ingest import reissue_daily_reports
from probe_analytics.plans.outages import daily_reports_of_files
from probe_analytics.sources.ingest import read_log
from test_replay import RAW_SCHEMA, raw_row


def texts(report) -> dict:
    return {(r.target, r.text.split(":")[0] if "outage" in r.text else "total"): r.text for r in report.collect()}


def test_changes_turn_the_old_report_into_the_new_one(spark, tmp_path):
    base, folder = str(tmp_path / "stored"), str(tmp_path / "run")
    log_df(spark, log_rows("gate", "S@11:00:00 F@11:00:01 F@11:00:02 S@11:00:09", first_seq=10, step=10) + log_rows("quiet", "F F F S@11:00:01")).write.parquet(base)
    # made-up output: a late third loss makes an outage, a new target appears, one line is a copy
    raw = spark.createDataFrame([raw_row(35, "H"), raw_row(1, "S", "new"), raw_row(1, "F", "quiet"), ("gate", 99, None, "x")], RAW_SCHEMA)
    for version in (1, 1, 2):  # repeated after a failure, then delivered again
        changes = {(r.target, r.period): (r.old_text, r.new_text) for r in reissue_daily_reports(spark, [base], raw, folder, version).collect()}
        if version == 2:
            assert changes == {}
            continue
        report = texts(coarse_report(read_log(spark, [base]), 3, "day"))
        assert {key[0] for key in changes} == {"gate", "new"}
        for key, (old, new) in changes.items():
            assert report.pop(key, None) == old
            if new is not None:
                report[key] = new
        assert report == texts(coarse_report(read_log(spark, [base, f"{folder}/log"]), 3, "day"))
    written = spark.read.text(f"{folder}/reports/v1/target=gate").count()
    assert written == 2


def test_reports_of_text_files(spark, tmp_path):
    rows = log_rows("10.0.0.1", "S@11:00:00 F F F S@11:00:09") + log_rows("gâte way", "F@11:00:00 F F")
    for name, target in (("ping-10.0.0.1.log", "10.0.0.1"), ("any name+%20.txt", "gâte way")):
        (tmp_path / name).write_text("".join(line + "\n" for t, _, line in rows if t == target), encoding="utf-8")
    named = {str(tmp_path / "any name+%20.txt"): "gâte way"}
    found = daily_reports_of_files(spark, str(tmp_path), named, str(tmp_path / "reports"))
    assert {*found.collect()} == {*coarse_report(log_df(spark, rows), 3, "day").collect()}
    with pytest.raises(FileNotFoundError, match="gone.log"):
        daily_reports_of_files(spark, str(tmp_path), named | {str(tmp_path / "gone.log"): "x"}, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_targets_down_at_once(spark):
    spans = [("a", "01:00", "03:00"), ("a", "02:00", "04:00"), ("b", "04:00", "05:00"), ("c", "02:30", "02:30"), ("d", None, "09:00"), ("e", "01:00", None), ("f", "02:00", "03:00")]
    found = targets_down_over_time(spark.createDataFrame(spans, "target string, start_ts string, end_ts string"))
    assert sorted(map(tuple, found.collect())) == [("01:00", 1), ("02:00", 2), ("03:00", 1), ("05:00", 0)]


def test_round_trip_percentiles_are_values_that_occur(spark):
    times = [5, 1, 1, 9.5, 2, 2, 2, 40, 3, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 20]
    rows = [("a", i, f"[2031-09-03 10:00:{i:02d}] 64 bytes from 8.8.8.8: icmp_seq=1 time={t} ms") for i, t in enumerate(times)]
    [row] = round_trip_times_by_hour(log_df(spark, rows + rows[:5] + log_rows("b", "S F"))).collect()
    ordered = sorted(times)
    assert tuple(row) == ("a", "2031-09-03 10", 20, pytest.approx(sum(times) / 20), ordered[9], ordered[18], 40)


def test_message_patterns(spark):
    lines = ["[2031-09-03 10:00:00] From 10.0.0.1 icmp_seq=7 Destination Net Unreachable\r", "From x2 9 Destination Net Unreachable", "", None, "a  b1c\td 1", "x" * 200_000]
    rows = [("a", i, line) for i, line in enumerate(lines)] + log_rows("b", "S F N", first_seq=9)
    found = {r.pattern: (r.lines, r.targets) for r in message_patterns(log_df(spark, rows)).collect()}
    assert found == {"From # # Destination Net Unreachable": (2, 1), "": (2, 1), "a  # #": (1, 1), "x" * 200_000: (1, 1), "PING # # # bytes of data.": (1, 1)}
