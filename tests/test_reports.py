"""Report text: outage lines, bucket lines, total lines and whole reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logs import log_df, log_rows
from probe_analytics.functions import text
from probe_analytics.operators import reports


def render(spark, column, schema, values):
    return spark.createDataFrame([values], schema).select(column.alias("t")).first()[0]


@pytest.mark.parametrize(
    "start, end, fails, expected",
    [
        ("2031-09-03 23:59:58", "2031-09-04 00:07:00", 422, "2031-09-03 23:59:58 -> 2031-09-04 00:07:00 (422 packets lost)"),
        ("2031-09-03 06:30:00", None, 17, "2031-09-03 06:30:00 -> (still down, 17 packets lost)"),
        ("2031-09-03 06:30:00", "2031-09-03 06:30:00", 1, "2031-09-03 06:30:00 -> 2031-09-03 06:30:00 (1 packets lost)"),
        (None, "2031-09-03 06:31:10", 2, "None -> 2031-09-03 06:31:10 (2 packets lost)"),
    ],
)
def test_outage_line(spark, start, end, fails, expected):
    got = render(spark, text.outage_line("s", "e", "f"), "s string, e string, f bigint", (start, end, fails))
    assert got == expected


@pytest.mark.parametrize(
    "period, n, lost, pct, expected",
    [
        ("2031-09-03 07", 4, 1800, 50.0, "2031-09-03 07: 4 outages, 1800 packets lost, 50.0% up"),
        ("2031-09-03", 1, 1, None, "2031-09-03: 1 outage, 1 packets lost"),
        ("unknown", 6, 21, None, "unknown: 6 outages, 21 packets lost"),
        ("2031-09-03 08", 1, 3601, 0.0, "2031-09-03 08: 1 outage, 3601 packets lost, 0.0% up"),
        # (3600 - 27) / 3600 * 100 is exactly 99.25 and rounds half to even
        ("2031-09-03 10", 2, 27, (3600 - 27) / 3600 * 100.0, "2031-09-03 10: 2 outages, 27 packets lost, 99.2% up"),
    ],
)
def test_period_line(spark, period, n, lost, pct, expected):
    column = text.period_line("p", "n", "l", "a")
    assert render(spark, column, "p string, n bigint, l bigint, a double", (period, n, lost, pct)) == expected


@pytest.mark.parametrize(
    "ok, lost, expected",
    [
        (7, 1, "Total: 87.5% up (7 ok, 1 lost), 0:00:01 down"),
        (250, 0, "Total: 100.0% up (250 ok, 0 lost), 0:00:00 down"),
        (1, 15, "Total: 6.2% up (1 ok, 15 lost), 0:00:15 down"),
        (0, 90061, "Total: 0.0% up (0 ok, 90061 lost), 1 day, 1:01:01 down"),
        (0, 172800, "Total: 0.0% up (0 ok, 172800 lost), 2 days, 0:00:00 down"),
    ],
)
def test_total_line(spark, ok, lost, expected):
    pct = ok / (ok + lost) * 100.0
    column = text.total_line("o", "l", "a", text.duration_text("l"))
    assert render(spark, column, "o bigint, l bigint, a double", (ok, lost, pct)) == expected


def test_one_decimal_matches_python_rounding(spark):
    values = [(k / 3600 * 100.0,) for k in range(0, 3701, 7)] + [(n / d * 100.0,) for d in range(1, 60) for n in range(d + 1)]
    rows = spark.createDataFrame(values, "x double").select("x", text.one_decimal("x").alias("t")).collect()
    assert all(r.t == f"{r.x:.1f}" for r in rows)


# an evening with one outage before ten and two before midnight
LOG = (
    "S@21:58:10 U@21:58:11 U@21:58:12 U@21:58:13 U@21:58:14 S@21:59:00 F@23:30:00 F@23:30:01 F@23:30:02 S@23:30:07 "
    "S@23:30:08 F@23:45:00 H@23:45:01 F@23:45:02 F@23:45:03 F@23:45:04 S@23:50:00"
)
STILL_DOWN = " U@23:59:00 U@23:59:01 U@23:59:02 U@23:59:03"


def report_text(df, target="a"):
    return [r.text for r in df.where(df.target == target).orderBy("line_no").collect()]


def test_hourly_report_end_to_end(spark):
    log = log_df(spark, log_rows("a", LOG))
    assert report_text(reports.coarse_report(log, 3, "hour")) == [
        "2031-09-03 21: 1 outage, 4 packets lost, 99.9% up",
        "2031-09-03 23: 2 outages, 8 packets lost, 99.8% up",
        "Total: 29.4% up (5 ok, 12 lost), 0:00:12 down",
    ]


def test_daily_report_end_to_end(spark):
    log = log_df(spark, log_rows("a", LOG))
    assert report_text(reports.coarse_report(log, 3, "day")) == [
        "2031-09-03: 3 outages, 12 packets lost",
        "Total: 29.4% up (5 ok, 12 lost), 0:00:12 down",
    ]


def test_losses_below_the_threshold_count_in_the_total_only(spark):
    log = log_df(spark, log_rows("a", "N@04:00:00 S@04:00:01 F@04:00:02 S@04:00:03 S@04:00:04"))
    assert report_text(reports.coarse_report(log, 3, "day")) == ["Total: 75.0% up (3 ok, 1 lost), 0:00:01 down"]


def test_outage_report_in_log_order(spark):
    log = log_df(spark, log_rows("a", LOG + STILL_DOWN))
    assert report_text(reports.outage_report(log, 4)) == [
        "2031-09-03 21:58:11 -> 2031-09-03 21:59:00 (4 packets lost)",
        "2031-09-03 23:45:00 -> 2031-09-03 23:50:00 (5 packets lost)",
        "2031-09-03 23:59:00 -> (still down, 4 packets lost)",
    ]


def test_empty_log_gives_empty_reports(spark):
    log = log_df(spark, [])
    assert reports.outage_report(log).count() == 0
    assert reports.coarse_report(log).count() == 0


def test_report_options_are_checked(spark):
    log = log_df(spark, log_rows("a", LOG))
    with pytest.raises(ValueError):
        reports.coarse_report(log, 3, "week")
    with pytest.raises(ValueError):
        reports.outage_report(log, 0)


def test_text_outputs_hold_each_report_in_order(spark, tmp_path):
    import os

    from probe_analytics.sources.sinks import write_text_reports

    log = log_df(spark, log_rows("a", LOG + STILL_DOWN) + log_rows("b", "F F F S"))
    report = reports.outage_report(log, 1)
    folder = str(tmp_path / "reports")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        write_text_reports(report, "target", folder)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for target in ("a", "b"):
        part_dir = os.path.join(folder, f"target={target}")
        lines = []
        for name in sorted(n for n in os.listdir(part_dir) if n.startswith("part-")):
            with open(os.path.join(part_dir, name), encoding="utf-8") as f:
                lines += f.read().splitlines()
        assert lines == report_text(report, target)


def test_many_small_reports_are_written_by_several_tasks(spark, tmp_path):
    from probe_analytics.sources.sinks import write_text_reports

    reports = spark.range(300).select(F.col("id").alias("target"), F.lit(1).alias("line_no"), F.lit("no outage").alias("text"))
    write_text_reports(reports, "target", str(tmp_path / "reports"))
    files = [*tmp_path.glob("reports/target=*/part-*.txt")]
    assert len(files) == 300
    assert len({file.name.split("-")[1] for file in files}) > 3
