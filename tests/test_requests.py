"""Report requests: option checks, spelling suggestions and served reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logs import log_df, log_rows
from probe_analytics.operators import availability, reports, requests, runs
from probe_analytics.plans import requests as request_plans
from probe_analytics.sources.tables import probe_log, report_requests

REQUEST_SCHEMA = "request_id bigint, target string, min_fails bigint, coarse string, requested_at timestamp_ntz"
AT = dt.datetime(2026, 3, 15, 12, 0, 0)
LOG = "S@10:00:01 F@10:00:02 F@10:00:03 F@10:00:04 S@10:00:05 F@11:00:01 F@11:00:02 S@11:00:04 F@11:00:05"


def request_df(spark, rows):
    return spark.createDataFrame([(i, t, m, c, AT) for i, t, m, c in rows], REQUEST_SCHEMA)


def test_option_checks(spark):
    log = log_df(spark, log_rows("a", LOG))
    reqs = request_df(spark, [
        (1, "a", None, None), (2, "a", 0, None), (3, "a", 2, "Day"), (4, "A", 2, "day"),
        (5, "a", 1, "hour"), (6, "a", -3, "week"), (7, " a", 3, " hour"),
    ])
    got = {tuple(r) for r in requests.check_requests(reqs, log).collect()}
    assert got == {
        (1, "a", 3, "list", None, True), (2, "a", 0, "list", "min_fails", False),
        (3, "a", 2, None, "granularity", False), (4, "A", 2, "day", "no_log", False),
        (5, "a", 1, "hour", None, True), (6, "a", -3, None, "min_fails", False),
        (7, " a", 3, None, "granularity", False),
    }


def test_served_reports_equal_reports_at_each_threshold(spark):
    log = log_df(spark, log_rows("a", LOG) + log_rows("b", "F F F S@09:00:00"))
    reqs = request_df(spark, [(1, "a", 1, None), (2, "a", None, "hour"), (3, "a", 2, "day"), (4, "b", None, None),
                              (5, "a", 1, None), (6, "zzz", None, None), (7, "b", 9, "day")])
    checked = requests.check_requests(reqs, log)
    failure_runs, counts = runs.runs_and_line_counts(log)
    served = requests.serve_requests(checked, failure_runs, availability.counts_to_totals(counts))
    got = {(r.request_id, r.line_no, r.text) for r in served.collect()}

    def lines(report, target):
        return {(r.line_no, r.text) for r in report.where(F.col("target") == target).collect()}

    expected = set()
    for rid, target, report in [
        (1, "a", reports.outage_report(log, 1)), (2, "a", reports.coarse_report(log, 3, "hour")),
        (3, "a", reports.coarse_report(log, 2, "day")), (4, "b", reports.outage_report(log, 3)),
        (5, "a", reports.outage_report(log, 1)), (7, "b", reports.coarse_report(log, 9, "day")),
    ]:
        expected |= {(rid, n, t) for n, t in lines(report, target)}
    assert got == expected


def test_spelling_suggestions_match_python_casefold(spark, small_dir):
    log = probe_log(spark, small_dir)
    reqs = report_requests(spark, small_dir)
    got = {tuple(r) for r in request_plans.request_target_mismatches(spark, small_dir).collect()}
    targets = {r.target for r in log.select("target").distinct().collect()}
    expected = set()
    for r in reqs.collect():
        if r.target in targets:
            continue
        hits = sorted(t for t in targets if t.strip().casefold() == r.target.strip().casefold())
        if hits:
            expected.add((r.request_id, r.target, hits[0], len(hits)))
    assert got == expected


def test_spelling_suggestions_fold_unicode(spark):
    # made-up target names that differ only in case folding and surrounding space
    log = log_df(spark, [("straße.example", 1, "x"), ("STRASSE.example", 1, "y")])
    reqs = request_df(spark, [(1, " Strasse.EXAMPLE\t", None, None), (2, "straße.example", None, None)])
    got = {tuple(r) for r in requests.target_suggestions(reqs, log).collect()}
    assert got == {(1, " Strasse.EXAMPLE\t", "STRASSE.example", 2)}
