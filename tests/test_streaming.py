"""Streaming detection equals batch detection for any micro-batch split, across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from logs import log_rows
from probe_analytics.operators import availability, runs
from probe_analytics.sources.ingest import LOG_SCHEMA
from probe_analytics.streaming import outages as live

TOKENS = {
    "a": "S@10:00:01 F@10:00:02 F@10:00:03 F@10:00:04 S@10:00:05 F F@10:00:07 F@10:00:08 F@10:00:09 F",
    "b": "F F F S@11:00:00 N@11:00:01 U@11:00:02 U@11:00:03 B@11:00:04 U@11:00:05 S@11:00:06 S",
    "c": "S@09:00:00 F@09:00:01 S@09:00:02 F@09:00:03 F@09:00:04 S",
}


def write_parts(spark, folder, rows, parts):
    """Split each target's lines into `parts` consecutive slices, one file per slice."""
    by_part = [[] for _ in range(parts)]
    for target in sorted({r[0] for r in rows}):
        mine = sorted(r for r in rows if r[0] == target)
        size = max(1, -(-len(mine) // parts))
        for i in range(parts):
            by_part[i] += mine[i * size:(i + 1) * size]
    paths = []
    for i, part in enumerate(by_part):
        path = os.path.join(folder, f"part-{i}")
        # a repeated delivery of the slice's first line rides along in the next slice
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def run_in_steps(spark, rows, parts):
    work = tempfile.mkdtemp(prefix="stream-test-")
    staged = write_parts(spark, os.path.join(work, "staged"), rows, parts)
    source = os.path.join(work, "source")
    os.makedirs(source)
    sink, checkpoint = os.path.join(work, "events"), os.path.join(work, "checkpoint")
    for i, path in enumerate(staged):
        # each step is a fresh query on the same checkpoint: a stop and a restart
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"{i}-{name}"))
        lines = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        live.run_events(live.outage_events(lines), sink, checkpoint).awaitTermination()
    return live.read_events(spark, sink)


def all_rows():
    rows = []
    for target, tokens in TOKENS.items():
        rows += log_rows(target, tokens, first_seq=10, step=2)
    return rows


def test_stream_equals_batch_for_any_split(spark):
    rows = all_rows()
    batch_log = spark.createDataFrame(rows, LOG_SCHEMA)
    expected = {tuple(r) for r in runs.detect_outages(batch_log, 3).collect()}
    expected_totals = {tuple(r) for r in availability.availability_totals(batch_log).collect()}
    for parts in (1, 2, 5):
        events = run_in_steps(spark, rows, parts)
        assert {tuple(r) for r in live.latest_outages(events).collect()} == expected, parts
        assert {tuple(r) for r in live.running_totals(events).collect()} == expected_totals, parts


def test_alerts_once_per_outage_at_third_failure(spark):
    events = run_in_steps(spark, all_rows(), 4)
    alerts = live.alerts(events)
    raw = events.where(F.col("kind") == "alert").groupBy("target", "run_id").count()
    assert raw.where(F.col("count") > 1).count() == 0
    got = {(r.target, r.run_id, r.alert_seq) for r in alerts.collect()}
    # a: third failure of run 1 is seq 16; run 2 has its third failure at seq 24
    # b: run 0 third failure at seq 14; run 1 (U U B U) at seq 24, the B line
    assert got == {("a", 1, 16), ("a", 2, 24), ("b", 0, 14), ("b", 1, 24)}


def test_down_now_view(spark):
    events = run_in_steps(spark, all_rows(), 3)
    got = {(r.target, r.run_id, r.fails, r.last_ts) for r in live.down_now(events).collect()}
    assert got == {("a", 2, 5, "2031-09-03 10:00:09")}


def test_copies_and_late_lines_are_ignored(spark):
    rows = all_rows()
    # made-up redelivery: every line of the first slice arrives again in a later slice
    again = [r for r in rows if r[1] < 16]
    events = run_in_steps(spark, rows + again, 2)
    expected = {tuple(r) for r in runs.detect_outages(spark.createDataFrame(rows, LOG_SCHEMA), 3).collect()}
    assert {tuple(r) for r in live.latest_outages(events).collect()} == expected


def test_ingest_stream_survives_restart_without_duplicates(spark):
    import datetime as dt

    from probe_analytics.sources import ingest

    work = tempfile.mkdtemp(prefix="ingest-stream-")
    base = os.path.join(work, "log")
    spark.createDataFrame([("t", 1, "[2031-09-03 09:59:59] existing")], LOG_SCHEMA).write.parquet(base)
    at = dt.datetime(2031, 9, 3, 10, 0, 0)
    parts = [
        [("t", 2, at, "no answer yet\n"), ("t", 3, None, "x\n"), ("u", 1, at, "64 bytes from u\n")],
        # made-up redelivery of a line from the first part, plus new lines
        [("t", 2, at, "no answer yet\n"), ("t", 4, at, ""), ("u", 2, at, None)],
    ]
    source = os.path.join(work, "source")
    os.makedirs(source)
    paths = {name: os.path.join(work, name) for name in ("new", "echo", "quarantine", "checkpoint", "stamped")}
    for i, rows in enumerate(parts):
        staged = os.path.join(work, f"staged-{i}")
        spark.createDataFrame(rows, live.RAW_OUTPUT_SCHEMA).coalesce(1).write.parquet(staged)
        for name in os.listdir(staged):
            if name.endswith(".parquet"):
                os.link(os.path.join(staged, name), os.path.join(source, f"{i}-{name}"))
        raw = spark.readStream.schema(live.RAW_OUTPUT_SCHEMA).parquet(source)
        live.ingest_stream(
            raw, [base], paths["new"], paths["echo"], paths["quarantine"], paths["checkpoint"],
            stamped_to=paths["stamped"],
        ).awaitTermination()
    log = sorted(tuple(r) for r in ingest.read_log(spark, [base, paths["new"]]).collect())
    assert log == [
        ("t", 1, "[2031-09-03 09:59:59] existing"),
        ("t", 2, "[2031-09-03 10:00:00] no answer yet"),
        ("t", 4, "[2031-09-03 10:00:00] "),
        ("u", 1, "[2031-09-03 10:00:00] 64 bytes from u"),
    ]
    assert sorted(tuple(r) for r in live.stamped_lines(spark, paths["stamped"]).collect()) == log[1:]
