"""Text log files and the ingest step: exact round trips and idempotent appends."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from probe_analytics.sources import ingest
from probe_analytics.sources.logfiles import log_file_name, read_log_files

# Made-up log lines: a byte-order mark, carriage returns, empty lines and long junk.
FILES = {
    "192.0.2.1": ["﻿[2026-03-02 10:00:00] PING 192.0.2.1", "64 bytes from x\r", "", "a\rb", "x" * 5000],
    "2001:db8::1": ["[2026-03-02 10:00:01] no answer yet", "tail"],
    "ns1.bücher.example": ["one", "two", "three"],
    "odd%name:7": ["[2026-03-02 10:00:02] Network is unreachable"],
}


def write_files(folder):
    for target, lines in FILES.items():
        with open(os.path.join(folder, log_file_name(target)), "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))


def expected_rows():
    return sorted((t, i + 1, line) for t, lines in FILES.items() for i, line in enumerate(lines))


def test_log_files_round_trip_in_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    write_files(folder)
    for split in ("64", "1000", "134217728"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", split)
        try:
            got = sorted(tuple(r) for r in read_log_files(spark, folder).collect())
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert got == expected_rows(), split


def test_file_names_escape_colon_and_percent():
    assert log_file_name("2001:db8::1") == "ping-2001%3Adb8%3A%3A1.log"
    assert log_file_name("a%3Ab") == "ping-a%253Ab.log"


RAW_SCHEMA = "target string, seq bigint, received_at timestamp_ntz, message string"


def raw_rows():
    at = dt.datetime(2031, 9, 3, 10, 0, 2, 999999)
    return [
        ("t", 1, at, "no answer yet for icmp_seq=2\n"),
        ("t", 2, dt.datetime(2031, 9, 3, 10, 0, 0), ""),
        ("t", 3, at, "reply\r\n"),
        ("t", 4, at, "  spaced  \n\n"),
        ("t", 5, None, "lost clock\n"),
        ("t", 6, at, None),
        ("t", 1, at, "no answer yet for icmp_seq=2\n"),
        ("u", 1, dt.datetime(2026, 3, 8, 2, 30, 0), "Netz nicht erreichbar"),
    ]


def test_stamping_rules(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        raw = spark.createDataFrame(raw_rows(), RAW_SCHEMA)
        got = sorted(tuple(r) for r in ingest.stamp_lines(raw).dropDuplicates(["target", "seq"]).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [
        ("t", 1, "[2031-09-03 10:00:02] no answer yet for icmp_seq=2"),
        ("t", 2, "[2031-09-03 10:00:00] "),
        ("t", 3, "[2031-09-03 10:00:02] reply\r"),
        ("t", 4, "[2031-09-03 10:00:02]   spaced  \n"),
        ("u", 1, "[2026-03-08 02:30:00] Netz nicht erreichbar"),
    ]


def test_ingest_appends_once_echoes_and_quarantines(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    base = os.path.join(work, "log")
    spark.createDataFrame([("t", 1, "[2031-09-03 09:59:59] existing line")], ingest.LOG_SCHEMA).write.parquet(base)
    raw = spark.createDataFrame(raw_rows(), RAW_SCHEMA)
    paths = dict(append_to=os.path.join(work, "new"), echo_to=os.path.join(work, "echo"),
                 quarantine_to=os.path.join(work, "quarantine"), mode="overwrite", batch="first")
    ingest.ingest_output(raw, [base], **paths)
    ingest.ingest_output(raw, [base], **paths)
    log = sorted(tuple(r) for r in ingest.read_log(spark, [base, paths["append_to"]]).collect())
    assert [r[:2] for r in log] == [("t", 1), ("t", 2), ("t", 3), ("t", 4), ("u", 1)]
    assert log[0][2] == "[2031-09-03 09:59:59] existing line"
    echoed = sorted(tuple(r) for r in spark.read.parquet(paths["echo_to"]).collect())
    assert echoed == log[1:]
    held = spark.read.parquet(paths["quarantine_to"])
    assert sorted(r.reason for r in held.collect()) == ["no_message", "no_received_at"]


def test_ingest_of_nothing_stores_and_echoes_nothing(spark):
    work = tempfile.mkdtemp(prefix="ingest-empty-")
    base = os.path.join(work, "log")
    spark.createDataFrame([("t", 1, "[2031-09-03 09:59:59] existing line")], ingest.LOG_SCHEMA).write.parquet(base)
    raw = spark.createDataFrame([], RAW_SCHEMA)
    stamped = ingest.ingest_output(
        raw, [base], os.path.join(work, "new"), os.path.join(work, "echo"), os.path.join(work, "quarantine")
    )
    assert stamped.count() == 0
    assert ingest.read_log(spark, [base, os.path.join(work, "new")]).count() == 1
    assert spark.read.schema(ingest.LOG_SCHEMA).parquet(os.path.join(work, "echo")).count() == 0
