"""Results don't depend on how lines arrive: in which order, in how many batches, how often."""

from __future__ import annotations

import datetime
import random

import pytest

from logs import MESSAGES, log_df, log_rows
from probe_analytics.operators import availability, reports, runs
from probe_analytics.plans import ingest, logs, outages, streams
from probe_analytics.sources.ingest import LOG_SCHEMA, ingest_output, read_log
from probe_analytics.streaming import outages as live

RAW_SCHEMA = "target string, seq bigint, received_at timestamp_ntz, message string"


def raw_row(seq: int, kind: str, target: str = "gate"):
    return target, seq, datetime.datetime(2031, 9, 3, 12, 0, 0) + datetime.timedelta(seconds=seq), MESSAGES[kind] + "\n"


def test_stream_of_shuffled_files_with_copies_equals_the_batch_result(spark, tmp_path):
    pick = random.Random(4)
    rows = [r for t in ("a", "b") for r in log_rows(t, " ".join(f"{pick.choice('SFFHN')}@0{h}:00:{s:02d}" for h in range(3) for s in range(40)))]
    rows += rows[::7]
    pick.shuffle(rows)
    for part in range(4):
        spark.createDataFrame(rows[part::4], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/probe_log.parquet")
    lines = streams.stream_table(spark, str(tmp_path), "probe_log", LOG_SCHEMA, max_files_per_trigger=1)
    for _ in range(2):  # the second run finds nothing new
        live.keep_flags(lines, f"{tmp_path}/flags", f"{tmp_path}/state").awaitTermination()
    flags, log = live.stored_flags(spark, f"{tmp_path}/flags"), log_df(spark, rows)
    assert {*live.totals_so_far(flags).collect()} == {*availability.availability_totals(log).collect()}
    assert {*live.hourly_report_so_far(flags).collect()} == {*reports.coarse_report(log, 3, "hour").collect()}


def test_outage_views_do_not_depend_on_files_and_their_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "MAX_BYTES_PER_TRIGGER", 1)  # a micro-batch for each file
    pick = random.Random(6)
    rows = [r for t in ("a", "b") for r in log_rows(t, " ".join(f"{pick.choice('SFFFHN')}@0{h}:00:{s:02d}" for h in range(3) for s in range(40)) + " F@04:00:00" * 3)]
    raw = [raw_row(n, pick.choice("SFFFH"), t) for t in ("a", "new") for n in range(1000, 1040)]
    for table, part, schema in (("probe_log", rows + rows[::7], LOG_SCHEMA), ("probe_output", raw + raw[::5], RAW_SCHEMA)):
        pick.shuffle(part)
        for n in range(3):
            spark.createDataFrame(part[n::3], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
    folder = str(tmp_path)
    found = {*outages.detect_outages(spark, folder).collect()}
    assert {*streams.stream_outages(spark, folder).collect()} == found
    assert {(r.target, r.run_id, r.start_ts) for r in streams.stream_outage_alerts(spark, folder).collect()} == {(r.target, r.run_id, r.start_ts) for r in found}
    assert {(r.target, r.run_id, r.fails) for r in streams.stream_open_outages(spark, folder).collect()} == {(r.target, r.run_id, r.fails) for r in found if r.is_open}
    assert sum(r.outages for r in streams.stream_hourly_periods(spark, folder).collect()) == len(found)
    assert {*streams.stream_refresh_outages(spark, folder).collect()} == {*ingest.refresh_outages_table(spark, folder).collect()}


def test_a_replayed_batch_is_appended_and_echoed_whole_and_once(spark, tmp_path):
    raw = spark.createDataFrame([raw_row(1, "S"), raw_row(2, "F"), ("gate", 3, None, "lost stamp")], RAW_SCHEMA)
    for _ in range(2):
        ingest_output(raw, [], f"{tmp_path}/log", f"{tmp_path}/echo", f"{tmp_path}/bad", "overwrite", batch="7")
    ingest_output(raw, [], f"{tmp_path}/log", f"{tmp_path}/echo8", f"{tmp_path}/bad8", "overwrite", batch="8")
    log = sorted(tuple(r) for r in read_log(spark, [f"{tmp_path}/log"]).collect())
    assert [r[1] for r in log] == [1, 2]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/echo").collect()) == log
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 1
    assert spark.read.schema(LOG_SCHEMA).parquet(f"{tmp_path}/echo8").count() == 0


def test_refresh_with_late_lines_and_a_repeated_run(spark, tmp_path):
    base = f"{tmp_path}/stored"
    old = log_rows("gate", "S@11:00:00 F@11:00:01 F@11:00:02 S@11:00:09 F@11:10:00", first_seq=10, step=10)
    log_df(spark, old + log_rows("quiet", "F@11:00:00 F@11:00:01")).write.parquet(base)
    # a third loss of the first run arrives late; the other target's outage is completed in time
    raw = spark.createDataFrame([raw_row(35, "H"), raw_row(60, "F"), raw_row(61, "U"), raw_row(3, "F", "quiet")], RAW_SCHEMA)
    table, state = ingest.build_outage_table(spark, [base], str(tmp_path))
    for _ in range(2):
        found, _ = ingest.refresh_outages(spark, [base], raw, str(tmp_path), table, state, 1)
    expected = runs.detect_outages(read_log(spark, [base, f"{tmp_path}/log"])).collect()
    assert {*found.collect()} == {*expected} and len(expected) == 3


@pytest.mark.parametrize("job", [outages.fill_timestamps, logs.hourly_probe_counts, logs.daily_availability, logs.timestamp_regressions])
def test_the_log_is_read_once(spark, small_dir, job):
    result = job(spark, small_dir)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1
