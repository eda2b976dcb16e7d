"""Live outage tables after every batch, whatever the order of lines; and which files are read for it."""

from __future__ import annotations

import random

from logs import log_df, log_rows
from probe_analytics.operators import quality, runs
from probe_analytics.operators.lines import probe_flags
from probe_analytics.sources import batches
from probe_analytics.sources.ingest import LOG_SCHEMA, append_new_lines, read_log
from probe_analytics.streaming import live


def rows_of(df, *columns) -> set:
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def shuffled_batches() -> list[list[tuple]]:
    """Made-up logs dealt out over four batches: mostly in order, with late lines and copies."""
    pick = random.Random(9)
    rows = [r for t in ("a", "b", "c") for r in log_rows(t, " ".join(f"{pick.choice('SFFFHN')}@0{h}:00:{s:02d}" for h in range(4) for s in range(12)), step=3)]
    dealt = [[] for _ in range(4)]
    for row in rows:
        usual = min(3, row[1] // 40)
        dealt[pick.choice([usual] * 12 + [0, 3])].append(row)
    dealt[2] += dealt[0][::5]
    return dealt


def test_tables_are_right_after_every_batch(spark, tmp_path):
    folder, so_far, raised = str(tmp_path), [], []
    for version, batch in enumerate(shuffled_batches()):
        so_far += batch
        for _ in range(1 + version % 2):  # some batches are repeated after a failure
            live.update_outages(probe_flags(log_df(spark, batch).repartition(3)), folder, version)
        log = log_df(spark, so_far)
        expected = rows_of(runs.detect_outages(log))
        assert rows_of(live.outages_now(spark, folder)) == expected
        assert {r[:3] for r in rows_of(live.alerts_now(spark, folder))} == {r[:3] for r in expected}
        assert rows_of(live.down_now(spark, folder), "target", "run_id", "start_ts", "fails") == {(t, run, start, fails) for t, run, start, _, fails, is_open in expected if is_open}
        assert sum(r.outages for r in live.hourly_now(spark, folder).collect()) == len(expected)
        raised += [(r.target, r.alert_seq) for r in live.alerts_raised(spark, folder, version).collect()]
    assert raised and len(raised) == len(set(raised))


def test_phrase_counts_after_every_batch(spark, tmp_path):
    so_far = []
    for version, batch in enumerate(shuffled_batches()):
        so_far += batch
        for _ in range(2):
            live.update_phrases(log_df(spark, batch), str(tmp_path), version)
        assert rows_of(live.phrases_now(spark, str(tmp_path))) == rows_of(quality.failure_phrase_counts(log_df(spark, so_far)))


def test_a_stopped_stream_goes_on_where_it_was(spark, tmp_path):
    folder, source, so_far = str(tmp_path / "tables"), str(tmp_path / "lines"), []
    for batch in shuffled_batches()[:2]:
        so_far += batch
        spark.createDataFrame(batch, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        live.follow_outages(spark.readStream.schema(LOG_SCHEMA).parquet(source), folder).awaitTermination()
        assert rows_of(live.outages_now(spark, folder)) == rows_of(runs.detect_outages(log_df(spark, so_far)))


def test_no_lines(spark, tmp_path):
    live.update_outages(probe_flags(spark.createDataFrame([], LOG_SCHEMA)), str(tmp_path), 0)
    assert live.outages_now(spark, str(tmp_path)).collect() == live.down_now(spark, str(tmp_path)).collect() == []


def test_an_append_reads_only_files_that_can_hold_its_lines(spark, tmp_path, monkeypatch):
    read = []
    found = batches.files_holding
    monkeypatch.setattr(batches, "files_holding", lambda *a: read.append(found(*a)) or read[-1])
    base, log = str(tmp_path / "stored %20 log"), str(tmp_path / "log")
    log_df(spark, log_rows("a", "S F S F", first_seq=1)).coalesce(1).write.parquet(base)

    def append(target, first_seq, name):
        return append_new_lines(log_df(spark, log_rows(target, "S F S", first_seq=first_seq)).coalesce(1), [base], log, name).count()

    assert [append("a", 100, "one"), append("b", 100, "two"), append("a", 200, "three")] == [3, 3, 3]
    assert read == [[], [], []]
    assert append("a", 102, "four") == 2  # the first of them is stored
    assert len(read[-1]) == 1 and "batch=one" in read[-1][0]
    assert append("a", 4, "five") == 2
    assert len(read[-1]) == 1 and "stored" in read[-1][0]
    assert read_log(spark, [base, log]).groupBy("target", "seq").count().where("count > 1").isEmpty()
