"""Ingest jobs: stamping raw monitor output into the log, and keeping an outage table
current as new lines arrive.

The stored log is never rewritten: new lines are appended as batches to a log folder under
the shared folder, and the log is the stored table plus those batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import runs as run_ops
from ..operators.availability import counts_to_totals
from ..operators.lines import probe_flags
from ..operators.periods import outages_by_period
from ..operators.reports import report_changes, summary_lines, summary_texts
from ..operators.runs import OUTAGE_COLUMNS
from ..sources.ingest import LOG_COLUMNS, LOG_SCHEMA, ingest, ingest_output, read_log
from ..sources.sinks import cut_lineage, fresh_path, write_table, write_text_reports
from ..sources.tables import PROBE_LOG, probe_output, table_path
from .sql import RUNS_CTE, with_ctes


def stamp_probe_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stamp raw output with its arrival time, append it to the log, echo and quarantine."""
    run = fresh_path(spark, "stamp_probe_output")
    return ingest_output(
        probe_output(spark, base_dir),
        [table_path(base_dir, PROBE_LOG)],
        append_to=f"{run}/log",
        echo_to=f"{run}/echo",
        quarantine_to=f"{run}/quarantine",
    )


STAMPED_CTE = r"""
stamped AS (
  SELECT DISTINCT target, seq,
    '[' || strftime(received_at, '%Y-%m-%d %H:%M:%S') || '] ' || regexp_replace(message, '\n$', '') AS line
  FROM probe_output WHERE received_at IS NOT NULL AND message IS NOT NULL
)"""
STAMPED_SQL = "WITH " + STAMPED_CTE + "\nSELECT target, seq, line FROM stamped"


def upsert(current: DataFrame, changes: DataFrame, keys: list) -> DataFrame:
    """Rows of `changes` replace rows of `current` with the same key; other rows are kept."""
    return current.join(changes.select(*keys), keys, "left_anti").unionByName(changes)


def build_outage_table(spark: SparkSession, log_paths: list, folder: str) -> tuple[DataFrame, DataFrame]:
    """Outages of a stored log and the per-target end state detection continues from, as tables."""
    runs, counts = run_ops.runs_and_line_counts(read_log(spark, log_paths))
    outages = runs.where(F.col("fails") >= 3).select(*OUTAGE_COLUMNS)
    table = write_table(outages, "outages", f"{folder}/outages/v0")
    state = write_table(run_ops.state_from(runs, counts), "state", f"{folder}/state/v0")
    return table, state


def refresh_outages(
    spark: SparkSession, log_paths: list, raw_output: DataFrame, folder: str,
    outage_table: DataFrame, state: DataFrame, version: int,
) -> tuple[DataFrame, DataFrame]:
    """Append newly stamped output to the log and upsert the outages it created or changed.

    Detection continues from the stored end state of every target, so the cost follows the new
    lines, not the history. Only a target with a line older than its end state is detected anew
    over its whole log, since such a line can join, split or renumber runs. `version` names the
    lines appended here: a run that was interrupted at any point is repeated with the same
    version and replaces what it had written.
    """
    _, appended = ingest(
        raw_output, log_paths, append_to=f"{folder}/log", echo_to=f"{folder}/echo/v{version}",
        quarantine_to=f"{folder}/quarantine/v{version}", mode="overwrite", batch=f"v{version}",
    )
    late = appended.join(state.select("target", "last_seq"), "target").where(F.col("seq") <= F.col("last_seq")).select("target").distinct()
    late = cut_lineage(late)
    on_time = appended.join(late, "target", "left_anti")
    changes, new_state = run_ops.continue_detection(probe_flags(on_time), state)
    outages = upsert(outage_table, changes, ["target", "run_id"])
    if not late.isEmpty():
        log = read_log(spark, [*log_paths, f"{folder}/log"]).join(late, "target", "left_semi")
        runs, counts = run_ops.runs_and_line_counts(log)
        again = runs.where(F.col("fails") >= 3).select(*OUTAGE_COLUMNS)
        outages = outages.join(late, "target", "left_anti").select(*OUTAGE_COLUMNS).unionByName(again)
        new_state = new_state.join(late, "target", "left_anti").unionByName(run_ops.state_from(runs, counts))
    table = write_table(outages, "outages", f"{folder}/outages/v{version}", mode="overwrite")
    new_state = write_table(new_state, "state", f"{folder}/state/v{version}", mode="overwrite")
    return table, new_state


def refresh_outages_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the outage table from the stored log, then merge new monitor output and upsert."""
    folder = fresh_path(spark, "refresh_outages_table")
    log_paths = [table_path(base_dir, PROBE_LOG)]
    table, state = build_outage_table(spark, log_paths, folder)
    table, _ = refresh_outages(spark, log_paths, probe_output(spark, base_dir), folder, table, state, 1)
    return table


def reissue_daily_reports(spark: SparkSession, log_paths: list, raw_output: DataFrame, folder: str, version: int) -> DataFrame:
    """Append newly stamped output to the log and tell which lines of the daily reports differ by it.

    Only targets with new lines are looked at, and the whole new report of each target with a
    changed line is written under `folder/reports`. A run that is repeated with its `version`
    replaces what it had written. Output: target, period, old_text, new_text.
    """
    name = f"v{version}"
    _, appended = ingest(
        raw_output, log_paths, append_to=f"{folder}/log", echo_to=f"{folder}/echo/{name}",
        quarantine_to=f"{folder}/quarantine/{name}", mode="overwrite", batch=name,
    )
    touched = cut_lineage(appended.select("target").distinct())
    earlier = spark.read.schema(LOG_SCHEMA + ", batch string").parquet(f"{folder}/log").where(F.col("batch") != name)
    old_log = read_log(spark, log_paths).unionByName(earlier.select(*LOG_COLUMNS)).join(touched, "target", "left_semi")

    def summary(log: DataFrame) -> tuple[DataFrame, DataFrame]:
        runs, counts = run_ops.runs_and_line_counts(log)
        return outages_by_period(runs.where("fails >= 3"), "day"), counts_to_totals(counts)

    old, new = summary(old_log), summary(old_log.unionByName(appended))
    changes = write_table(report_changes(summary_texts(*old), summary_texts(*new)), "changes", f"{folder}/changes/{name}", mode="overwrite")
    changed = changes.select("target").distinct()
    whole = summary_lines(*[part.join(changed, "target", "left_semi") for part in new])
    write_text_reports(whole, "target", f"{folder}/reports/{name}", mode="overwrite")
    return changes


def refresh_daily_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add new monitor output to the log and reissue the daily reports: new, changed and gone lines."""
    folder = fresh_path(spark, "refresh_daily_reports")
    return reissue_daily_reports(spark, [table_path(base_dir, PROBE_LOG)], probe_output(spark, base_dir), folder, 1)


REFRESHED_OUTAGES_SQL = with_ctes(
    RUNS_CTE.replace(
        "SELECT DISTINCT target, seq, coalesce(line, '') AS line FROM probe_log",
        "SELECT DISTINCT target, seq, coalesce(line, '') AS line FROM "
        "(SELECT target, seq, line FROM probe_log UNION ALL SELECT target, seq, line FROM stamped)",
    )
).replace("WITH ", "WITH " + STAMPED_CTE + ",", 1) + """
SELECT target, run_id, start_ts, end_ts, fails, is_open FROM outages"""
