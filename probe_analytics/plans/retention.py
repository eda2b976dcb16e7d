"""Keeping a log short: old lines give way to a record from which everything goes on.

The job takes a SparkSession and the folder of stored tables. The stored log is never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.availability import counts_to_totals
from ..operators.periods import outages_by_period
from ..operators.reports import coarse_report, summary_lines
from ..operators.retirement import continue_from_record, retirement_cuts, split_log, summarise_retired
from ..sources.sinks import cut_lineage, fresh_path, write_table
from ..sources.tables import probe_log
from .sql import RUNS_CTE, with_ctes

#: Lines before the first one stamped at or after this are retired.
CUTOFF = "2026-03-09 00:00:00"


def retire_lines(log: DataFrame, cutoff: str, folder: str) -> DataFrame:
    """Write the shortened log, the outages that ended before it and the record of each target.

    They go to `log`, `outages` and `record` in `folder`. The record comes last, and only if the
    daily reports from these three equal those of the whole log: without a record, the old log
    stays in use. Returns the record.
    """
    cuts = cut_lineage(retirement_cuts(log, cutoff))
    old, kept = split_log(log, cuts)
    record, closed = summarise_retired(old, cuts)
    record = cut_lineage(record)
    kept = write_table(kept, "log", f"{folder}/log")
    closed = write_table(closed, "outages", f"{folder}/outages")
    outages, counts = continue_from_record(record, closed, kept)
    report = summary_lines(outages_by_period(outages, "day"), counts_to_totals(counts))
    both = coarse_report(log, granularity="day").join(report.withColumnRenamed("text", "again"), ["target", "line_no"], "full")
    if not both.where(~F.col("text").eqNullSafe(F.col("again"))).isEmpty():
        raise RuntimeError(f"reports from the shortened log in {folder} differ from those of the whole log; nothing is retired")
    return write_table(record, "record", f"{folder}/record")


def retire_old_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shorten the log: one record per target in place of its lines from before the cutoff."""
    return retire_lines(probe_log(spark, base_dir), CUTOFF, fresh_path(spark, "retire_old_log_lines"))


RETIRED_SQL = with_ctes(RUNS_CTE) + f""",
dated AS (
  SELECT target, seq, ts, try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND substr(ts, 18, 2) < '60' AS real FROM filled
),
cuts AS (
  SELECT target, min(seq) FILTER (WHERE real AND ts >= '{CUTOFF}') AS kept_from_seq, min(seq) FILTER (WHERE real) AS first_dated
  FROM dated GROUP BY target
),
old AS (
  SELECT f.*, c.kept_from_seq, max(CASE WHEN recovery THEN f.seq END) OVER (PARTITION BY target) AS last_recovery
  FROM filled f JOIN cuts c USING (target)
  WHERE first_dated < coalesce(kept_from_seq, first_dated + 1) AND (kept_from_seq IS NULL OR f.seq < kept_from_seq)
),
closed AS (
  SELECT target, count(*) AS outages FROM (
    SELECT target, run_id FROM old GROUP BY target, run_id HAVING count(*) FILTER (WHERE is_failure) >= 3 AND bool_or(recovery)
  ) GROUP BY target
)
SELECT o.target, any_value(kept_from_seq) AS kept_from_seq, count(*)::BIGINT AS retired_lines,
  count(*) FILTER (WHERE is_success)::BIGINT AS ok, count(*) FILTER (WHERE is_failure)::BIGINT AS lost,
  count(*) FILTER (WHERE recovery)::BIGINT AS recoveries, coalesce(any_value(c.outages), 0)::BIGINT AS outages,
  last(effective_ts ORDER BY seq) AS last_ts,
  count(*) FILTER (WHERE is_failure AND seq > coalesce(last_recovery, seq - 1))::BIGINT AS open_fails,
  arg_min(struct_pack(t := effective_ts), seq) FILTER (WHERE is_failure AND seq > coalesce(last_recovery, seq - 1)).t AS open_start
FROM old o LEFT JOIN closed c USING (target) GROUP BY o.target"""
