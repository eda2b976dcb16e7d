"""Building blocks of the plain-SQL statements that state what the log queries return.

Each query module keeps, beside its code, an SQL statement over the stored tables (as
views named `probe_log`, `probe_output`, `outage_records`, `report_requests`) that
computes the same rows the slow, obvious way: whole-target windows in one process. The
test suite runs them with DuckDB on small tables and compares. These CTEs are shared.
"""

# Distinct lines with stamp, flags and status (a NULL line reads as '').
PARSED_LINES_CTE = r"""
lines AS (
  SELECT DISTINCT target, seq, coalesce(line, '') AS line FROM probe_log
),
parsed AS (
  SELECT target, seq, line,
    nullif(regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\]', 1), '') AS ts,
    regexp_matches(line, '(?i)no answer yet|Destination Host Unreachable|Network is unreachable|No route to host') AS is_failure,
    regexp_matches(line, '\d bytes from') AS is_success
  FROM lines
),
classified AS (
  SELECT *, CASE WHEN is_failure THEN 'failure' WHEN is_success THEN 'success' ELSE 'other' END AS status,
    is_success AND NOT is_failure AS recovery
  FROM parsed
)"""

# Adds effective_ts and run_id per line, then failure runs (threshold one).
RUNS_CTE = PARSED_LINES_CTE + r""",
filled AS (
  SELECT *,
    last_value(ts IGNORE NULLS) OVER (PARTITION BY target ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS effective_ts,
    coalesce(sum(CASE WHEN recovery THEN 1 ELSE 0 END) OVER (PARTITION BY target ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS run_id
  FROM classified
),
runs AS (
  SELECT target, run_id,
    first(effective_ts ORDER BY seq) FILTER (WHERE is_failure) AS start_ts,
    max(effective_ts) FILTER (WHERE recovery) AS end_ts,
    count(*) FILTER (WHERE is_failure)::BIGINT AS fails,
    NOT coalesce(bool_or(recovery), false) AS is_open
  FROM filled GROUP BY target, run_id
  HAVING count(*) FILTER (WHERE is_failure) >= 1
),
outages AS (
  SELECT * FROM runs WHERE fails >= 3
)"""

# Availability totals per target.
TOTALS_CTE = r""",
totals AS (
  SELECT target,
    count(*) FILTER (WHERE is_success)::BIGINT AS ok,
    count(*) FILTER (WHERE is_failure)::BIGINT AS lost
  FROM classified GROUP BY target
  HAVING count(*) FILTER (WHERE is_success) + count(*) FILTER (WHERE is_failure) > 0
),
totals_text AS (
  SELECT target, ok, lost,
    ok::DOUBLE / (ok + lost)::DOUBLE * 100.0 AS availability_pct,
    lost AS downtime_seconds,
    CASE WHEN lost // 86400 = 1 THEN '1 day, '
         WHEN lost // 86400 > 1 THEN CAST(lost // 86400 AS VARCHAR) || ' days, ' ELSE '' END
      || printf('%d:%02d:%02d', (lost % 86400) // 3600, (lost % 3600) // 60, lost % 60) AS downtime
  FROM totals
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + "".join(ctes)
