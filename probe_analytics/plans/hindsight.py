"""Jobs that look back on outages and losses to judge the present.

Each job takes a SparkSession and the folder of stored tables. `*_SQL` constants state the same
results in plain SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import hindsight, watched
from ..operators.runs import failure_runs, runs_and_line_counts
from ..sources.tables import probe_log, report_requests
from .sql import RUNS_CTE, with_ctes


def outage_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely a failure that has cost so many probes is to go on: whether to wait or to act."""
    return hindsight.outage_survival(failure_runs(probe_log(spark, base_dir)))


SURVIVAL_SQL = with_ctes(RUNS_CTE) + """,
steps AS (
  SELECT fails AS lost_probes, (SELECT count(*) FROM runs r WHERE r.fails >= e.fails)::BIGINT AS at_risk, count(*)::BIGINT AS ended
  FROM runs e WHERE NOT is_open GROUP BY fails
)
SELECT lost_probes, at_risk, ended, product(1 - ended / at_risk) OVER (ORDER BY lost_probes) AS survival FROM steps"""


def down_at_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each report request, whether its target was down just then, and the outage that likely prompted it."""
    requests = report_requests(spark, base_dir)
    log = probe_log(spark, base_dir).join(requests.select("target").distinct(), "target", "left_semi")
    runs, counts = runs_and_line_counts(log)
    return hindsight.down_at_request(requests, runs.where("fails >= 3"), counts)


DOWN_AT_REQUEST_SQL = with_ctes(RUNS_CTE) + r""",
timed AS (
  SELECT *, try_strptime(start_ts, '%Y-%m-%d %H:%M:%S') AS s, try_strptime(end_ts, '%Y-%m-%d %H:%M:%S') AS e FROM outages
),
latest AS (
  SELECT q.request_id, q.requested_at, t.* FROM report_requests q JOIN timed t ON t.target = q.target AND t.s <= q.requested_at
  WHERE t.e IS NOT NULL OR t.end_ts IS NULL
  QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY t.s DESC, t.run_id DESC) = 1
)
SELECT q.request_id, CASE WHEN l.request_id IS NULL THEN CASE WHEN q.target IN (SELECT target FROM probe_log) THEN 'no outage' ELSE 'no log' END
  WHEN l.e IS NULL OR l.e > q.requested_at THEN 'down' ELSE 'up' END AS state, l.run_id, l.start_ts, l.end_ts, l.fails
FROM report_requests q LEFT JOIN latest l ON l.request_id = q.request_id"""


def loss_rate_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Since when each connection has been worse or better than before."""
    return hindsight.loss_rate_change_points(probe_log(spark, base_dir))


CHANGE_POINTS_SQL = with_ctes(RUNS_CTE) + """,
probes AS (
  SELECT target, seq, effective_ts, row_number() OVER w - 1 AS k, count(*) FILTER (WHERE is_failure) OVER w - is_failure::INT AS l,
    count(*) OVER (PARTITION BY target) AS n, count(*) FILTER (WHERE is_failure) OVER (PARTITION BY target) AS lost
  FROM filled WHERE status <> 'other' WINDOW w AS (PARTITION BY target ORDER BY seq)
)
SELECT target, n::BIGINT AS probes, seq AS change_seq, effective_ts AS change_ts, 100 * l / k AS lost_pct_before, 100 * (lost - l) / (n - k) AS lost_pct_after
FROM probes WHERE k > 0 AND lost > 0 AND lost < n
QUALIFY row_number() OVER (PARTITION BY target ORDER BY abs(n * l - k * lost) DESC, k) = 1"""


def watched_time_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each target was up, down and not watched at all on each day."""
    return watched.watched_time_by_day(probe_log(spark, base_dir))


WATCHED_TIME_SQL = with_ctes(RUNS_CTE) + """,
ends AS (
  SELECT target, run_id, min(seq) FILTER (WHERE is_failure) AS first_lost FROM filled JOIN outages USING (target, run_id) GROUP BY ALL
),
marks AS (
  SELECT target, seq, run_id, recovery, try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS t FROM filled
  WHERE try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND substr(ts, 18, 2) < '60'
),
spans AS (
  SELECT *, date_diff('second', t, lead(t) OVER (PARTITION BY target ORDER BY seq)) AS n FROM marks
),
seconds AS (
  SELECT target, t + to_seconds(unnest(range(n))) AS s, coalesce(seq >= first_lost AND NOT recovery, false) AS down
  FROM spans LEFT JOIN ends USING (target, run_id) WHERE n BETWEEN 1 AND 60
),
states AS (SELECT target, s, bool_or(down) AS down FROM seconds GROUP BY target, s)
SELECT target, strftime(s, '%Y-%m-%d') AS day, count(*) FILTER (WHERE NOT down)::BIGINT AS up_seconds,
  count(*) FILTER (WHERE down)::BIGINT AS down_seconds, 86400 - count(*)::BIGINT AS unwatched_seconds
FROM states GROUP BY 1, 2"""
