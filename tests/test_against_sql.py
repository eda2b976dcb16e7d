"""Every log query against a plain-SQL statement of the same result, run by DuckDB.

The SQL uses whole-target windows in one process; the Spark jobs use chunked scans,
partial aggregation and bucketed joins, so agreement on the small and the odd tables
(NULLs, repeated rows, repeated keys) checks the distributed plans.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from probe_analytics.plans import archive, fleet, hindsight, ingest, logs, outages, requests, retention, streams

PAIRS = [
    (outages.parse_log_lines, outages.PARSED_LINES_SQL),
    (outages.fill_timestamps, outages.FILLED_STAMPS_SQL),
    (outages.detect_outages, outages.OUTAGES_SQL),
    (outages.detect_outages_min1, outages.FAILURE_RUNS_SQL),
    (outages.outages_by_hour, outages.HOURLY_BUCKETS_SQL),
    (outages.outages_by_day, outages.DAILY_BUCKETS_SQL),
    (outages.availability_totals, outages.AVAILABILITY_TOTALS_SQL),
    (outages.outage_report, outages.OUTAGE_REPORT_SQL),
    (outages.coarse_report_hour, outages.HOURLY_SUMMARY_SQL),
    (outages.coarse_report_day, outages.DAILY_SUMMARY_SQL),
    (outages.single_target_report, outages.BUSIEST_TARGET_SUMMARY_SQL),
    (fleet.outage_durations, fleet.OUTAGE_DURATIONS_SQL),
    (fleet.outage_duration_stats, fleet.DURATION_STATS_SQL),
    (fleet.fleet_daily_summary, fleet.FLEET_DAILY_SQL),
    (fleet.fleet_outage_starts_by_hour, fleet.FLEET_HOURLY_SQL),
    (fleet.outage_hour_of_day_profile, fleet.HOUR_OF_DAY_SQL),
    (fleet.longest_outages_top20, fleet.LONGEST_TOP_SQL),
    (fleet.longest_outage_per_target, fleet.LONGEST_PER_TARGET_SQL),
    (fleet.open_outages, fleet.OPEN_OUTAGES_SQL),
    (fleet.worst_availability_top20, fleet.WORST_AVAILABILITY_SQL),
    (fleet.uptime_tiers, fleet.UPTIME_TIERS_SQL),
    (fleet.outage_threshold_sweep, fleet.THRESHOLD_SWEEP_SQL),
    (fleet.flapping_targets, fleet.FLAPPING_SQL),
    (fleet.co_outage_pairs, fleet.CO_OUTAGE_PAIRS_SQL),
    (fleet.incident_clusters, fleet.INCIDENTS_SQL),
    (fleet.anomalous_loss_hours, fleet.ANOMALOUS_HOURS_SQL),
    (fleet.time_between_outages, fleet.TIME_BETWEEN_SQL),
    (fleet.targets_down_over_time, fleet.TARGETS_DOWN_SQL),
    (hindsight.outage_survival, hindsight.SURVIVAL_SQL),
    (hindsight.down_at_request, hindsight.DOWN_AT_REQUEST_SQL),
    (hindsight.loss_rate_change_points, hindsight.CHANGE_POINTS_SQL),
    (logs.log_quality_profile, logs.LOG_QUALITY_SQL),
    (logs.round_trip_times_by_hour, logs.ROUND_TRIPS_SQL),
    (logs.unrecognised_message_patterns, logs.MESSAGE_PATTERNS_SQL),
    (logs.timestamp_regressions, logs.REGRESSIONS_SQL),
    (logs.monitor_sessions, logs.SESSIONS_SQL),
    (logs.failure_phrase_counts, logs.PHRASES_SQL),
    (logs.late_arrivals, logs.LATE_ARRIVALS_SQL),
    (logs.hourly_probe_counts, logs.HOURLY_COUNTS_SQL),
    (logs.daily_availability, logs.DAILY_AVAILABILITY_SQL),
    (logs.target_summary, logs.TARGET_SUMMARY_SQL),
    (logs.compact_probe_log, logs.COMPACT_LOG_SQL),
    (archive.archived_outage_lines, archive.ARCHIVED_LINES_SQL),
    (archive.archived_outages_by_hour, archive.ARCHIVED_HOURLY_SQL),
    (archive.archived_outages_by_day, archive.ARCHIVED_DAILY_SQL),
    (archive.archived_period_lines, archive.ARCHIVED_PERIOD_LINES_SQL),
    (archive.archived_vs_detected_outages, archive.RECONCILE_SQL),
    (archive.outage_report_window, archive.REPORT_WINDOW_SQL),
    (requests.validate_report_requests, requests.VALIDATE_REQUESTS_SQL),
    (requests.outage_report_by_request_window, requests.WINDOW_REPORTS_SQL),
    (ingest.stamp_probe_output, ingest.STAMPED_SQL),
    (ingest.refresh_outages_table, ingest.REFRESHED_OUTAGES_SQL),
    (archive.outage_history, archive.HISTORY_SQL),
    (hindsight.watched_time_by_day, hindsight.WATCHED_TIME_SQL),
    (retention.retire_old_log_lines, retention.RETIRED_SQL),
    (streams.stream_silent_monitors, streams.SILENT_MONITORS_SQL),
    (streams.stream_outages, outages.OUTAGES_SQL),
    (streams.stream_outage_alerts, streams.ALERTS_SQL),
    (streams.stream_open_outages, fleet.OPEN_OUTAGES_SQL),
    (streams.stream_availability_totals, outages.AVAILABILITY_TOTALS_SQL),
    (streams.stream_failure_phrase_counts, logs.PHRASES_SQL),
    (streams.stream_hourly_periods, outages.HOURLY_BUCKETS_SQL),
    (streams.stream_coarse_report_hour, outages.HOURLY_SUMMARY_SQL),
    (streams.stream_stamp_probe_output, ingest.STAMPED_SQL),
    (streams.stream_refresh_outages, ingest.REFRESHED_OUTAGES_SQL),
]

# The odd tables are as large as the middle scale; the core queries run there too.
ODD = {
    outages.parse_log_lines, outages.detect_outages, outages.detect_outages_min1, outages.coarse_report_hour,
    outages.coarse_report_day, outages.outage_report, fleet.co_outage_pairs, fleet.incident_clusters,
    logs.log_quality_profile, logs.monitor_sessions, logs.timestamp_regressions, logs.late_arrivals,
    archive.archived_vs_detected_outages, ingest.refresh_outages_table, streams.stream_outages,
    streams.stream_refresh_outages, fleet.targets_down_over_time, logs.round_trip_times_by_hour,
    logs.unrecognised_message_patterns, requests.outage_report_by_request_window, hindsight.down_at_request,
    hindsight.loss_rate_change_points, archive.outage_history, hindsight.watched_time_by_day,
    retention.retire_old_log_lines, streams.stream_silent_monitors,
}


@pytest.mark.parametrize("job, sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_small_tables(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job, sql", [p for p in PAIRS if p[0] in ODD], ids=[j.__name__ for j, _ in PAIRS if j in ODD])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
