"""Approximate figures within their stated error, against exact counts."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from probe_analytics.operators import availability, estimates, runs
from probe_analytics.operators.lines import probe_flags
from probe_analytics.plans import estimates as estimate_plans
from probe_analytics.sources.tables import probe_log


def test_run_length_quantiles_are_near_exact_positions(spark, small_dir):
    fails = defaultdict(list)
    for r in runs.failure_runs(probe_log(spark, small_dir)).collect():
        fails[r.target].append(r.fails)
    got = {r.target: r for r in estimate_plans.approx_outage_fails_quantiles(spark, small_dir).collect()}
    assert set(got) == set(fails)
    for target, values in fails.items():
        values.sort()
        n = len(values)
        assert got[target].runs == n
        slack = max(1, math.ceil(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want = math.ceil(q * n)
            window = values[max(0, want - 1 - slack): want + slack]
            assert getattr(got[target], name) in window


def test_distinct_failing_targets_within_two_percent(spark, small_dir):
    lines = runs.annotate_lines(probe_flags(probe_log(spark, small_dir)))
    exact = {
        r.day: r.n for r in lines.where(F.col("is_failure") & F.col("effective_ts").isNotNull())
        .groupBy(F.substring("effective_ts", 1, 10).alias("day")).agg(F.count_distinct("target").alias("n")).collect()
    }
    got = {r.day: r.targets_est for r in estimate_plans.approx_distinct_failing_targets_by_day(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_heavy_hitters_thresholds(spark, small_dir):
    flags = availability.distinct_flags(probe_log(spark, small_dir))
    lost = {r.target: r.lost for r in flags.groupBy("target").agg(F.sum(F.col("is_failure").cast("long")).alias("lost")).collect()}
    total = sum(lost.values())
    got = {r.target: r.lost_est for r in estimates.heavy_hitters(flags).collect()}
    for target, n in lost.items():
        if n >= 0.01 * total:
            assert target in got and abs(got[target] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert target not in got


def test_sampled_availability_is_close_on_large_targets(spark, small_dir):
    log = probe_log(spark, small_dir)
    exact = {r.target: r.availability_pct for r in availability.availability_totals(log).collect()}
    sample = estimates.sampled_availability(log, fraction=0.5).collect()
    assert sample and all(r.target in exact for r in sample)
    big = [r for r in sample if r.ok + r.lost >= 200]
    assert all(abs(r.availability_est - exact[r.target]) <= max(3 * r.margin_pct, 1.0) for r in big)


def test_forecast_scores_every_hour_and_trains_on_the_past(spark, small_dir):
    from probe_analytics.operators import forecast

    log = probe_log(spark, small_dir)
    features = forecast.hour_features(availability.hourly_probe_counts(log), runs.detect_outages(log))
    scored = forecast.forecast_next_hour(features).collect()
    assert len(scored) == features.count()
    assert all(0.0 <= r.score <= 1.0 for r in scored)
    assert all(r.label in (0.0, 1.0) for r in scored)
    trained = [r.hour for r in scored if r.in_training]
    held_out = [r.hour for r in scored if not r.in_training]
    assert trained and (not held_out or max(trained) <= min(held_out))


def test_the_forecast_goes_through_the_log_once(spark, small_dir, monkeypatch):
    monkeypatch.setattr(estimate_plans.forecast, "forecast_next_hour", lambda features: features)
    features = estimate_plans.outage_forecast_next_hour(spark, small_dir)
    assert features.inputFiles() == []
    assert features.count() > 0
