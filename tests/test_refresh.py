"""Continuing detection from a stored end state equals detecting over the whole log."""

from __future__ import annotations

from logs import log_df, log_rows
from probe_analytics.operators import runs
from probe_analytics.operators.lines import probe_flags
from probe_analytics.plans.ingest import upsert
from test_outage_cases import CASES


def test_continuation_equals_full_detection_at_every_cut(spark):
    full_rows = {}
    for i, (tokens, _, _, _, _) in enumerate(CASES):
        full_rows[f"t{i:02d}"] = log_rows(f"t{i:02d}", tokens, first_seq=5, step=2)
    whole = log_df(spark, [r for rows in full_rows.values() for r in rows])
    expected = {tuple(r) for r in runs.detect_outages(whole, 1).collect()}
    for cut in (0, 1, 2, 3, 5, 8):
        old = [r for rows in full_rows.values() for r in rows[:cut]]
        new = [r for rows in full_rows.values() for r in rows[cut:]]
        # made-up redelivery: the last old line of each target arrives again with the new ones
        again = [rows[cut - 1] for rows in full_rows.values() if 0 < cut <= len(rows)]
        old_df = log_df(spark, old)
        counted_runs, counts = runs.runs_and_line_counts(old_df)
        table = counted_runs.select(*runs.OUTAGE_COLUMNS)
        state = runs.state_from(counted_runs, counts)
        changes, new_state = runs.continue_detection(probe_flags(log_df(spark, new + again)), state, min_fails=1)
        got = {tuple(r) for r in upsert(table, changes, ["target", "run_id"]).collect()}
        assert got == expected, cut
        final = {r.target: (r.last_seq, r.run_id, r.open_fails) for r in new_state.collect()}
        whole_state = {
            r.target: (r.last_seq, r.run_id, r.open_fails)
            for r in runs.state_from(*runs.runs_and_line_counts(whole)).collect()
        }
        assert final == whole_state, cut
