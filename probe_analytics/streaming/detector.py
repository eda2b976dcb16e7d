"""Incremental outage detection over a stream of log lines, with constant state per target.

Lines of a target must arrive in increasing `seq` order across micro-batches (any order
inside one); a line whose seq is not above the largest seq already processed for its
target is a copy or a late line and is ignored. Per target the state is the last seq, the
number of recoveries so far (the current run id), the carried stamp, the lost count and
start of the current run, and running received and lost counts. Silence never closes a run,
so there is no timeout.

Each micro-batch of a target is handled with vectorised pandas operations (sort, forward
fill, cumulative sums); no Python loop runs per line. The detector emits event rows:

* `outage`  — a run that has at least `min_fails` failures, whenever it grew or closed;
* `alert`   — once per run, at the line that is its `min_fails`-th failure;
* `view`    — the target's current run after the batch (down when it is long enough);
* `totals`  — running received and lost line counts.

Events carry `version` (the largest seq processed so far), so the latest version of a
row is its current value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

STATE_SCHEMA = (
    "last_seq long, run_id long, current_ts string, fails long, start_ts string, ok long, lost long"
)
EVENT_SCHEMA = (
    "kind string, target string, run_id long, start_ts string, end_ts string, fails long, "
    "is_open boolean, seq long, ts string, ok long, lost long, version long"
)
EVENT_COLUMNS = [c.split()[0] for c in EVENT_SCHEMA.split(", ")]
SEED_COLUMNS = ["seed_last_seq", "seed_run_id", "seed_ts", "seed_fails", "seed_start_ts", "seed_ok", "seed_lost"]


def _initial(pdf: pd.DataFrame) -> tuple:
    """Starting state of a target never seen before: its seed from the log history if given."""
    if "seed_last_seq" in pdf.columns:
        row = pdf.iloc[0]
        if not pd.isna(row["seed_last_seq"]):
            return (
                int(row["seed_last_seq"]), int(row["seed_run_id"]),
                None if pd.isna(row["seed_ts"]) else row["seed_ts"],
                int(row["seed_fails"]), None if pd.isna(row["seed_start_ts"]) else row["seed_start_ts"],
                int(row["seed_ok"]), int(row["seed_lost"]),
            )
    return (None, 0, None, 0, None, 0, 0)


def _event(kind: str, target: str, version: int, **values) -> dict:
    row = {c: None for c in EVENT_COLUMNS}
    row.update(kind=kind, target=target, version=version, **values)
    return row


def advance(target: str, pdf: pd.DataFrame, state: tuple, min_fails: int) -> tuple[list[dict], tuple]:
    """Process one micro-batch of one target; return the events and the new state."""
    last_seq, run_id, current_ts, fails, start_ts, ok, lost = state
    pdf = pdf.sort_values("seq", kind="stable").drop_duplicates("seq")
    if last_seq is not None:
        pdf = pdf[pdf["seq"] > last_seq]
    if pdf.empty:
        return [], state
    seq = pdf["seq"].to_numpy(dtype=np.int64)
    failure = pdf["is_failure"].fillna(False).to_numpy(dtype=bool)
    success = pdf["is_success"].fillna(False).to_numpy(dtype=bool)
    recovery = success & ~failure
    stamps = pdf["ts"].astype(object).where(pdf["ts"].notna(), None)
    effective = stamps.ffill().to_numpy(dtype=object)
    if current_ts is not None:
        effective = np.where(pd.isna(effective), current_ts, effective)
    effective = np.where(pd.isna(effective), None, effective)

    rec_int = recovery.astype(np.int64)
    runs = run_id + np.cumsum(rec_int) - rec_int
    carried = np.where(runs == run_id, fails, 0)
    lines = pd.DataFrame({
        "run": runs, "f": failure, "rec": recovery, "seq": seq,
        "eff": pd.Series(effective, dtype=object),
    })
    lines["so_far"] = lines.groupby("run")["f"].cumsum().to_numpy() + carried
    version = int(seq[-1])

    per_run = lines.drop_duplicates("run", keep="last").set_index("run")[["so_far"]]
    per_run.columns = ["fails"]
    first_fail = lines[lines["f"]].drop_duplicates("run").set_index("run")["eff"]
    closing = lines[lines["rec"]].drop_duplicates("run").set_index("run")["eff"]
    per_run["start_ts"] = first_fail.reindex(per_run.index).astype(object)
    if fails > 0 and run_id in per_run.index:
        per_run.loc[run_id, "start_ts"] = start_ts
    per_run["is_open"] = ~per_run.index.isin(closing.index)
    per_run["end_ts"] = closing.reindex(per_run.index).astype(object)
    per_run = per_run.astype({"start_ts": object, "end_ts": object})
    per_run = per_run.where(per_run.notna(), None)

    events: list[dict] = []
    long_enough = per_run[per_run["fails"] >= min_fails]
    for run, row in zip(long_enough.index, long_enough.itertuples(index=False)):
        events.append(_event("outage", target, version, run_id=int(run), start_ts=row.start_ts,
                             end_ts=row.end_ts, fails=int(row.fails), is_open=bool(row.is_open)))
    crossings = lines[lines["f"] & (lines["so_far"] == min_fails)]
    for run, at_seq, at_ts in zip(crossings["run"], crossings["seq"], crossings["eff"]):
        events.append(_event("alert", target, version, run_id=int(run), start_ts=per_run.at[run, "start_ts"],
                             seq=int(at_seq), ts=at_ts))

    new_run = int(run_id + rec_int.sum())
    if recovery[-1]:
        new_fails, new_start = 0, None
    else:
        new_fails = int(per_run.at[new_run, "fails"])
        new_start = per_run.at[new_run, "start_ts"] if new_fails > 0 else None
    new_ts = effective[-1]
    ok += int(success.sum())
    lost += int(failure.sum())
    events.append(_event("view", target, version, run_id=new_run, start_ts=new_start, fails=new_fails,
                         is_open=new_fails >= min_fails, ts=new_ts))
    events.append(_event("totals", target, version, ok=ok, lost=lost))
    return events, (version, new_run, new_ts, new_fails, new_start, ok, lost)


def detector(min_fails: int):
    """The per-target function for `applyInPandasWithState`."""

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        target = key[0]
        pdf = pd.concat(list(batches), ignore_index=True)
        current = state.get if state.exists else _initial(pdf)
        events, new_state = advance(target, pdf, current, min_fails)
        state.update(new_state)
        if events:
            yield pd.DataFrame(events, columns=EVENT_COLUMNS)

    return step
