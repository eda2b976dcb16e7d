"""Report requests: option checks as the command line makes them, target spelling
suggestions, and serving every valid request from one pass over the log.

All requests are answered together: failure runs are detected once for all targets at
threshold one (run numbering does not depend on the threshold), then each request keeps
the runs of its target that reach its own threshold.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import outage_line
from .periods import GRANULARITIES, UNKNOWN_PERIOD, hourly_availability
from .reports import summary_lines
from ..sources.sinks import cut_lineage
from .scan import number_within

DEFAULT_MIN_FAILS = 3
MODE_LIST = "list"


def check_options(requests: DataFrame) -> DataFrame:
    """Check what can be told of a request without any log: its threshold and granularity.

    Output: request_id, target, min_fails_used, mode, reason (NULL when the options are right).
    """
    mode = F.when(F.col("coarse").isNull(), F.lit(MODE_LIST)).when(F.col("coarse").isin(*GRANULARITIES), F.col("coarse"))
    used = F.coalesce(F.col("min_fails"), F.lit(DEFAULT_MIN_FAILS)).cast("long")
    options = requests.select("request_id", "target", used.alias("min_fails_used"), mode.alias("mode"))
    reason = F.when(F.col("min_fails_used") < 1, F.lit("min_fails")).when(F.col("mode").isNull(), F.lit("granularity"))
    return options.withColumn("reason", reason)


def check_targets(options: DataFrame, log_targets: DataFrame) -> DataFrame:
    """Add to `check_options` whether the target has a log.

    Output: request_id, target, min_fails_used, mode, reason, is_valid.
    """
    known = log_targets.select(F.col("target").alias("_known")).distinct()
    reason = F.coalesce("reason", F.when(F.col("_known").isNull(), F.lit("no_log")))
    return options.join(known, F.col("target") == F.col("_known"), "left").select(
        "request_id", "target", "min_fails_used", "mode", reason.alias("reason"), reason.isNull().alias("is_valid")
    )


def check_requests(requests: DataFrame, log_targets: DataFrame) -> DataFrame:
    """Check each request's options; `reason` names the first problem, NULL when it can run.

    Output: request_id, target, min_fails_used, mode, reason, is_valid.
    """
    return check_targets(check_options(requests), log_targets)


WINDOW_BOUND = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
DAY_LENGTH = 10


def check_windows(requests: DataFrame) -> DataFrame:
    """Check the threshold and the window of each request, without any log.

    A bound is right when it is missing or has the shape of a day or of a day and time. Output:
    request_id, target, min_fails, from_ts, to_ts, is_valid.
    """
    used = F.coalesce(F.col("min_fails"), F.lit(DEFAULT_MIN_FAILS)).cast("long")
    shaped = [F.coalesce(F.col(c).rlike(WINDOW_BOUND), F.lit(True)) for c in ("from_ts", "to_ts")]
    options = requests.select("request_id", "target", used.alias("min_fails"), "from_ts", "to_ts")
    return options.withColumn("is_valid", (F.col("min_fails") >= 1) & shaped[0] & shaped[1])


def serve_windows(checked: DataFrame, runs: DataFrame, log_targets: DataFrame) -> DataFrame:
    """The outages that started in each request's window, as report lines.

    `checked` is the result of `check_windows`, `runs` are failure runs at threshold one over
    whole logs. Equal requests are worked out once. Requests meet the runs of those days only that
    their window touches. Output: request_id, line_no, status (`reported`, `empty` or `rejected`),
    text; requests without lines have line 0.
    """
    known = log_targets.select("target").distinct()
    options = ["target", "min_fails", "from_ts", "to_ts"]
    valid = checked.where("is_valid").join(known, "target", "left_semi")
    same = [F.col(f"asked.{c}").eqNullSafe(F.col(f"report.{c}")) for c in options]
    reports = cut_lineage(valid.groupBy(*options).agg(F.min("request_id").alias("report_id")))
    runs = cut_lineage(runs.where("start_ts IS NOT NULL").withColumn("day", F.substring("start_ts", 1, DAY_LENGTH)))
    days = runs.select("day").distinct()  # as many as the logs have days
    from_day, to_day = F.substring("from_ts", 1, DAY_LENGTH), F.substring("to_ts", 1, DAY_LENGTH)
    touched = (F.col("from_ts").isNull() | (F.col("day") >= from_day)) & (F.col("to_ts").isNull() | (F.col("day") <= to_day))
    inside = "fails >= min_fails AND (from_ts IS NULL OR start_ts >= from_ts) AND (to_ts IS NULL OR start_ts < to_ts)"
    found = reports.join(F.broadcast(days), touched).join(runs, ["target", "day"]).where(inside)
    lines = number_within(found.select("report_id", "run_id", "start_ts", "end_ts", "fails"), "report_id", "run_id")
    lines = lines.select("report_id", "line_no", outage_line("start_ts", "end_ts", "fails").alias("text"))
    asked = valid.alias("asked").join(reports.alias("report"), same[0] & same[1] & same[2] & same[3]).select("request_id", "report_id")
    answered = asked.join(lines, "report_id", "left").select(
        "request_id", F.coalesce("line_no", F.lit(0)).cast("bigint").alias("line_no"), F.when(F.col("line_no").isNull(), "empty").otherwise("reported").alias("status"), "text"
    )
    others = checked.join(valid, "request_id", "left_anti")
    return answered.unionByName(others.select("request_id", F.lit(0).cast("bigint").alias("line_no"), F.lit("rejected").alias("status"), F.lit(None).cast("string").alias("text")))


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """Target spelling normal form: surrounding white space removed, full Unicode case folding."""
    return names.map(lambda s: None if s is None else s.strip().casefold())


def target_suggestions(requests: DataFrame, log_targets: DataFrame) -> DataFrame:
    """Requests naming no logged target exactly but matching one after trimming and case folding.

    The fold runs once per distinct name on each side. Output: request_id, requested,
    suggested, candidates.
    """
    targets = log_targets.select("target").distinct()
    exact = targets.select(F.col("target").alias("_t"))
    unmatched = requests.join(exact, requests["target"] == exact["_t"], "left_anti")
    names = unmatched.select(F.col("target").alias("requested")).distinct().withColumn("fold", folded("requested"))
    keys = targets.withColumn("fold", folded("target"))
    matches = names.join(keys, "fold").groupBy("requested").agg(
        F.min("target").alias("suggested"), F.count_distinct("target").alias("candidates")
    )
    return unmatched.join(matches, unmatched["target"] == matches["requested"]).select(
        "request_id", "requested", "suggested", "candidates"
    )


def serve_requests(checked: DataFrame, runs: DataFrame, totals: DataFrame) -> DataFrame:
    """Report lines for every valid request: its outage list or its hourly or daily summary.

    `checked` is the output of `check_requests`; `runs` are failure runs of all targets at
    threshold one; `totals` are availability totals per target (for the total line).
    Output: request_id, line_no, text.
    """
    valid = checked.where(F.col("is_valid")).select("request_id", "target", "min_fails_used", "mode")
    kept = cut_lineage(valid.join(runs, "target").where(F.col("fails") >= F.col("min_fails_used")))

    listed = number_within(kept.where(F.col("mode") == F.lit(MODE_LIST)), "request_id", "run_id").select(
        "request_id", "line_no", outage_line("start_ts", "end_ts", "fails").alias("text")
    )

    coarse = kept.where(F.col("mode").isin(*GRANULARITIES)).withColumn(
        "period",
        F.coalesce(
            F.when(F.col("mode") == F.lit("hour"), F.substring("start_ts", 1, 13)).otherwise(
                F.substring("start_ts", 1, 10)
            ),
            F.lit(UNKNOWN_PERIOD),
        ),
    )
    buckets = coarse.groupBy("request_id", "mode", "period").agg(
        F.count(F.lit(1)).alias("outages"),
        F.sum("fails").alias("total_fails"),
        F.min("run_id").alias("first_run_id"),
    ).withColumn(
        "availability_pct", F.when(F.col("mode") == F.lit("hour"), hourly_availability())
    )
    coarse_requests = valid.where(F.col("mode").isin(*GRANULARITIES))
    request_totals = coarse_requests.join(totals, "target").drop("target")
    summaries = summary_lines(
        buckets.withColumnRenamed("request_id", "target"),
        request_totals.withColumnRenamed("request_id", "target"),
    ).withColumnRenamed("target", "request_id")
    return listed.unionByName(summaries)
