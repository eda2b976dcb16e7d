"""Outage roll-ups by the hour or day an outage started in.

An outage counts wholly in its start bucket and is never split; buckets with no outage
start do not appear. Buckets are text slices of the start stamp, so a stamp of the right
shape but an impossible date still forms its own bucket, and a NULL start goes to
`unknown`. `first_run_id` keeps the order a report lists buckets in: first seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRANULARITIES = ("hour", "day")
PERIOD_LENGTH = {"hour": 13, "day": 10}
EXPECTED_PROBES_PER_HOUR = 3600
UNKNOWN_PERIOD = "unknown"


def check_granularity(granularity: str) -> str:
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {GRANULARITIES!r}, got {granularity!r}")
    return granularity


def period_of(stamp: str, granularity: str):
    """The bucket key of a stamp column: its first 13 (hour) or 10 (day) characters."""
    length = PERIOD_LENGTH[check_granularity(granularity)]
    return F.coalesce(F.substring(F.col(stamp), 1, length), F.lit(UNKNOWN_PERIOD))


def hourly_availability(total_fails: str = "total_fails", period: str = "period"):
    """`max(0, (3600 - lost) / 3600 * 100)` for 13-character hour periods, else NULL."""
    expected = float(EXPECTED_PROBES_PER_HOUR)
    pct = (F.lit(expected) - F.col(total_fails)) / F.lit(expected) * F.lit(100.0)
    return F.when(
        (F.length(F.col(period)) == 13) & (F.col(period) != F.lit(UNKNOWN_PERIOD)),
        F.greatest(F.lit(0.0), pct),
    )


def outages_by_period(
    outages: DataFrame,
    granularity: str = "hour",
    order_col: str = "run_id",
    first_col: str = "first_run_id",
) -> DataFrame:
    """Count outages and sum their lost probes per target and start bucket.

    Output: target, period, outages, total_fails, first_run_id, and for hours also
    availability_pct. Raises ValueError for a granularity other than hour or day.
    """
    check_granularity(granularity)
    periods = outages.groupBy("target", period_of("start_ts", granularity).alias("period")).agg(
        F.count(F.lit(1)).alias("outages"),
        F.sum("fails").alias("total_fails"),
        F.min(order_col).alias(first_col),
    )
    if granularity == "hour":
        periods = periods.withColumn("availability_pct", hourly_availability())
    return periods
