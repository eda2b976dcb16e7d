"""Column expressions that render report text.

All rendering happens in the JVM with built-in string functions, so report tables are
ordinary DataFrames that can be written in parallel, one output per target if wanted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_decimal(x: str | Column) -> Column:
    """A percentage with one decimal, rounded half to even from the exact binary value.

    `format_number` rounds the exact double with HALF_EVEN, which is what a `.1f` format
    does; `round` and `format_string('%.1f')` differ on values such as 99.25.
    """
    return F.regexp_replace(F.format_number(_col(x), 1), ",", "")


def duration_text(seconds: str | Column) -> Column:
    """Seconds as `H:MM:SS`, preceded by `1 day, ` or `N days, ` from 24 hours on."""
    s = _col(seconds)
    days = F.floor(s / 86400)
    rest = s - days * 86400
    clock = F.format_string(
        "%d:%02d:%02d", F.floor(rest / 3600), F.floor((rest % 3600) / 60), rest % 60
    )
    prefix = (
        F.when(days == 1, F.lit("1 day, "))
        .when(days > 1, F.concat(days.cast("string"), F.lit(" days, ")))
        .otherwise(F.lit(""))
    )
    return F.concat(prefix, clock)


def outage_line(start: str | Column, end: str | Column, fails: str | Column) -> Column:
    """`{start} -> {end} ({fails} packets lost)`, or `(still down, …)` when there is no end."""
    start_text = F.coalesce(_col(start), F.lit("None"))
    fails_text = _col(fails).cast("string")
    return F.when(
        _col(end).isNull(),
        F.concat(start_text, F.lit(" -> (still down, "), fails_text, F.lit(" packets lost)")),
    ).otherwise(
        F.concat(start_text, F.lit(" -> "), _col(end), F.lit(" ("), fails_text, F.lit(" packets lost)"))
    )


def period_line(
    period: str | Column, outages: str | Column, total_fails: str | Column, pct: str | Column | None
) -> Column:
    """`{period}: {n} outage[s], {lost} packets lost[, {pct}% up]`; the percentage only when not NULL."""
    n = _col(outages)
    word = F.when(n == 1, F.lit("outage")).otherwise(F.lit("outages"))
    head = F.concat(
        _col(period), F.lit(": "), n.cast("string"), F.lit(" "), word, F.lit(", "),
        _col(total_fails).cast("string"), F.lit(" packets lost"),
    )
    if pct is None:
        return head
    return F.concat(
        head,
        F.when(_col(pct).isNull(), F.lit("")).otherwise(
            F.concat(F.lit(", "), one_decimal(pct), F.lit("% up"))
        ),
    )


def total_line(ok: str | Column, lost: str | Column, pct: str | Column, downtime: str | Column) -> Column:
    """`Total: {pct}% up ({ok} ok, {lost} lost), {downtime} down`."""
    return F.concat(
        F.lit("Total: "), one_decimal(pct), F.lit("% up ("), _col(ok).cast("string"),
        F.lit(" ok, "), _col(lost).cast("string"), F.lit(" lost), "), _col(downtime), F.lit(" down"),
    )
