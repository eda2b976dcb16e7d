"""Column expressions that read one raw probe log line.

A log line is normally ``[YYYY-MM-DD HH:MM:SS] `` followed by one line of ping output.
The expressions here are pure JVM-side column functions, so they run inside whole-stage
code generation right next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading bracketed stamp of a log line. Only the shape is checked; `(?U)` gives `\d`
# the Unicode meaning of "decimal digit".
STAMP_PATTERN = r"(?U)^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\]"

# Phrases that report a lost probe, matched anywhere in the line in any letter case.
FAILURE_PHRASES = (
    "no answer yet",
    "Destination Host Unreachable",
    "Network is unreachable",
    "No route to host",
)
FAILURE_PATTERN = "(?iU)" + "|".join(FAILURE_PHRASES)

# Lower-case fragments, one per phrase, made only of letters that no other Unicode
# character matches case-insensitively. Any line the failure pattern matches contains one
# of them after `lower`, so a cheap substring test can skip the regex on all other lines.
FAILURE_HINTS = ("er yet", "unreachable", "unreachable", "route to ho")

# A received reply: a decimal digit directly followed by " bytes from", case exact.
SUCCESS_PATTERN = r"(?U)\d bytes from"

# The banner ping prints when a monitor (re)starts.
BANNER_PREFIX = "PING "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(line: str | Column = "line") -> Column:
    """A NULL line reads as the empty string."""
    return F.coalesce(_col(line), F.lit(""))


def leading_stamp(line: str | Column = "line") -> Column:
    """The 19 characters between the leading brackets, or NULL when the line has no stamp."""
    return F.nullif(F.regexp_extract(text_or_empty(line), STAMP_PATTERN, 1), F.lit(""))


def _any_hint(text: Column, hints) -> Column:
    lowered = F.lower(text)
    hit = None
    for h in dict.fromkeys(hints):
        test = F.contains(lowered, F.lit(h))
        hit = test if hit is None else hit | test
    return hit


def is_failure(line: str | Column = "line") -> Column:
    """True when the line reports a lost probe."""
    text = text_or_empty(line)
    return _any_hint(text, FAILURE_HINTS) & text.rlike(FAILURE_PATTERN)


def is_success(line: str | Column = "line") -> Column:
    """True when the line reports a received reply."""
    text = text_or_empty(line)
    at = F.instr(text, " bytes from")
    # Usual case: the first " bytes from" follows an ASCII digit. Otherwise the full
    # pattern decides (later occurrences, other decimal digits).
    ascii_digit_before = F.substring(text, at - 1, 1).between(F.lit("0"), F.lit("9")) & (at > 1)
    return (at > 0) & (ascii_digit_before | text.rlike(SUCCESS_PATTERN))


def has_phrase(phrase: str, line: str | Column = "line") -> Column:
    """True when the line holds one failure phrase, in any letter case."""
    return text_or_empty(line).rlike("(?iU)" + phrase)


def status(failure: str | Column = "is_failure", success: str | Column = "is_success") -> Column:
    """`failure` wins over `success`; a line that is neither is `other`."""
    return (
        F.when(_col(failure), F.lit("failure"))
        .when(_col(success), F.lit("success"))
        .otherwise(F.lit("other"))
    )


def is_banner(line: str | Column = "line", stamp: str | Column = "ts") -> Column:
    """True when the ping output, after a leading `[stamp] ` if there is a stamp, starts a session."""
    text = text_or_empty(line)
    prefix = F.when(
        _col(stamp).isNull(), F.lit(BANNER_PREFIX)
    ).otherwise(F.concat(F.lit("["), _col(stamp), F.lit("] " + BANNER_PREFIX)))
    return F.startswith(text, prefix)
