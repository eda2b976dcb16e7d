"""Helpers that build small probe logs for tests from compact token strings.

A token is one line: `S` a reply, `F` no answer, `H` host unreachable, `U` network
unreachable, `N` the ping banner, `B` a reply that also reports host unreachable. `F@10:00:02`
adds the stamp `[2031-09-03 10:00:02] `; a token without `@` has no stamp.
"""

from __future__ import annotations

import random

MESSAGES = {
    "S": "64 bytes from 8.8.8.8: icmp_seq=1",
    "F": "no answer yet for icmp_seq=2",
    "H": "Destination Host Unreachable",
    "U": "Network is unreachable",
    "N": "PING 8.8.8.8 (8.8.8.8) 56(84) bytes of data.",
    "B": "92 bytes from 10.0.0.1: Destination Host Unreachable",
}
DAY = "2031-09-03"


def line_of(token: str) -> str:
    kind, _, clock = token.partition("@")
    message = MESSAGES[kind]
    return f"[{DAY} {clock}] {message}" if clock else message


def log_rows(target: str, tokens: str, first_seq: int = 1, step: int = 1) -> list[tuple]:
    return [(target, first_seq + i * step, line_of(t)) for i, t in enumerate(tokens.split())]


def log_df(spark, rows: list[tuple], shuffle_seed: int | None = 7):
    rows = list(rows)
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(rows)
    return spark.createDataFrame(rows, "target string, seq bigint, line string")
