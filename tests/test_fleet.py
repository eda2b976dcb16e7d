"""Overlap pairs and incidents against brute force on hand-made outages."""

from __future__ import annotations

import itertools
import random

from probe_analytics.operators import fleet

SCHEMA = "target string, run_id bigint, start_ts string, end_ts string, fails bigint, is_open boolean"


def stamp(minute: int) -> str:
    day, rest = divmod(minute, 24 * 60)
    return f"2026-03-{2 + day:02d} {rest // 60:02d}:{rest % 60:02d}:00"


def outages(seed: int = 3):
    rnd = random.Random(seed)
    rows = []
    for t in range(12):
        for run in range(6):
            start = rnd.choice([0, 30, 59, 60, 61, 600, rnd.randrange(0, 3000)])
            length = rnd.choice([0, 1, 5, 59, 60, 240, 2000])
            rows.append((f"t{t:02d}", run, stamp(start), stamp(start + length), 3, False))
    # open and unstamped outages take no part; a reversed one neither
    rows += [("t00", 90, stamp(10), None, 3, True), ("t01", 91, None, stamp(10), 3, False),
             ("t02", 92, stamp(50), stamp(40), 3, False)]
    return rows


def closed(rows):
    return [r for r in rows if r[2] is not None and r[3] is not None and r[2] <= r[3]]


def test_overlap_pairs_equal_brute_force(spark):
    rows = outages()
    nodes = closed(rows)
    expected = {}
    for a, b in itertools.combinations(nodes, 2):
        if a[0] == b[0] or not (a[2] <= b[3] and b[2] <= a[3]):
            continue
        key = tuple(sorted((a[0], b[0])))
        count, first = expected.get(key, (0, None))
        later = max(a[2], b[2])
        expected[key] = (count + 1, later if first is None else min(first, later))
    got = {(r.target_a, r.target_b): (r.overlaps, r.first_overlap)
           for r in fleet.co_outage_pairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected


def test_incidents_equal_connected_components(spark):
    rows = outages(5)
    nodes = closed(rows)
    parent = list(range(len(nodes)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(nodes)), 2):
        if nodes[i][2] <= nodes[j][3] and nodes[j][2] <= nodes[i][3]:
            parent[find(i)] = find(j)
    groups = {}
    for i, n in enumerate(nodes):
        groups.setdefault(find(i), []).append(n)
    expected = set()
    for members in groups.values():
        start, end = min(m[2] for m in members), max(m[3] for m in members)
        for m in members:
            expected.add((m[0], m[1], start, end, len(members), len({x[0] for x in members})))
    got = {tuple(r) for r in fleet.incident_clusters(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected
