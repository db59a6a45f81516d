"""Bucketed previous-event and session operators against a plain Python walk."""

from __future__ import annotations

import random

from shelfscan.operators.sequences import sessions, with_previous


def _events(seed: int) -> list[tuple[str, int]]:
    rnd = random.Random(seed)
    out = []
    for user in ("hot", "a", "b", "c"):
        t = 1_600_000_000_000
        n = 400 if user == "hot" else 30
        for _ in range(n):
            t += rnd.choice([0, 0, 60_000, 1_700_000, 1_800_000, 1_800_001, 7_200_000, 90_000_000])
            out.append((user, t))
    rnd.shuffle(out)
    return out


def _walk(events, gap):
    by_user = {}
    for u, t in events:
        by_user.setdefault(u, []).append(t)
    prev, sess = {}, set()
    for u, ts in by_user.items():
        ts.sort()
        start = end = ts[0]
        n = 1
        prev[(u, ts[0])] = None
        for a, b in zip(ts, ts[1:]):
            if b - end > gap:
                sess.add((u, start, end, n))
                start, n = b, 0
            end = b
            n += 1
        sess.add((u, start, end, n))
        gaps = [b - a for a, b in zip(ts, ts[1:])]
        prev[u] = max(gaps) if gaps else 0
    return prev, sess


def test_sessions_match_walk(spark):
    events = _events(1)
    df = spark.createDataFrame(events, "userId string, ts long")
    got = {tuple(r) for r in sessions(df, "userId", "ts", 1_800_000).collect()}
    _, want = _walk(events, 1_800_000)
    assert got == want


def test_previous_gives_largest_gap(spark):
    events = _events(2)
    df = spark.createDataFrame(events, "userId string, ts long")
    p = with_previous(df, "userId", "ts", "prev")
    rows = p.collect()
    gaps = {}
    for r in rows:
        if r.prev is not None:
            gaps[r.userId] = max(gaps.get(r.userId, 0), r.ts - r.prev)
    want, _ = _walk(events, 0)
    assert gaps == {u: want[u] for u in gaps}
    assert sum(1 for r in rows if r.prev is None) == 4
