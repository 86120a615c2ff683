"""Outages against a minute-by-minute walk over made-up incidents that overlap, touch, repeat and cross months."""

import datetime as dt
import random

import pytest

from cadence.operators.outages import outages, service_availability

BASE = dt.datetime(2026, 10, 28, tzinfo=dt.timezone.utc)
SCHEMA = "repository string, issue_number int, created_at timestamp, closed_at timestamp, state string"


def made_up(seed):
    rnd, rows = random.Random(seed), []
    for i in range(90):
        opened = BASE + dt.timedelta(hours=rnd.randint(0, 900))
        closed = rnd.choice([None, opened, opened + dt.timedelta(hours=rnd.randint(1, 12)), opened + dt.timedelta(hours=rnd.randint(1, 200) if i % 30 == 0 else 3)])
        rows.append((rnd.choice(["a/hot", "a/hot", "b/one"]), i, opened, closed, rnd.choice(["closed", "Closed ", "open"])))
    return rows + rows[:5]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_outages_equal_a_walk_by_the_hour(spark, seed):
    rows, want, down = made_up(seed), set(), {}
    for repository, _, opened, closed, state in rows:
        if state.strip().lower() == "closed" and closed and closed > opened:
            first, last = (int((t - BASE).total_seconds() // 3600) for t in (opened, closed))
            down.setdefault(repository, set()).update(range(first, last))
    for repository, hours in down.items():
        for hour in hours - {h + 1 for h in hours}:
            end = hour
            while end in hours:
                end += 1
            want.add((repository, hour, end))
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {(r.repository, *(int((t.astimezone(dt.timezone.utc) - BASE).total_seconds() // 3600) for t in (r.started_at, r.ended_at))) for r in outages(frame).collect()}
    assert got == want
    monthly = service_availability(frame).collect()
    assert sum(r.outages for r in monthly) == len(want)
    assert sum(r.downtime_hours for r in monthly) == pytest.approx(sum(map(len, down.values())))
    assert service_availability(frame.where("state = 'open'")).count() == 0
