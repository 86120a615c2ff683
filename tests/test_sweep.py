"""Sweep flags and counts against a brute-force scan of made-up rows.

Rows are generated for the test: a few keys, times on a coarse grid so that
exact window boundaries and equal times occur, and some NULL times.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cadence.operators import sweep

HOUR = 3_600_000_000
BASE = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def make_rows(seed, n_left=60, n_right=40):
    rnd = random.Random(seed)

    def t():
        if rnd.random() < 0.05:
            return None
        return BASE + dt.timedelta(minutes=30 * rnd.randint(0, 200))

    left = [(i, rnd.choice("abc"), t()) for i in range(n_left)]
    right = [(rnd.choice("abcd"), t()) for _ in range(n_right)]
    return left, right


def brute(left, right, window, backward):
    out = {}
    for i, key, tl in left:
        n = 0
        for k2, tr in right:
            if k2 != key or tl is None or tr is None:
                continue
            lo, hi = (tl - window, tl) if backward else (tl, tl + window)
            n += lo <= tr <= hi
        out[i] = n
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("bucket_hours", [24, 6, 1])
def test_flag_and_count_match_brute_force(spark, seed, backward, bucket_hours):
    left, right = make_rows(seed)
    ldf = spark.createDataFrame(left, "id long, k string, t timestamp")
    rdf = spark.createDataFrame(right, "k string, t timestamp")
    window = dt.timedelta(hours=24)
    want = brute(left, right, window, backward)
    flags = sweep.flag_following(ldf, rdf, ["k"], "t", "t", 24 * HOUR, bucket_hours * HOUR, backward=backward, name="f")
    assert {r.id: r.f for r in flags.collect()} == {i: int(n > 0) for i, n in want.items()}
    counts = sweep.count_following(ldf, rdf, ["k"], ["id"], "t", "t", 24 * HOUR, bucket_hours * HOUR, backward=backward, name="n")
    assert {r.id: r.n for r in counts.collect()} == want


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket_hours", [24, 6, 1])
def test_window_aggregates_match_brute_force(spark, seed, bucket_hours):
    left, right = make_rows(seed)
    right = [(k, t, i * 7 % 13) for i, (k, t) in enumerate(right)]
    window, want = dt.timedelta(hours=24), {}
    for i, key, t in left:
        seen = [v for k, at, v in right if k == key and t is not None and at is not None and t <= at <= t + window]
        want[i] = (sum(seen), max(seen)) if seen else (None, None)
    got = sweep.aggregate_following(
        spark.createDataFrame(left, "id long, k string, t timestamp"), spark.createDataFrame(right, "k string, at timestamp, v int"), ["k"], "t", "at",
        24 * HOUR, bucket_hours * HOUR, sums={"total": F.col("v")}, maxima={"most": F.col("v")},
    )
    assert {r.id: (r.total, r.most) for r in got.collect()} == want


def test_buckets_in_reach_are_not_sent_whole_to_every_machine(spark):
    """Each event is copied to 23 buckets; Spark expects one, and would gather the copies in the driver."""
    left, right = (spark.range(40).select(F.lit("a").alias("k"), F.timestamp_micros(F.col("id") * HOUR).alias(t)) for t in ("t", "at"))
    got = sweep.aggregate_following(left, right, ["k"], "t", "at", 24 * HOUR, HOUR, sums={"total": F.lit(1)}, maxima={})
    assert max(r.total for r in got.collect()) == 25
    assert "BroadcastExchange" not in got._jdf.queryExecution().executedPlan().toString()
