"""Release risk: what it knows of a release, and what it learns. All releases and incidents are made up for the tests."""

import datetime as dt
import random

from cadence.operators.risk import release_history, release_risk

DEPLOYMENTS = "deployment_id string, repository string, environment string, status string, created_at timestamp"
INCIDENTS = "repository string, issue_number int, created_at timestamp"
START = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
SINCE = START + dt.timedelta(days=30)
DAY = dt.timedelta(days=1)


def made_up(seed, days=40, releases=400):
    """Releases of a fragile and a steady repository on whole hours, so that times often tie."""
    rng = random.Random(seed)
    deployments, incidents = [], []
    for n in range(releases):
        repository, at = rng.choice(["fragile", "steady"]), START + dt.timedelta(hours=rng.randrange(24 * days))
        deployments.append((f"d{n}", repository, rng.choice(["production", "Production "]), "SUCCESS", at))
        if repository == "fragile" and rng.random() < 0.08:
            incidents.append((repository, n, at + dt.timedelta(hours=rng.randrange(26))))
    incidents.append(("steady", releases, START + 3 * DAY))
    return deployments, incidents


def frames(spark, deployments, incidents):
    return spark.createDataFrame(deployments, DEPLOYMENTS), spark.createDataFrame(incidents, INCIDENTS)


def test_history_equals_brute_force(spark):
    deployments, incidents = made_up(1)
    staging = [("s1", "fragile", "staging", "SUCCESS", START + DAY), ("s2", "fragile", "production", "FAILURE", START + DAY)]

    def opened(repository, first, last):
        return sum(r == repository and first <= at <= last for r, _, at in incidents)

    failed = {d: int(opened(r, at, at + DAY) > 0) for d, r, _, _, at in deployments}
    expected = {}
    for d, r, _, _, at in deployments:
        midnight = at.replace(hour=0)
        known = [failed[other] for other, of, _, _, then in deployments if of == r and then < midnight - DAY]
        just_before = at - dt.timedelta(microseconds=1)
        expected[d] = (failed[d], len(known), sum(known), opened(r, at - DAY, just_before), opened(r, at - 7 * DAY, just_before))
    columns = ("failed", "earlier", "earlier_failed", "incidents_day", "incidents_week")
    got = release_history(*frames(spark, deployments + staging, incidents)).collect()
    assert len(got) == len(expected)
    assert {row["deployment_id"]: tuple(row[c] for c in columns) for row in got} == expected


def risks(spark, deployments, incidents):
    return {row["deployment_id"]: row["risk"] for row in release_risk(*frames(spark, deployments, incidents), SINCE).collect()}


def test_fragile_repositories_are_riskier_and_later_records_change_nothing(spark):
    deployments, incidents = made_up(2)
    before = risks(spark, deployments, incidents)
    repository = {d: r for d, r, _, _, at in deployments if at >= SINCE}
    assert before.keys() == repository.keys()
    mean = {name: sum(before[d] for d, r in repository.items() if r == name) / list(repository.values()).count(name) for name in ("fragile", "steady")}
    assert mean["fragile"] > 2 * mean["steady"]
    assert all(0 <= risk <= 1 for risk in before.values())

    later = SINCE + 5 * DAY
    more = [("steady", 1000 + n, later + n * dt.timedelta(hours=1)) for n in range(100)]
    after = risks(spark, [d for d in deployments if d[4] <= later], [i for i in incidents if i[2] < later] + more)
    assert after and all(abs(after[d] - before[d]) < 0.001 for d in after)


def test_nothing_to_learn_from_and_only_one_outcome(spark):
    new = [("n1", "fragile", "production", "SUCCESS", SINCE)]
    old = [(f"o{n}", "fragile", "production", "SUCCESS", START + n * DAY) for n in range(5)]
    incidents = [("fragile", n, START + n * DAY) for n in range(5)]
    assert risks(spark, new, incidents) == {"n1": None}
    assert risks(spark, new + old, incidents) == {"n1": 1.0}
    assert risks(spark, new + old, [("steady", 1, START)]) == {"n1": 0.0}
    assert risks(spark, old, incidents) == {}
