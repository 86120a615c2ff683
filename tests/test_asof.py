"""As-of lookups, triage and rework against a brute-force scan of made-up rows.

Times lie on a coarse grid, so that ties, redeploys and exact window ends occur,
and one repository has most of the rows.
"""

import datetime as dt
import random

import pytest

from cadence.operators import asof

BASE = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
DEPLOYMENTS = "deployment_id string, repository string, environment string, commit_sha string, created_at timestamp, creator string, status string"
INCIDENTS = "repository string, issue_number int, created_at timestamp, closed_at timestamp, state string"


def made_up(seed):
    rnd = random.Random(seed)

    def time():
        return BASE + dt.timedelta(hours=6 * rnd.randint(0, 60), microseconds=rnd.choice([0, 0, 1]))

    def repository():
        return rnd.choice(["a/hot"] * 6 + ["b/one", "c/two"])

    deployments = [
        (f"D{rnd.randint(0, 10**6)}-{i}", repository(), rnd.choice(["production", "Production ", "prod"]), rnd.choice("xyz"), time(), rnd.choice([None, "kim"]),
         rnd.choice(["SUCCESS", "Success ", "FAILURE", None]))
        for i in range(220)
    ]
    incidents = []
    for i in range(120):
        opened = time()
        closed = rnd.choice([None, opened, opened + dt.timedelta(hours=rnd.randint(0, 90))])
        incidents.append((rnd.choice([repository(), "d/none"]), i, opened, closed, rnd.choice(["closed", "Closed ", "open"])))
    pulls = [(repository(), i, rnd.choice("xyzw")) for i in range(30)]
    return deployments, incidents, pulls


def releases_of(deployments):
    return [d for d in deployments if d[2].rstrip().lower() == "production" and (d[6] or "").rstrip().lower() == "success"]


def latest(rows):
    """The latest row, of equal times the one with the least id."""
    return min(rows, key=lambda d: (-d[4].timestamp(), d[0]), default=None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_triage_equals_brute_force(spark, seed):
    deployments, incidents, pulls = made_up(seed)
    releases, want = releases_of(deployments), {}
    for repository, number, opened, *_ in incidents:
        suspect = latest([d for d in releases if d[1] == repository and d[4] <= opened <= d[4] + dt.timedelta(hours=24)])
        if suspect is None:
            want[number] = (None, None, None)
            continue
        before = latest([d for d in releases if d[1] == repository and d[4] < suspect[4] and d[3] != suspect[3]])
        want[number] = (suspect[0], sorted(n for r, n, sha in pulls if r == repository and sha == suspect[3]), before and before[3])
    got = asof.incident_triage(
        spark.createDataFrame(incidents, INCIDENTS), spark.createDataFrame(deployments, DEPLOYMENTS),
        spark.createDataFrame(pulls, "repository string, pr_number int, merge_commit_sha string"),
    ).collect()
    assert len(got) == len(incidents) and {r.issue_number: (r.deployment_id, r.pr_numbers, r.rollback_sha) for r in got} == want


@pytest.mark.parametrize("seed", [1, 2])
def test_rework_equals_brute_force(spark, seed):
    deployments, incidents, _ = made_up(seed)
    releases, fixed = releases_of(deployments), []
    for repository, _, opened, closed, state in incidents:
        if state.rstrip().lower() == "closed" and closed is not None:
            fixed.append(latest([d for d in releases if d[1] == repository and opened < d[4] <= closed]))
    want = {r: (sum(d[1] == r for d in releases), len({d[0] for d in fixed if d and d[1] == r}), sum(bool(d) and d[1] == r for d in fixed)) for r in {d[1] for d in releases}}
    got = asof.rework_rate(spark.createDataFrame(deployments, DEPLOYMENTS), spark.createDataFrame(incidents, INCIDENTS)).collect()
    assert {r.repository: (r.releases, r.rework_releases, r.incidents_fixed) for r in got} == want


def test_no_pairs_are_built(spark):
    deployments, incidents, pulls = made_up(1)
    plan = asof.incident_triage(
        spark.createDataFrame(incidents, INCIDENTS), spark.createDataFrame(deployments, DEPLOYMENTS),
        spark.createDataFrame(pulls, "repository string, pr_number int, merge_commit_sha string"),
    )._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("<=" not in line and ">=" not in line and "= " in line for line in joins)
