"""Deployment-incident pairs in order, against a plain join. All records are made up for the test."""

import datetime as dt
import random

import pytest

from cadence.functions.numeric import hours_from_minutes
from cadence.operators import correlate

START = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def busy(spark):
    """One busy repository, equal times, edges of the window, and missing repositories and times."""
    r = random.Random(5)
    time = lambda: START + dt.timedelta(hours=r.randrange(90))
    repository = lambda: r.choice(["acme/api"] * 8 + ["acme/web", "acme/Web", None])
    d = [(f"D{n}", repository(), r.choice(["production", "Production ", "staging"]), time(), "SUCCESS", "dev") for n in range(300)]
    d += [("D-none", "acme/api", "production", None, "SUCCESS", "dev"), ("D-late", "acme/new", "production", START + dt.timedelta(days=40), "SUCCESS", "dev")]
    i = [(n, repository(), f"Incident {n}", time(), "open", ["incident"], None, "dev") for n in r.sample(range(1000), 120)]
    i.append((2000, "acme/api", "No time", None, "open", None, None, "dev"))
    return (
        spark.createDataFrame(d, "deployment_id string, repository string, environment string, created_at timestamp, status string, creator string"),
        spark.createDataFrame(i, "issue_number int, repository string, title string, created_at timestamp, state string, labels array<string>, product string, creator string"),
    )


def test_links_without_incidents_or_deployments(spark, busy):
    d, i = busy
    production = d.where("lower(rtrim(environment)) = 'production'").count()
    alone = correlate.production_incident_links(d, i.limit(0)).collect()
    assert len(alone) == production and all(r.issue_number is None for r in alone)
    assert correlate.production_incident_links(d.limit(0), i).count() == 0


def test_links_are_not_shuffled_or_sorted(busy):
    """Only deployments and incidents are; nothing but projections follows the pairing."""
    plan = correlate.production_incident_links(*busy)._jdf.queryExecution().optimizedPlan().toString()
    after = plan.split("MapInArrow")[0]
    assert "MapInArrow" in plan and "Sort" not in after and "Repartition" not in after


def test_failure_view_divides_nothing_for_each_pair(spark, busy):
    view = correlate.cfr_analysis(*busy)
    assert "/" not in view._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
    assert "BroadcastExchange" not in view._jdf.queryExecution().executedPlan().toString()
    minutes = spark.range(1441).withColumnRenamed("id", "m")
    assert minutes.where(~correlate._hours_of_minutes("m", 1440).eqNullSafe(hours_from_minutes("m"))).count() == 0
    assert view.schema["hours_after_deployment"].dataType.simpleString() == "decimal(10,2)"
