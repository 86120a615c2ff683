"""As-of lookups: the latest earlier event for every row, without building pairs.

Rows and events that share a key are cut into time buckets. Inside a bucket,
one sort carries the latest value forward to each row. Where the bucket has no
earlier event, the value comes from a small table with the last one of every
bucket. So a busy key is spread over many tasks, and no row is ever compared
with more than its own bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.text import is_production, status_is
from cadence.functions.timeutil import INTERVAL_MICROS, epoch_bucket, minutes_between, utc_date

#: Where a row stands among events of its own time: before them all, just
#: before the event with its own tie-breaker, or after them all.
BEFORE, OWN, AFTER = -1, 0, 1


def latest_values(
    rows: DataFrame,
    events: DataFrame,
    keys: list[str],
    row_time: str,
    event_time: str,
    tie: str,
    values: dict[str, Column],
    place: int = AFTER,
    bucket_micros: int = INTERVAL_MICROS["hour"],
) -> DataFrame:
    """Add to each row the latest value of each of ``values`` among the events before it.

    ``values`` are expressions over ``events``; an event where one is NULL is
    passed over for it. Rows and events meet where ``keys`` are equal and not
    NULL. Of events with equal times, the one with the least ``tie`` counts as
    latest. ``place`` says which events of the row's own time count; for
    ``OWN``, rows must have the ``tie`` column too. Rows without a time or
    without an earlier event get NULL. One output row per input row.
    """
    columns = rows.columns
    points = rows.select(
        *columns, F.unix_micros(row_time).alias("_at"), F.lit(place).alias("_place"),
        (F.col(tie) if place == OWN else F.lit(None).cast(events.schema[tie].dataType)).alias("_tie"),
        F.lit(0).alias("_event"), epoch_bucket(row_time, bucket_micros).alias("_bucket"),
    )
    found = events.where(F.col(event_time).isNotNull()).select(
        *keys, F.unix_micros(event_time).alias("_at"), F.lit(OWN).alias("_place"), F.col(tie).alias("_tie"), F.lit(1).alias("_event"),
        epoch_bucket(event_time, bucket_micros).alias("_bucket"), *[value.alias(f"_v_{name}") for name, value in values.items()],
    )
    in_order = [F.col("_at").asc(), F.col("_place").asc(), F.col("_tie").desc(), F.col("_event").asc()]
    so_far = Window.partitionBy(*keys, "_bucket").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = points.unionByName(found, allowMissingColumns=True)
    for name in values:
        carried = carried.withColumn(f"_here_{name}", F.last(f"_v_{name}", ignorenulls=True).over(so_far))

    # The last value of each bucket, and from there of all earlier buckets for those that hold rows.
    def last_of_bucket(name: str) -> Column:
        latest_first = F.struct((-F.col("_at")).alias("minus_at"), "_tie")
        return F.min_by(f"_v_{name}", F.when(F.col(f"_v_{name}").isNotNull(), latest_first)).alias(f"_v_{name}")

    per_bucket = found.groupBy(*keys, "_bucket").agg(*[last_of_bucket(name) for name in values]).withColumn("_event", F.lit(1))
    wanted = points.select(*keys, "_bucket", "_event").distinct()
    earlier = Window.partitionBy(*keys).orderBy("_bucket", "_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = wanted.unionByName(per_bucket, allowMissingColumns=True)
    before = before.select(
        *keys, "_bucket", "_event", *[F.last(f"_v_{name}", ignorenulls=True).over(earlier).alias(f"_before_{name}") for name in values]
    ).where("_event = 0").drop("_event")
    return carried.where("_event = 0").join(before, [*keys, "_bucket"], "left").select(
        *columns, *[F.coalesce(f"_here_{name}", f"_before_{name}").alias(name) for name in values]
    )


def production_releases(deployments: DataFrame) -> DataFrame:
    """Successful deployments to production."""
    return deployments.where(is_production("environment") & status_is("status", "SUCCESS"))


def previous_commits(rows: DataFrame, releases: DataFrame) -> DataFrame:
    """Add ``rollback_sha``: the commit of the latest release before ``created_at`` that isn't the row's ``commit_sha``.

    Redeploys of one commit form a run. If the latest release has the row's own
    commit, the answer is the commit that the latest earlier change of commit
    left behind.
    """
    events = releases.select("repository", "deployment_id", "created_at", "commit_sha")
    keys, when, tie = ["repository"], "created_at", "deployment_id"
    changes = latest_values(events, events, keys, when, when, tie, {"left_sha": F.col("commit_sha")}, place=OWN)
    left_behind = F.when(F.col("left_sha") != F.col("commit_sha"), F.col("left_sha"))
    found = latest_values(rows, changes, keys, when, when, tie, {"_latest": F.col("commit_sha"), "_left": left_behind}, place=BEFORE)
    other = F.when(F.col("_latest") != F.col("commit_sha"), F.col("_latest")).otherwise(F.col("_left"))
    return found.withColumn("rollback_sha", other).drop("_latest", "_left")


def incident_triage(incidents: DataFrame, deployments: DataFrame, pull_requests: DataFrame, window_hours: int = 24) -> DataFrame:
    """For each incident, the release that most likely caused it, what that shipped, and where to roll back to.

    The suspect is the repository's latest successful production release up to
    ``window_hours`` before the incident opened. ``rollback_sha`` is the last
    other commit that was live before it, of any age. Incidents without a
    suspect keep NULLs.
    """
    releases = production_releases(deployments)
    opened = incidents.select("repository", "issue_number", F.col("created_at").alias("opened_at"))
    release = F.struct("deployment_id", "created_at", "commit_sha", "creator")
    triaged = latest_values(opened, releases, ["repository"], "opened_at", "created_at", "deployment_id", {"suspect": release})
    age = F.unix_micros("opened_at") - F.unix_micros("suspect.created_at")
    triaged = triaged.withColumn("suspect", F.when(age <= window_hours * INTERVAL_MICROS["hour"], F.col("suspect")))

    suspects = triaged.where(F.col("suspect").isNotNull()).select("repository", "suspect.deployment_id", "suspect.created_at", "suspect.commit_sha").distinct()
    shipped = (
        pull_requests.select("repository", F.col("merge_commit_sha").alias("commit_sha"), "pr_number")
        .join(suspects.select("repository", "commit_sha"), ["repository", "commit_sha"], "left_semi")
        .groupBy("repository", "commit_sha").agg(F.sort_array(F.collect_set("pr_number")).alias("pr_numbers"))
    )
    known = previous_commits(suspects, releases).join(shipped, ["repository", "commit_sha"], "left").select(
        "repository", "deployment_id", F.coalesce("pr_numbers", F.array().cast("array<int>")).alias("pr_numbers"), "rollback_sha"
    )
    return triaged.withColumn("deployment_id", F.col("suspect.deployment_id")).join(known, ["repository", "deployment_id"], "left").select(
        "repository", "issue_number", "opened_at", "deployment_id", F.col("suspect.created_at").alias("deployed_at"), "suspect.commit_sha",
        F.col("suspect.creator").alias("deployer"), minutes_between("suspect.created_at", "opened_at").alias("minutes_after_deployment"),
        "pr_numbers", "rollback_sha",
    )


def rework_rate(deployments: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per repository and month: the share of production releases that were fixes, and how fast fixes shipped.

    A closed incident was fixed by the latest release between its opening and
    its closing (the closing itself included). Redeploys and rollbacks are
    releases too, and one that fixes several incidents counts once.
    """
    releases = production_releases(deployments).select("repository", "deployment_id", "created_at")
    closed = incidents.where(status_is("state", "closed") & F.col("closed_at").isNotNull()).select(
        "repository", F.col("created_at").alias("opened_at"), "closed_at"
    )
    fix = F.struct("deployment_id", "created_at")
    fixes = (
        latest_values(closed, releases, ["repository"], "closed_at", "created_at", "deployment_id", {"fix": fix})
        .where(F.col("fix.created_at") > F.col("opened_at"))
        .withColumn("minutes", minutes_between("opened_at", "fix.created_at"))
    )

    def month(column: str) -> Column:
        return F.trunc(utc_date(column), "month").alias("month")

    made = releases.groupBy("repository", month("created_at")).agg(F.count(F.lit(1)).alias("releases"))
    fixed = fixes.groupBy("repository", month("fix.created_at")).agg(
        F.count_distinct("fix.deployment_id").alias("rework_releases"), F.count(F.lit(1)).alias("incidents_fixed"),
        (F.percentile("minutes", F.lit(0.5)) / 60).alias("median_fix_hours"),
    )
    rework = F.coalesce("rework_releases", F.lit(0))
    return made.join(fixed, ["repository", "month"], "left").select(
        "repository", "month", "releases", rework.alias("rework_releases"), (rework * F.lit(100.0) / F.col("releases")).alias("rework_percent"),
        F.coalesce("incidents_fixed", F.lit(0)).alias("incidents_fixed"), "median_fix_hours",
    )
