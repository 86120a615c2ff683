"""Correlating deployments with pull requests (by commit) and incidents (by time).

Two relationships exist between the facts:

* a PR reaches a deployment when the deployment's ``commit_sha`` equals the
  PR's ``merge_commit_sha`` (exact, any repository, environment or status);
* an incident falls in a deployment's window when both are in the same
  repository and ``d.created_at <= i.created_at <= d.created_at + 24 h``.

The window relationship is a range join. Joining on repository alone would
compare every deployment with every incident of its repository, which is
quadratic in a busy repository. Instead time is cut into fixed buckets:
each deployment sits in exactly one bucket and each incident is copied to the
buckets whose deployments it can follow, so the equi-join key
``(repository, bucket)`` spreads a busy repository over many keys and each
pair is found exactly once. Adaptive execution then splits any key that is
still oversized.

For the per-deployment flag ("was it followed by an incident?") and the
per-incident count ("how many deployments preceded it?") no pairs are built
at all: :mod:`cadence.operators.sweep` sweeps each ``(repository, hour)`` in
time order. Pairs are built only where the pairs are the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.numeric import hours_from_minutes
from cadence.functions.timeutil import INTERVAL_MICROS, epoch_bucket, hours_between, minutes_between, plus_micros
from cadence.functions.text import is_production, status_is
from cadence.operators import sweep
from cadence.operators.ordered import latest_pairs_first

#: The incident attribution window: 24 hours after a deployment, both ends inclusive.
DEFAULT_WINDOW_HOURS = 24

_B = "_bucket"


def _window_micros(window_hours: float) -> int:
    return int(window_hours * INTERVAL_MICROS["hour"])


def _copies(window_micros: int, bucket_micros: int) -> int:
    """Number of later buckets a window starting anywhere in a bucket can reach."""
    return -(-window_micros // bucket_micros)


# --------------------------------------------------------------------------
# Window pairs
# --------------------------------------------------------------------------


def window_pairs(
    deployments: DataFrame,
    incidents: DataFrame,
    how: str = "inner",
    window_hours: float = DEFAULT_WINDOW_HOURS,
    bucket_hours: float | None = None,
    incident_prefix: str = "i_",
) -> DataFrame:
    """Every (deployment, incident) pair with the incident in the deployment's window.

    ``deployments`` needs ``repository`` and ``created_at``; ``incidents`` needs
    ``repository`` and ``created_at``. Incident columns come back prefixed with
    ``incident_prefix``. ``how="left"`` keeps deployments without incidents
    once, with NULL incident columns. ``bucket_hours`` (default: the window)
    trades incident copies for smaller join keys.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    window = _window_micros(window_hours)
    width = _window_micros(bucket_hours) if bucket_hours else window
    k = _copies(window, width)

    d = deployments.withColumn(_B, epoch_bucket("created_at", width))
    renamed = [F.col(c).alias(incident_prefix + c) for c in incidents.columns]
    i = incidents.select(*renamed)
    ib = epoch_bucket(incident_prefix + "created_at", width)
    i = i.withColumn(_B, F.explode(F.sequence(ib - F.lit(k), ib)))

    d_ts, i_ts = d["created_at"], i[incident_prefix + "created_at"]
    cond = (
        (d["repository"] == i[incident_prefix + "repository"])
        & (d[_B] == i[_B])
        & (i_ts >= d_ts)
        & (i_ts <= plus_micros(d_ts, window))
    )
    return d.join(i, cond, how).drop(d[_B]).drop(i[_B])


# --------------------------------------------------------------------------
# Per-deployment flag
# --------------------------------------------------------------------------


def flag_deployments(
    deployments: DataFrame,
    incidents: DataFrame,
    window_hours: float = DEFAULT_WINDOW_HOURS,
    bucket_hours: float = 1.0,
    flag: str = "has_incident",
) -> DataFrame:
    """Add ``flag`` (1/0): some incident of the same repository lies in the deployment's window.

    One output row per input deployment, no fan-out and no pairs: a sorted
    sweep inside each ``(repository, hour)`` finds the next incident at or
    after every deployment, and the first incident of each later hour in
    reach comes from a pre-aggregated table (:func:`cadence.operators.sweep.flag_following`).
    """
    return sweep.flag_following(
        deployments,
        incidents,
        ["repository"],
        "created_at",
        "created_at",
        _window_micros(window_hours),
        _window_micros(bucket_hours),
        name=flag,
    )


def count_preceding_deployments(
    incidents: DataFrame,
    deployments: DataFrame,
    window_hours: float = DEFAULT_WINDOW_HOURS,
    bucket_hours: float = 1.0,
    name: str = "deployments_in_window",
) -> DataFrame:
    """Add ``name``: deployments of the incident's repository created in the 24 h up to it.

    Counted by a sweep, without pairing incidents with deployments.
    """
    return sweep.count_following(
        incidents,
        deployments,
        ["repository"],
        ["repository", "issue_number"],
        "created_at",
        "created_at",
        _window_micros(window_hours),
        _window_micros(bucket_hours),
        backward=True,
        name=name,
    )


def flag_incidents(
    incidents: DataFrame,
    deployments: DataFrame,
    window_hours: float = DEFAULT_WINDOW_HOURS,
    bucket_hours: float = 1.0,
    flag: str = "has_deployment",
) -> DataFrame:
    """Add ``flag`` (1/0): some deployment of the incident's repository lies in the 24 h up to it."""
    return sweep.flag_following(
        incidents,
        deployments,
        ["repository"],
        "created_at",
        "created_at",
        _window_micros(window_hours),
        _window_micros(bucket_hours),
        backward=True,
        name=flag,
    )


# --------------------------------------------------------------------------
# Named correlation views
# --------------------------------------------------------------------------


def lead_time_pairs(
    pull_requests: DataFrame, deployments: DataFrame, how: str = "inner", first_only: bool = False
) -> DataFrame:
    """PR columns plus the matching deployment's id, environment, time and status.

    Adds ``lead_time_minutes`` (from first commit, else PR creation, to the
    deployment, counting minute boundaries) and ``lead_time_from_pr_minutes``.
    Every deployment of the merge commit pairs with the PR (redeploys count);
    ``first_only`` keeps only the earliest deployment per PR.
    """
    d = deployments.select(
        F.col("deployment_id"),
        F.col("environment"),
        F.col("created_at").alias("deployed_at"),
        F.col("status").alias("deployment_status"),
        F.col("commit_sha"),
    )
    p = pull_requests
    joined = p.join(d, p["merge_commit_sha"] == d["commit_sha"], how).drop("commit_sha")
    if first_only:
        # Per-PR groups hold only that commit's few deployments.
        earliest = Window.partitionBy("repository", "pr_number").orderBy(F.col("deployed_at").asc_nulls_last(), "deployment_id")
        joined = joined.withColumn("_n", F.row_number().over(earliest)).where(F.col("_n") == 1).drop("_n")
    start = F.coalesce(F.col("first_commit_date"), F.col("created_at"))
    return joined.withColumn("lead_time_minutes", minutes_between(start, "deployed_at")).withColumn(
        "lead_time_from_pr_minutes", minutes_between("created_at", "deployed_at")
    )


def lead_time_analysis(pull_requests: DataFrame, deployments: DataFrame) -> DataFrame:
    """Every PR with each deployment of its merge commit and its lead times (the lead-time view)."""
    pairs = lead_time_pairs(pull_requests, deployments, how="left")
    return pairs.select(
        "pr_number",
        "repository",
        F.col("title").alias("pr_title"),
        "author",
        F.col("created_at").alias("pr_created_at"),
        F.col("merged_at").alias("pr_merged_at"),
        "first_commit_date",
        "merge_commit_sha",
        "base_branch",
        "deployment_id",
        "environment",
        "deployed_at",
        "deployment_status",
        F.col("lead_time_minutes").cast("long"),
        hours_from_minutes("lead_time_minutes").alias("lead_time_hours"),
        F.col("lead_time_from_pr_minutes").cast("long"),
    )


def lead_time_samples(pull_requests: DataFrame, deployments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently deployed PR-deployment pairs with their lead time."""
    pairs = lead_time_pairs(pull_requests, deployments, how="inner")
    return (
        pairs.select(
            "repository",
            "pr_number",
            "title",
            F.col("created_at").alias("pr_created"),
            F.col("merged_at").alias("pr_merged"),
            "deployment_id",
            "deployed_at",
            "environment",
            F.col("deployment_status").alias("status"),
            F.col("lead_time_minutes").cast("long"),
            hours_from_minutes("lead_time_minutes").alias("lead_time_hours"),
        )
        .orderBy(F.col("deployed_at").desc(), "deployment_id", "repository", "pr_number")
        .limit(n)
    )


def production_pr_lead_time(pull_requests: DataFrame, deployments: DataFrame) -> DataFrame:
    """Lead time from PR creation to each production deployment of its merge commit."""
    prod = deployments.where(is_production("environment"))
    pairs = lead_time_pairs(pull_requests, prod, how="inner")
    return pairs.select(
        "repository",
        "pr_number",
        F.col("created_at").alias("pr_created"),
        "deployment_id",
        F.col("deployed_at").alias("deployed"),
        F.col("lead_time_from_pr_minutes").cast("long").alias("lead_time_minutes"),
    ).orderBy(F.col("deployed").desc(), "deployment_id", "repository", "pr_number")


def _after(deploy_ts: str, incident_ts: str) -> Column:
    return minutes_between(deploy_ts, incident_ts).cast("long")


def _hours_of_minutes(minutes: str, most: int) -> Column:
    """Hours of 0 to ``most`` minutes as ``hours_from_minutes`` gives them, read from a list instead of divided for each row."""
    hundredths = [(m * 100 + 30) // 60 for m in range(most + 1)]
    listed = F.split(F.lit(",".join(f"{h // 100}.{h % 100:02}" for h in hundredths)), ",").cast("array<decimal(10,2)>")
    return F.get(listed, F.col(minutes).cast("int"))


def cfr_analysis(deployments: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each successful production deployment with every incident in its window (the CFR view).

    A busy repository has far more pairs than deployments, so all that can be
    computed from one side is computed before pairing. Both sides are merged: the
    copies of incidents look small, and would pass whole through the driver.
    """
    d = deployments.where(is_production("environment") & status_is("status", "SUCCESS"))
    d, i = (rows.withColumn("_minute", epoch_bucket("created_at", INTERVAL_MICROS["minute"])) for rows in (d, incidents))
    pairs = window_pairs(d, i.hint("merge"), how="left", bucket_hours=DEFAULT_WINDOW_HOURS / 4)
    return pairs.withColumn("_after", F.col("i__minute") - F.col("_minute")).select(
        "deployment_id",
        "repository",
        "environment",
        F.col("created_at").alias("deployment_time"),
        "status",
        F.col("creator").alias("deployer"),
        F.col("i_issue_number").alias("issue_number"),
        F.col("i_title").alias("incident_title"),
        F.col("i_product").alias("incident_product"),
        F.col("i_created_at").alias("incident_time"),
        F.col("i_state").alias("incident_state"),
        F.col("i_labels").alias("incident_labels"),
        F.col("i_creator").alias("incident_creator"),
        F.col("_after").alias("minutes_after_deployment"),
        _hours_of_minutes("_after", DEFAULT_WINDOW_HOURS * 60).alias("hours_after_deployment"),
    )


def deployment_incidents(deployments: DataFrame, incidents: DataFrame, since=None) -> DataFrame:
    """Deployment-incident pairs in window for deployments created at or after ``since``."""
    d, i = deployments, incidents
    if since is not None:
        d, i = (rows.where(F.col("created_at") >= F.lit(since)) for rows in (d, i))
    pairs = window_pairs(d, i, how="inner")
    return pairs.select(
        "repository",
        "deployment_id",
        "environment",
        F.col("created_at").alias("deployment_time"),
        F.col("i_issue_number").alias("issue_number"),
        F.col("i_title").alias("incident_title"),
        F.col("i_product").alias("product"),
        F.col("i_created_at").alias("incident_time"),
        _after("created_at", "i_created_at").alias("minutes_after_deployment"),
    ).orderBy(F.col("deployment_time").desc(), F.col("incident_time").asc(), "deployment_id", "issue_number")


def production_incident_links(deployments: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every production deployment with the incidents in its window and hour boundaries elapsed."""
    d = deployments.where(is_production("environment")).select("repository", "deployment_id", "created_at")
    i = incidents.select("repository", "issue_number", "title", "created_at")
    return latest_pairs_first(d, i, _window_micros(DEFAULT_WINDOW_HOURS)).select(
        "repository",
        "deployment_id",
        F.col("created_at").alias("deployment_time"),
        F.col("i_issue_number").alias("issue_number"),
        F.col("i_title").alias("incident_title"),
        F.col("i_created_at").alias("incident_time"),
        hours_between("created_at", "i_created_at").cast("long").alias("hours_after_deploy"),
    )


def flag_failed_deployments(deployments: DataFrame, incidents: DataFrame) -> DataFrame:
    """One row per deployment with ``has_incident`` 1 when an incident followed within the window."""
    d = deployments.select("deployment_id", "repository", "environment", "created_at", "status")
    return flag_deployments(d, incidents)


def enrich_with_repository(deployments: DataFrame, repositories: DataFrame) -> DataFrame:
    """Add ``team`` and ``product`` of the deployment's repository (exact name match).

    The repository dimension has one row per repository, so it stays small
    relative to the facts; adaptive execution broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    repos = repositories.select(F.col("name").alias("_name"), "team", "product").dropDuplicates(["_name"])
    joined = deployments.join(repos, deployments["repository"] == repos["_name"], "left")
    return joined.select(*deployments.columns, "team", "product")
