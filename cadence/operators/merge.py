"""Idempotent keyed merges of a landed batch into a stored table.

Each merge is a pure function ``(stored, batch, ...) -> new stored table``.
Plain Parquet has no ``MERGE INTO``, so a merge is expressed as joins:

1. the batch is reduced to one row per key with ``min_by``/``max_by`` over the
   observation order ``(collected_at, page_id, repo_pos, node_pos)``; these are
   partial aggregates, so repeated observations collapse before the shuffle;
2. one left join brings each stored row together with its batch row, which
   changes it in place (a batch under the broadcast limit is sent to the stored
   rows; a larger one shuffles them once);
3. batch rows whose key is not stored are added; this reads only the key
   columns of the stored table.

Replaying a batch gives the same table, because every choice is a deterministic
min or max over the observation order. Pull requests, incidents and inserted
deployments do not depend on how observations are split into batches either.
With ``update_status``, a deployment's status does: a batch applies only its
latest status. An empty batch returns the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import fold, status_is
from cadence.functions.timeutil import instant
from cadence.operators.summaries import daily_deployment_metrics

OBSERVATION_ORDER = ("collected_at", "page_id", "repo_pos", "node_pos")

DEPLOYMENT_COLUMNS = [
    "deployment_id", "repository", "environment", "commit_sha", "created_at",
    "creator", "status", "status_updated_at", "collected_at",
]
PULL_REQUEST_COLUMNS = [
    "pr_number", "repository", "title", "author", "created_at", "merged_at",
    "merge_commit_sha", "base_branch", "first_commit_date", "collected_at",
]
INCIDENT_COLUMNS = [
    "issue_number", "repository", "title", "created_at", "closed_at", "state",
    "labels", "product", "creator", "url", "collected_at",
]


def _order(order=OBSERVATION_ORDER) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _row(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _matched(stored: DataFrame, batch: DataFrame, keys: list[str], changes_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """(stored rows ``s`` with their batch row ``b``, batch rows whose key is not stored).

    Stored rows without a batch row stay, with NULLs for ``b``, unless only
    changes are wanted.
    """
    known = stored.select(*keys).join(batch.select(*keys), keys, "left_semi")
    both = stored.alias("s").join(batch.alias("b"), keys, "inner" if changes_only else "left")
    return both, batch.join(known, keys, "left_anti")


def merge_deployments(
    stored: DataFrame, observations: DataFrame, update_status: bool = True, changes_only: bool = False
) -> DataFrame:
    """Merge normalized deployment observations into the stored deployments.

    ``observations`` are rows of ``normalize_deployments(..., with_order=True)``.
    Rows without a commit SHA are skipped. New ids take their earliest
    observation. With ``update_status`` the status (and its time) of every id
    comes from the observation with the latest status time, ties to the later
    observation, except that a stored ``SUCCESS`` is never replaced by
    ``INACTIVE``; without it stored rows never change (insert only).
    With ``changes_only`` only new and re-evaluated rows are returned, which
    is what an incremental write needs.
    """
    keys = ["deployment_id"]
    obs = observations.where(F.col("commit_sha").isNotNull() & F.col("deployment_id").isNotNull())
    status_rank = F.when(
        F.col("status_updated_at").isNotNull(), F.struct(F.col("status_updated_at"), _order())
    )
    per_id = obs.groupBy(*keys).agg(
        F.min_by(_row(DEPLOYMENT_COLUMNS), _order()).alias("first"),
        F.max_by(F.struct("status", "status_updated_at"), status_rank).alias("best"),
    )
    s, new_rows = _matched(stored, per_id, keys, changes_only)

    if update_status:
        best = F.col("best")
        new_status = F.when(best.isNotNull(), best["status"]).otherwise(F.col("first.status"))
        new_time = F.when(best.isNotNull(), best["status_updated_at"]).otherwise(F.col("first.status_updated_at"))
        inserted = new_rows.select(
            *[
                (new_status if c == "status" else new_time if c == "status_updated_at" else F.col(f"first.{c}")).alias(c)
                for c in DEPLOYMENT_COLUMNS
            ]
        )
        take = (
            F.col("b.best").isNotNull()
            & (F.col("s.status_updated_at").isNull() | (F.col("b.best.status_updated_at") >= F.col("s.status_updated_at")))
            & ~(status_is("s.status", "SUCCESS") & status_is("b.best.status", "INACTIVE"))
        )
        updated = s.select(
            *[
                (
                    F.when(take, F.col("b.best.status")).otherwise(F.col("s.status"))
                    if c == "status"
                    else F.when(take, F.col("b.best.status_updated_at")).otherwise(F.col("s.status_updated_at"))
                    if c == "status_updated_at"
                    else F.col(f"s.{c}")
                ).alias(c)
                for c in DEPLOYMENT_COLUMNS
            ]
        )
    else:
        inserted = new_rows.select(*[F.col(f"first.{c}").alias(c) for c in DEPLOYMENT_COLUMNS])
        if changes_only:
            return inserted
        updated = stored.select(*DEPLOYMENT_COLUMNS)
    return updated.unionByName(inserted)


def _upsert(
    stored: DataFrame, observations: DataFrame, keys: list[str], columns: list[str], changes_only: bool = False
) -> DataFrame:
    """Latest observation wins for every column except ``created_at``.

    ``created_at`` keeps the stored value, or the earliest observation's for a
    new key. NULLs in the latest observation overwrite stored values.
    """
    obs = observations.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
    per_key = obs.groupBy(*keys).agg(
        F.max_by(_row(columns), _order()).alias("last"),
        F.min_by(F.col("created_at"), _order()).alias("first_created"),
    )
    both, new_rows = _matched(stored, per_key, keys, changes_only)
    in_batch = F.col("b.last").isNotNull()
    updated = both.select(
        *[
            (F.col("s.created_at") if c == "created_at" else F.when(in_batch, F.col(f"b.last.{c}")).otherwise(F.col(f"s.{c}"))).alias(c)
            for c in columns
        ]
    )
    inserted = new_rows.select(*[(F.col("first_created") if c == "created_at" else F.col(f"last.{c}")).alias(c) for c in columns])
    return updated.unionByName(inserted)


def merge_pull_requests(stored: DataFrame, observations: DataFrame, changes_only: bool = False) -> DataFrame:
    """Upsert merged-PR observations (already filtered to the tracked branch)."""
    return _upsert(stored, observations, ["repository", "pr_number"], PULL_REQUEST_COLUMNS, changes_only)


def merge_incidents(stored: DataFrame, observations: DataFrame, changes_only: bool = False) -> DataFrame:
    """Upsert production-incident observations; a reopened issue gets a NULL close time."""
    return _upsert(stored, observations, ["repository", "issue_number"], INCIDENT_COLUMNS, changes_only)


def repository_teams(responses: DataFrame) -> DataFrame:
    """Each repository's teams from its latest usable lookup, joined with ``', '``.

    A lookup is usable when it returned 200 with a JSON array body. An empty
    array gives a NULL team.
    """
    from cadence.sources.teams import team_arrays

    latest = team_arrays(responses).groupBy("repository").agg(
        F.max_by(F.col("teams"), F.struct("collected_at", "response_id")).alias("teams")
    )
    names = F.transform("teams", lambda t: t["name"])
    return latest.select("repository", F.when(F.size("teams") > 0, F.array_join(names, ", ")).alias("team"))


def merge_repositories(stored: DataFrame, deployed: DataFrame, teams: DataFrame, as_of) -> DataFrame:
    """Register deployed repositories; set a team only where the stored one is NULL.

    ``deployed`` has a ``repository`` column (the recent deployments);
    ``teams`` is :func:`repository_teams` output. Teams are looked up only for
    ``owner/name`` names with exactly one slash. New names are active, with
    ``created_at = updated_at = as_of``; ``product`` and ``is_active`` are never
    changed.
    """
    ts = F.lit(instant(as_of))
    names = deployed.select(F.col("repository").alias("name")).where(F.col("name").isNotNull()).distinct()
    two_part = F.size(F.split(F.col("name"), "/", -1)) == 2
    batch = names.join(teams.select(F.col("repository").alias("name"), F.col("team").alias("new_team")), "name", "left").select(
        "name", F.when(two_part, F.col("new_team")).alias("new_team")
    )
    both, new_rows = _matched(stored, batch, ["name"])
    fill = F.col("s.team").isNull() & F.col("b.new_team").isNotNull()
    updated = both.select(
        F.col("s.name").alias("name"),
        F.when(fill, F.col("b.new_team")).otherwise(F.col("s.team")).alias("team"),
        F.col("s.product").alias("product"),
        F.col("s.is_active").alias("is_active"),
        F.col("s.created_at").alias("created_at"),
        F.when(fill, ts).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )
    inserted = new_rows.select(
        "name",
        F.col("new_team").alias("team"),
        F.lit(None).cast("string").alias("product"),
        F.lit(True).alias("is_active"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )
    return updated.unionByName(inserted)


def merge_daily_metrics(
    stored: DataFrame, deployments: DataFrame, as_of, whole_days: bool = False, since: dt.datetime | None = None
) -> DataFrame:
    """Refresh the stored daily rollup from deployments of the last 24 hours.

    Groups are (UTC date, repository, folded environment). A stored row
    matching a group (its environment folded) gets the group's counts and
    ``calculated_at = as_of``; unmatched groups are added. By default the
    window is a rolling 24 h, so a whole date is rewritten from only its last
    24 h of deployments; ``whole_days=True`` starts the window at midnight, and
    ``since`` gives its start.
    """
    cut = instant(as_of)
    since = since or cut - dt.timedelta(hours=24)
    if whole_days:
        since = dt.datetime.combine(since.date(), dt.time(), dt.timezone.utc)
    ts = F.lit(cut)
    recent = deployments.where(F.col("created_at") >= F.lit(since))
    groups = daily_deployment_metrics(recent).withColumnRenamed("environment", "_env")
    keyed = stored.withColumn("_env", fold("environment"))
    keys = ["date", "repository", "_env"]
    both, new_rows = _matched(keyed, groups, keys)
    counts = ["total_deployments", "successful_deployments", "failed_deployments"]
    refreshed = F.col("b.total_deployments").isNotNull()
    updated = both.select(
        *[F.col(f"s.{c}").alias(c) for c in ("date", "repository", "environment")],
        *[F.when(refreshed, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in counts],
        F.when(refreshed, ts).otherwise(F.col("s.calculated_at")).alias("calculated_at"),
    )
    inserted = new_rows.select("date", "repository", F.col("_env").alias("environment"), *counts, ts.alias("calculated_at"))
    return updated.unionByName(inserted)
