"""Release notes: which pull requests each production release shipped first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.asof import latest_values, production_releases
from cadence.operators.outages import earlier_maximum


def _mirrored(time: str) -> Column:
    """A time mirrored at the epoch, so that the next event becomes the latest one."""
    return F.timestamp_micros(-F.unix_micros(time))


def release_changelog(deployments: DataFrame, pull_requests: DataFrame, base_branch: str = "main") -> DataFrame:
    """The changes that each production release was the first to contain, and those still waiting.

    A release contains all changes merged up to its commit: up to the latest
    change that was merged as that commit, or, if there is none, up to the
    commit's first release. Only a release that reaches further than all before
    it ships anything, so redeploys and rollbacks do not, and each change
    belongs to the first of them that reaches it. Changes that no release
    contains form one row per repository without a release.
    """
    changes = pull_requests.where(F.col("base_branch") == base_branch).select(
        "repository", "pr_number", "title", "author", "merged_at", "merge_commit_sha"
    )
    releases = production_releases(deployments).select("repository", "deployment_id", "created_at", "commit_sha")
    merged = changes.groupBy("repository", F.col("merge_commit_sha").alias("commit_sha")).agg(F.max("merged_at").alias("_merged"))
    reach = (
        releases.groupBy("repository", "commit_sha").agg(F.min("created_at").alias("_released"))
        .join(merged, ["repository", "commit_sha"], "left")
        .select("repository", "commit_sha", F.coalesce("_merged", "_released").alias("reach"))
    )
    reaching = earlier_maximum(
        releases.join(reach, ["repository", "commit_sha"]), ["repository"], "created_at", "deployment_id", "reach", "_before"
    ).where(F.col("_before").isNull() | (F.col("reach") > F.col("_before"))).withColumn("_reach", _mirrored("reach"))
    release = F.struct("deployment_id", F.col("created_at").alias("released_at"), "commit_sha")
    shipped = latest_values(
        changes.withColumn("_merged", _mirrored("merged_at")), reaching, ["repository"], "_merged", "_reach", "deployment_id", {"release": release}
    )
    listed = F.sort_array(F.collect_list(F.struct("merged_at", "pr_number", "title", "author")))
    notes = shipped.groupBy("repository", "release").agg(listed.alias("changes"))
    named = F.filter(F.transform("changes", lambda c: c["author"]), lambda author: author.isNotNull() & (author != "unknown"))
    return notes.select(
        "repository", "release.deployment_id", "release.released_at", "release.commit_sha",
        F.transform("changes", lambda c: c["pr_number"]).alias("pr_numbers"), F.transform("changes", lambda c: c["title"]).alias("titles"),
        F.array_sort(F.array_distinct(named)).alias("authors"),
    )
