"""Keep the repository registry current from deployment pages and team lookups.

Both feeds are one stream, aggregated to two minima for each repository: when a
page first showed a recent deployment of it, and its earliest usable team
lookup. The registry follows from these and the stored one, so the order in
which pages and lookups arrive, repeats and restarts make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.timeutil import INTERVAL_MICROS, plus_micros
from cadence.sources.pages import scan_deployment_pages
from cadence.sources.schemas import REPOSITORIES, TEAM_RESPONSES
from cadence.sources.teams import team_arrays


def repository_facts(pages: DataFrame, responses: DataFrame, lookback_hours: float = 24) -> DataFrame:
    """name, first_seen and answer (collected_at, response_id, team) of every repository in either feed.

    A repository is seen where a page has a deployment created at most
    ``lookback_hours`` before the page landed. Its answer is the earliest
    lookup that names a team; only ``owner/name`` names with one slash have one.
    """
    recent = F.col("created_at") >= plus_micros("collected_at", -int(lookback_hours * INTERVAL_MICROS["hour"]))
    seen = scan_deployment_pages(pages).where(F.col("repository").isNotNull() & recent).select(
        F.col("repository").alias("name"), F.col("collected_at").alias("seen_at")
    )
    names = F.array_join(F.transform("teams", lambda team: team["name"]), ", ")
    one_slash = F.length("repository") - F.length(F.replace("repository", F.lit("/"), F.lit(""))) == 1
    answers = team_arrays(responses).where((F.size("teams") > 0) & one_slash).select(
        F.col("repository").alias("name"), F.struct("collected_at", "response_id", names.alias("team")).alias("answer")
    )
    both = seen.unionByName(answers, allowMissingColumns=True)
    return both.groupBy("name").agg(F.min("seen_at").alias("first_seen"), F.min("answer").alias("answer"))


def current_registry(stored: DataFrame, facts: DataFrame) -> DataFrame:
    """The stored registry with repositories seen since, and teams for those that had none.

    Other stored rows stay as they are. A new or changed row is dated by the
    later of the first page and the lookup that it comes from.
    """
    seen = facts.where(F.col("first_seen").isNotNull()).withColumnRenamed("name", "seen_name")
    both = stored.join(seen, F.col("name") == F.col("seen_name"), "full_outer")
    new = F.col("name").isNull()
    changed = new | (F.col("team").isNull() & F.col("answer.team").isNotNull())
    return both.select(
        F.coalesce("name", "seen_name").alias("name"), F.when(changed, F.col("answer.team")).otherwise(F.col("team")).alias("team"), "product",
        F.when(new, True).otherwise(F.col("is_active")).alias("is_active"), F.coalesce("created_at", "first_seen").alias("created_at"),
        F.when(changed, F.greatest("first_seen", "answer.collected_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
