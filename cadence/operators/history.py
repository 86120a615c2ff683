"""What the landed feeds say about records over time, and where stored tables lag behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.text import fold
from cadence.operators.merge import OBSERVATION_ORDER
from cadence.sources.pages import page_nodes

RECORD = ("fact", "repository", "record_id")


def _observations(pages: DataFrame, kind: str, fact: str, record_id: Column, status: Column) -> DataFrame:
    """Distinct observations of every record; copies of a page give the same ones."""
    return (
        page_nodes(pages, kind)
        .select(F.lit(fact).alias("fact"), "repository", record_id.cast("string").alias("record_id"), status.alias("status"), *OBSERVATION_ORDER)
        .where(F.col("record_id").isNotNull())
        .distinct()
    )


def status_history(deployment_pages: DataFrame, issue_pages: DataFrame) -> DataFrame:
    """One row per unbroken run of equal status of every landed deployment and issue.

    A run is valid from the landing time of its first observation until the
    record's next run. A status that comes back starts a new run. All steps
    share one shuffle by record.
    """
    node = F.col("node")
    seen = _observations(
        deployment_pages, "deployments", "deployment", node["id"], F.coalesce(node["latestStatus"]["state"], F.lit("pending"))
    ).unionByName(_observations(issue_pages, "issues", "issue", node["number"], F.lower(node["state"])))

    in_order = Window.partitionBy(*RECORD).orderBy(*OBSERVATION_ORDER)
    same = F.col("status").eqNullSafe(F.lag("status").over(in_order)) & (F.row_number().over(in_order) > 1)
    runs = (
        seen.withColumn("_new", F.when(same, 0).otherwise(1))
        .withColumn("change_no", F.sum("_new").over(in_order).cast("int"))
        .groupBy(*RECORD, "change_no")
        .agg(F.min("status").alias("status"), F.min("collected_at").alias("valid_from"), F.count(F.lit(1)).alias("observations"))
    )
    by_run = Window.partitionBy(*RECORD).orderBy("change_no")
    return runs.select(*RECORD, "change_no", "status", "valid_from", F.lead("valid_from").over(by_run).alias("valid_to"), "observations")


def stale_records(stored: DataFrame, observations: DataFrame, fact: str, keys: list[str], value: str) -> DataFrame:
    """Landed records that are not stored, or whose stored ``value`` is outdated.

    ``observations`` are normalized rows with their order; the latest of each
    key counts. A stored row collected later than that is not outdated. Values
    compare without case and trailing spaces. The landed keys are the smaller
    side, so the stored table is only probed for them.
    """
    landed = (
        observations.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(F.col("repository").alias("of"), F.col(value).alias("value"), "collected_at"), F.struct(*OBSERVATION_ORDER)).alias("landed"))
    )
    held = stored.select(*keys, F.struct(F.col(value).alias("value"), "collected_at").alias("held")).join(landed.select(*keys), keys, "left_semi")
    later = F.coalesce(F.col("held.collected_at") > F.col("landed.collected_at"), F.lit(False))
    differs = ~fold("held.value").eqNullSafe(fold("landed.value"))
    problem = F.when(F.col("held").isNull(), "missing").when(differs & ~later, "outdated")
    return (
        landed.join(held, keys, "left")
        .select(
            F.lit(fact).alias("fact"), F.col("landed.of").alias("repository"), F.col(keys[-1]).cast("string").alias("record_id"),
            problem.alias("problem"), F.col("held.value").alias("stored_value"), F.col("landed.value").alias("landed_value"),
            F.col("landed.collected_at").alias("landed_at"),
        )
        .where(F.col("problem").isNotNull())
    )
