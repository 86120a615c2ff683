"""Row filters and the dashboard's shared slicers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.forms import PRODUCT_HEADING, form_field
from cadence.functions.labels import is_incident_labelled
from cadence.functions.text import fold_ws, split_list
from cadence.functions.timeutil import instant, utc_date
from cadence.sources.pages import scan_issue_pages


def filter_environments(deployments: DataFrame, environments: str | Iterable[str] | None) -> DataFrame:
    """Keep deployments whose environment equals an allow-list entry exactly.

    The list is comma-separated text (or a list); entries are trimmed and blanks
    dropped; an empty list keeps every row.
    """
    allowed = split_list(environments)
    if not allowed:
        return deployments
    return deployments.where(F.col("environment").isin(allowed))


def within_lookback(df: DataFrame, column: str, span_hours: float, as_of) -> DataFrame:
    """Keep rows with ``column >= as_of - span``; later rows (clock skew) are kept too."""
    since = instant(as_of) - dt.timedelta(hours=span_hours)
    return df.where(F.col(column) >= F.lit(since))


def filter_merged_prs(prs: DataFrame, base_branch: str = "main") -> DataFrame:
    """Keep PRs merged into exactly ``base_branch`` with a merge time and a non-empty merge SHA."""
    return prs.where(
        (F.col("base_branch") == base_branch)
        & F.col("merged_at").isNotNull()
        & F.col("merge_commit_sha").isNotNull()
        & (F.col("merge_commit_sha") != "")
    )


def filter_incident_labels(issues: DataFrame) -> DataFrame:
    """Keep issues labelled as production incidents (see :mod:`cadence.functions.labels`)."""
    return issues.where(is_incident_labelled("labels"))


def extract_form_field(issue_pages: DataFrame, heading: str = PRODUCT_HEADING) -> DataFrame:
    """The form field under ``heading`` for each distinct issue node of the landed pages."""
    nodes = scan_issue_pages(issue_pages)
    return nodes.select("page_id", "repository", "issue_number", form_field("body", heading).alias("product")).dropDuplicates(
        ["page_id", "repository", "issue_number"]
    )


def _in_list(col: str, values: list[str], folded: bool) -> F.Column:
    if folded:
        return F.coalesce(fold_ws(col).isin([v.strip().lower() for v in values]), F.lit(False))
    return F.col(col).isin(values)


def apply_slicers(
    deployments: DataFrame,
    pull_requests: DataFrame,
    incidents: DataFrame,
    dates: tuple[str, str] | None = None,
    repositories: list[str] | None = None,
    environments: list[str] | None = None,
    products: list[str] | None = None,
) -> dict[str, DataFrame]:
    """Apply the shared report filters to the three facts.

    Dates (inclusive, on the UTC date of ``created_at``) and repositories
    (exact) apply to every fact; environments to deployments only and
    products to incidents only, both ignoring case and surrounding white
    space. An empty list applies no filter. Returns the filtered facts.
    """

    def common(df: DataFrame) -> DataFrame:
        if dates:
            lo, hi = dt.date.fromisoformat(dates[0]), dt.date.fromisoformat(dates[1])
            day = utc_date("created_at")
            # Coarse instant bounds let the scan skip row groups; the date test is exact.
            df = df.where(
                (F.col("created_at") >= F.lit(dt.datetime.combine(lo, dt.time(), dt.timezone.utc)))
                & (F.col("created_at") < F.lit(dt.datetime.combine(hi + dt.timedelta(days=1), dt.time(), dt.timezone.utc)))
                & (day >= F.lit(lo))
                & (day <= F.lit(hi))
            )
        if repositories:
            df = df.where(F.col("repository").isin(list(repositories)))
        return df

    d = common(deployments)
    if environments:
        d = d.where(_in_list("environment", list(environments), folded=True))
    i = common(incidents)
    if products:
        i = i.where(_in_list("product", list(products), folded=True))
    return {"deployments": d, "pull_requests": common(pull_requests), "incidents": i}


def sliced_records(sliced: dict[str, DataFrame]) -> DataFrame:
    """The surviving records of :func:`apply_slicers` as (fact, repository, record_id, created_at)."""
    return (
        sliced["deployments"].select(F.lit("deployment").alias("fact"), "repository", F.col("deployment_id").alias("record_id"), "created_at")
        .unionByName(
            sliced["pull_requests"].select(
                F.lit("pull_request").alias("fact"), "repository", F.col("pr_number").cast("string").alias("record_id"), "created_at"
            )
        )
        .unionByName(
            sliced["incidents"].select(
                F.lit("incident").alias("fact"), "repository", F.col("issue_number").cast("string").alias("record_id"), "created_at"
            )
        )
    )
