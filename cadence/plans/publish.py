"""Publishing: typed export of the stored tables, SQL views, and the report refresh."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import correlate, measures, reports
from cadence.plans.concurrent import DEFAULT_PARALLEL_JOBS, run_all
from cadence.sources.publish import mark_published, new_version, read_published
from cadence.sources.tables import STORED_TABLES, write_table


def export_reporting_tables(tables: dict[str, DataFrame], out_dir: str, max_workers: int = DEFAULT_PARALLEL_JOBS) -> DataFrame:
    """Write the five stored tables under ``out_dir`` for BI, partitioned by date.

    Facts are partitioned by the UTC date of ``created_at``, the rollup by
    ``date``, repositories unpartitioned. Rows are written as read. Each
    table is written as a new version and published atomically
    (:mod:`cadence.sources.publish`), so a rerun replaces what readers see in
    one step. Returns ``(table, row_count)`` counted from the published copies.
    """
    spark = next(iter(tables.values())).sparkSession
    version = new_version()

    def export(name: str):
        def action():
            dest = os.path.join(out_dir, name)
            write_table(tables[name], os.path.join(dest, version), name, mode="errorifexists")
            mark_published(spark, dest, version)

        return action

    run_all({name: export(name) for name in STORED_TABLES}, max_workers)
    counts = []
    for name in STORED_TABLES:
        written = read_published(spark, os.path.join(out_dir, name))
        counts.append(written.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


#: Names under which the views are registered for ad-hoc SQL.
CFR_VIEW = "vw_cfr_analysis"
LEAD_TIME_VIEW = "vw_lead_time_analysis"


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register the stored tables and the two analysis views as temporary views.

    Returns the registered names. The views are lazy DataFrames, so a SQL
    query over them is planned (and pruned) together with its own filters.
    """
    names = []
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    correlate.cfr_analysis(tables["deployments"], tables["incidents"]).createOrReplaceTempView(CFR_VIEW)
    correlate.lead_time_analysis(tables["pull_requests"], tables["deployments"]).createOrReplaceTempView(LEAD_TIME_VIEW)
    return names + [CFR_VIEW, LEAD_TIME_VIEW]


def shared_intermediates(tables: dict[str, DataFrame], folder: str | None = None) -> dict[str, DataFrame]:
    """The correlation results several datasets share: CFR flags and lead-time pairs.

    With ``folder`` they are computed once and written there (a lineage cut
    that survives executor loss), and the datasets read the written copies.
    """
    d, p, i = tables["deployments"], tables["pull_requests"], tables["incidents"]
    shared = {
        "flags": measures.flagged(d.select("deployment_id", "repository", "created_at"), i),
        "pairs": measures.lead_time_minutes(p, d),
    }
    if folder is None:
        return shared
    spark = d.sparkSession
    paths = {name: os.path.join(folder, f"{name}-{new_version()}") for name in shared}
    run_all({name: (lambda df=df, path=paths[name]: df.write.parquet(path)) for name, df in shared.items()})
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def report_datasets(
    tables: dict[str, DataFrame], period: tuple[str, str], shared: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Every dataset behind the four dashboard pages, lazily."""
    d, p, i = tables["deployments"], tables["pull_requests"], tables["incidents"]
    shared = shared or {}
    flags, pairs = shared.get("flags"), shared.get("pairs")
    return {
        "scorecard": reports.scorecard(d, p, i, period, flags=flags, pairs=pairs),
        "weekly_scorecard": reports.weekly_scorecard(d, p, i, flags=flags, pairs=pairs),
        "deployment_trend": reports.deployment_trend(d),
        "deployment_breakdown": reports.deployment_breakdown(d),
        "deployment_success_rate": reports.deployment_success_rate(d),
        "lead_time_trend": reports.lead_time_trend(p, d, pairs=pairs),
        "lead_time_histogram": reports.lead_time_histogram(p, d, pairs=pairs),
        "lead_time_by_repository": reports.lead_time_by_repository(p, d, pairs=pairs),
        "cfr_trend": reports.cfr_trend(d, i, flags=flags),
        "cfr_by_repository": reports.cfr_by_repository(d, i, flags=flags),
        "cfr_by_product": reports.cfr_by_product(d, i),
        "incident_details": reports.incident_details(i, d),
        "mttr_trend": reports.mttr_trend(i),
        "mttr_by_repository": reports.mttr_by_repository(i),
        "incident_timeline": reports.incident_timeline(i),
        "team_scorecard": reports.team_scorecard(d, p, i, tables["repositories"], flags=flags, pairs=pairs),
    }


def refresh_report_datasets(
    tables: dict[str, DataFrame], out_dir: str, period: tuple[str, str], max_workers: int = DEFAULT_PARALLEL_JOBS
) -> DataFrame:
    """Compute and publish every report dataset; returns (dataset, rows, path) per dataset.

    Each run writes ``<out_dir>/<dataset>/<version>/`` and then publishes the
    version (:mod:`cadence.sources.publish`), so dashboards switch to a
    complete refresh in one step and earlier refreshes stay untouched. The
    correlation results several datasets share are computed once per run.
    """
    spark = tables["deployments"].sparkSession
    version = new_version()
    shared = shared_intermediates(tables, os.path.join(out_dir, "_shared", version))
    datasets = report_datasets(tables, period, shared)
    rows = [(name, os.path.join(out_dir, name, version)) for name in datasets]
    run_all(
        {name: (lambda df=datasets[name], path=path: df.write.parquet(path)) for name, path in rows},
        max_workers,
    )
    for name in datasets:
        mark_published(spark, os.path.join(out_dir, name), version)
    parts = [
        spark.read.parquet(path).agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows"), F.lit(path).alias("path"))
        for name, path in rows
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
