"""Stored tables that a run brings up to date together.

A run writes every date of a table that it changes as a whole, in folders of its
own, ``<root>/<table>/run=<run>/<date column>=<date>``. When all tables are
written, one marker makes the run visible. Readers take each date from the
latest visible run that wrote it, so they never see half a run, nor one table
newer than another, and no read folds old changes. Nothing is overwritten or
deleted; folders that later runs have replaced are left to a retention job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.timeutil import utc_date
from cadence.plans.concurrent import run_all
from cadence.sources.publish import MARKERS, _fs, mark_published, new_version
from cadence.sources.schemas import TABLE_KEYS, TABLE_SCHEMAS
from cadence.sources.tables import PARTITION_DATE, write_table


class TableStore:
    """The tables under ``root``; ``before`` gives each table as it was before the first run."""

    def __init__(self, spark: SparkSession, root: str, before: Callable[[str], DataFrame]):
        self.spark, self.root, self.before = spark, root.rstrip("/"), before

    def _folders(self, name: str) -> dict[str, str] | None:
        """The folder that holds each date, by the date's folder name; None before the table's first run."""
        fs, markers = _fs(self.spark, f"{self.root}/{MARKERS}")
        visible = {f"run={status.getPath().getName()}" for status in fs.listStatus(markers)} if fs.exists(markers) else set()
        found = None
        for status in sorted(fs.globStatus(_fs(self.spark, f"{self.root}/{name}/run=*")[1]) or [], key=lambda s: s.getPath().getName()):
            run = status.getPath().getName()
            if run in visible:
                dates = [part.getPath().getName() for part in fs.listStatus(status.getPath()) if part.isDirectory()]
                found = (found or {}) | {date: f"{run}/{date}" for date in dates}
                if PARTITION_DATE[name] is None:
                    found = {"": run}
        return found

    def read(self, name: str, dates: Iterable | None = None) -> DataFrame:
        """A table as of the last visible run; with ``dates``, only rows of those UTC dates are read."""
        folders, schema = self._folders(name), TABLE_SCHEMAS[name]
        if folders is None:
            rows = self.before(name)
            return rows if dates is None else rows.where(_date_of(name).isin(list(dates)))
        if dates is not None:
            wanted = {str(date) for date in dates}
            folders = {date: folder for date, folder in folders.items() if date.rpartition("=")[2] in wanted}
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{name}"
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{folder}" for folder in folders.values()])
        return rows.select(*schema.fieldNames())

    def commit(self, tables: dict[str, tuple[DataFrame, DataFrame]], reports: dict[str, DataFrame] | None = None) -> str:
        """Write a run and make it visible; returns the run's folder of reports.

        ``tables`` has each table as a whole and its new and changed rows. Only
        the first run, and tables without dates, are written as a whole.
        """
        run = new_version()
        reports_path = f"{self.root}/_reports/run={run}"
        actions = {name: lambda df=df, name=name: df.write.parquet(f"{reports_path}/{name}") for name, df in (reports or {}).items()}
        for name, (table, changes) in tables.items():
            actions[f"table {name}"] = lambda name=name, table=table, changes=changes: self._write(name, run, table, changes)
        run_all(actions)
        mark_published(self.spark, self.root, run)
        return reports_path

    def _write(self, name: str, run: str, table: DataFrame, changes: DataFrame) -> None:
        if self._folders(name) is not None and PARTITION_DATE[name] is not None:
            dates = [row[0] for row in changes.select(_date_of(name)).distinct().collect()]
            if not dates:
                return
            kept = self.read(name, dates).join(changes, TABLE_KEYS[name], "left_anti")
            table = kept.unionByName(changes)
        write_table(table, f"{self.root}/{name}/run={run}", name)


def _date_of(name: str):
    return F.col("date") if PARTITION_DATE[name] == "date" else utc_date(PARTITION_DATE[name])
