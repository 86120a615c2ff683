"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.session import scratch_path

#: Words are runs of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, so later steps never repeat the work, and the copy
    survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def computed_once(column: Column) -> Column:
    """A column that later expressions read instead of computing it again, for use in a select of its own.

    The optimizer merges plain projections, and a lambda function would then
    compute the column for each element. It does not merge a generator.
    """
    return F.explode(F.array(column))
