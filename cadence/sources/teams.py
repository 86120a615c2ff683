"""Scan of REST team lookups: one row per team of a successful response."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.jsontext import is_json
from cadence.sources.schemas import TEAM_ARRAY


def team_arrays(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is a valid JSON array, with the parsed ``teams``."""
    return responses.where((F.col("status_code") == 200) & is_json("body") & F.json_array_length("body").isNotNull()).withColumn(
        "teams", F.from_json("body", TEAM_ARRAY)
    )


def scan_team_responses(responses: DataFrame) -> DataFrame:
    """One row per team of each usable response, with its 0-based position in the array."""
    return team_arrays(responses).select(
        "response_id",
        "repository",
        "collected_at",
        F.posexplode("teams").alias("position", "team"),
    ).select(
        "response_id",
        "repository",
        "collected_at",
        F.col("position").cast("int").alias("position"),
        F.col("team.name").alias("team_name"),
        F.col("team.slug").alias("slug"),
        F.col("team.permission").alias("permission"),
    )
