"""Strict checks of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json(text: str) -> Column:
    """Whether a column holds exactly one valid JSON value; false for NULL.

    Spark's JSON functions read the first value and ignore what follows it, and
    some accept single quotes. The variant parser rejects loose syntax, and a
    text that makes an array of one element when put in brackets is one value.
    """
    one_value = F.json_array_length(F.concat(F.lit("["), F.col(text), F.lit("]"))) == 1
    return F.coalesce(F.try_parse_json(text).isNotNull() & one_value, F.lit(False))
