"""Text folding used wherever stored values compare loosely.

Statuses, states and environments in the stored tables compare ignoring case
and trailing spaces (``'Production '`` equals ``'production'``, ``'prod'`` does
not). Identifiers, SHAs and repository names always compare exactly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: ColumnOrName) -> Column:
    """Lower case with trailing spaces removed; NULL stays NULL."""
    return F.lower(F.rtrim(_col(c)))


def fold_ws(c: ColumnOrName) -> Column:
    """Lower case with leading and trailing white space (any Unicode space) removed."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


def status_is(c: ColumnOrName, value: str) -> Column:
    """True when the status equals ``value`` ignoring case and trailing spaces; NULL is false."""
    return F.coalesce(fold(c) == value.lower(), F.lit(False))


def status_in(c: ColumnOrName, values: Iterable[str]) -> Column:
    """True when the folded status is one of ``values``; NULL is false."""
    return F.coalesce(fold(c).isin([v.lower() for v in values]), F.lit(False))


def is_production(c: ColumnOrName = "environment") -> Column:
    """Environment equal to ``production`` ignoring case and trailing spaces."""
    return status_is(c, "production")


def split_list(text: str | Iterable[str] | None) -> list[str]:
    """Split a comma-separated allow-list: entries trimmed, blanks dropped."""
    if text is None:
        return []
    items = text.split(",") if isinstance(text, str) else list(text)
    return [item.strip() for item in items if item and item.strip()]
