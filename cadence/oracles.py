"""Independent SQL statements of what the named queries return.

Each ``<query>.sql`` beside the operator code states the query's result in
DuckDB SQL over the stored tables registered as views under their names.
They are used to test the Spark jobs; nothing in the library runs them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE.glob("*/sql/*.sql"))}


def load(name: str) -> str:
    return sql_files()[name].read_text()


def load_all() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}
