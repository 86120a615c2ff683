"""Sources and sinks: typed stored tables, landed API pages and team lookups."""

from cadence.sources.tables import read_table, read_tables, write_table, table_path, STORED_TABLES
from cadence.sources.pages import (
    parse_pages,
    page_nodes,
    scan_deployment_pages,
    scan_pull_request_pages,
    scan_issue_pages,
    failed_pages,
    PageError,
)
from cadence.sources.teams import scan_team_responses

__all__ = [
    "read_table",
    "read_tables",
    "write_table",
    "table_path",
    "STORED_TABLES",
    "parse_pages",
    "page_nodes",
    "scan_deployment_pages",
    "scan_pull_request_pages",
    "scan_issue_pages",
    "failed_pages",
    "PageError",
    "scan_team_responses",
]
