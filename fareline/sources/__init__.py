"""Reading delivered monthly trip files and fitting them to staging form."""

from fareline.sources.deliveries import (
    MissingMonthError,
    conform_schema,
    file_name,
    read_landing_table,
    read_monthly_files,
    scan_month,
    tag_provenance,
)

__all__ = [
    "MissingMonthError",
    "conform_schema",
    "file_name",
    "read_landing_table",
    "read_monthly_files",
    "scan_month",
    "tag_provenance",
]
