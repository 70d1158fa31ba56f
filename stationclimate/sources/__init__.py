"""Reading the raw inputs and writing and reading the stored tables."""

from stationclimate.sources.raw import (
    REPORT_FIELDS,
    STATION_FIELDS,
    read_table,
    read_reports,
    read_stations,
    read_reports_csv,
    read_stations_csv,
)
from stationclimate.sources.store import (
    work_root,
    job_dir,
    run_dir,
    ensure_checkpoint_dir,
    write_table,
    read_like,
    read_years,
    write_years,
    upsert_years,
    replace_groups,
)

__all__ = [
    "REPORT_FIELDS",
    "STATION_FIELDS",
    "read_table",
    "read_reports",
    "read_stations",
    "read_reports_csv",
    "read_stations_csv",
    "work_root",
    "job_dir",
    "run_dir",
    "ensure_checkpoint_dir",
    "write_table",
    "read_like",
    "read_years",
    "write_years",
    "upsert_years",
    "replace_groups",
]
