"""Readers that turn raw delivered text into typed tables.

Every reader keeps malformed input auditable: rows that cannot be read either
become NULL fields (observations) or are set aside in a quarantine table
(catalogue lines, daily lines) instead of failing the job.
"""

from meteoframe.sources.tables import read_table
from meteoframe.sources.observations import (
    OBSERVATION_SCHEMA,
    observations_from_records,
    read_observations,
    read_observation_csv,
    invalid_observations,
)
from meteoframe.sources.stations import (
    STATION_LINE_LAYOUT,
    CATALOGUE_LAYOUT,
    read_station_lines,
    read_station_catalogue,
    invalid_station_lines,
    station_line_problem,
)
from meteoframe.sources.daily_text import (
    DAILY_FIELDS,
    scan_lines,
    scan_numbered_lines,
    drop_header_lines,
    drop_missing_lines,
    drop_missing_fields,
    parse_daily,
    invalid_daily_lines,
    read_days,
)
from meteoframe.sources.areas import AREA_SCHEMA, read_area_codes, read_area_file

__all__ = [
    "read_table",
    "OBSERVATION_SCHEMA",
    "observations_from_records",
    "read_observations",
    "read_observation_csv",
    "invalid_observations",
    "STATION_LINE_LAYOUT",
    "CATALOGUE_LAYOUT",
    "read_station_lines",
    "read_station_catalogue",
    "invalid_station_lines",
    "station_line_problem",
    "DAILY_FIELDS",
    "scan_lines",
    "scan_numbered_lines",
    "drop_header_lines",
    "drop_missing_lines",
    "drop_missing_fields",
    "parse_daily",
    "invalid_daily_lines",
    "read_days",
    "AREA_SCHEMA",
    "read_area_codes",
    "read_area_file",
]
