"""Column expressions: parsing raw text fields and the scalar rules of the analysis."""

from stationclimate.functions.parsing import (
    is_missing,
    parse_number,
    parse_time_parts,
    parse_time,
    text_or_null,
)
from stationclimate.functions.exprs import (
    round_half_even,
    ratio_half_even,
    micro_units,
    ymd_label,
    quarter_of,
    wind_sector,
    degree_distance,
    feature_distance,
    nearest_label,
)

__all__ = [
    "is_missing",
    "parse_number",
    "parse_time_parts",
    "parse_time",
    "text_or_null",
    "round_half_even",
    "ratio_half_even",
    "micro_units",
    "ymd_label",
    "quarter_of",
    "wind_sector",
    "degree_distance",
    "feature_distance",
    "nearest_label",
]
