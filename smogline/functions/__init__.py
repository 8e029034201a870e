"""Column expressions shared by the jobs."""

from smogline.functions.columns import (
    CITY_DELIMITER,
    city_of,
    mean_nonzero,
    parse_id,
    parse_number,
    round_half_away,
    utc_text_to_local,
)

__all__ = [
    "CITY_DELIMITER",
    "city_of",
    "mean_nonzero",
    "parse_id",
    "parse_number",
    "round_half_away",
    "utc_text_to_local",
]
