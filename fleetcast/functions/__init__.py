"""Column expressions shared by every job: parsing raw text, keys and labels."""

from fleetcast.functions.columns import (
    aircraft_from_file_name,
    is_bad_number,
    key_bucket,
    reading_day,
    reading_time,
    reading_value,
    request_day,
    unscheduled_condition,
    verdict,
)

__all__ = [
    "aircraft_from_file_name",
    "is_bad_number",
    "key_bucket",
    "reading_day",
    "reading_time",
    "reading_value",
    "request_day",
    "unscheduled_condition",
    "verdict",
]
