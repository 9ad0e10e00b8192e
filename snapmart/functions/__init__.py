"""Column expressions: typing rules, calendar helpers, text normalisation, geo."""

from snapmart.functions.dates import (
    hour_stamp, snapshot_day, snapshot_load_ts, sunday_week,
)
from snapmart.functions.text import normalize_text
from snapmart.functions.typing import type_listing

__all__ = [
    "hour_stamp", "snapshot_day", "snapshot_load_ts", "sunday_week",
    "normalize_text", "type_listing",
]
