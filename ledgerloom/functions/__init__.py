"""Column expressions used across the warehouse; all run inside the JVM."""

from ledgerloom.functions.parsing import (
    cast_decimal,
    normalize_email,
    parse_bool,
    parse_date_multi,
    parse_int,
    parse_iso_timestamp,
    parse_timestamp_multi,
)
from ledgerloom.functions.columns import (
    FAR_FUTURE,
    close_open_interval,
    day_date,
    day_start,
    health_status,
    null_key_reason,
    row_to_json,
    safe_rate,
    scd_version_key,
)

__all__ = [
    "FAR_FUTURE",
    "cast_decimal",
    "close_open_interval",
    "day_date",
    "day_start",
    "health_status",
    "normalize_email",
    "null_key_reason",
    "parse_bool",
    "parse_date_multi",
    "parse_int",
    "parse_iso_timestamp",
    "parse_timestamp_multi",
    "row_to_json",
    "safe_rate",
    "scd_version_key",
]
