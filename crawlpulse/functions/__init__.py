"""Column expressions used across crawlpulse."""

from crawlpulse.functions.parsing import account_code, is_present, parse_count, parse_local_time
from crawlpulse.functions.timecalc import (
    elapsed_seconds,
    hour_bucket,
    local_date,
    rounded_rate,
    time_text,
    zone_date,
)

__all__ = [
    "account_code",
    "is_present",
    "parse_count",
    "parse_local_time",
    "elapsed_seconds",
    "hour_bucket",
    "local_date",
    "rounded_rate",
    "time_text",
    "zone_date",
]
