"""Column expressions shared by the jobs; all are built-in Spark functions."""

from clickwise.functions.dates import (
    epoch_day_parts,
    event_date,
    event_hour_start,
    event_time,
    valid_epoch,
)
from clickwise.functions.numbers import lenient_number, reads_as_campaign_number
from clickwise.functions.text import referer_host, site_name, utf8_text

__all__ = [
    "epoch_day_parts",
    "event_date",
    "event_hour_start",
    "event_time",
    "valid_epoch",
    "lenient_number",
    "reads_as_campaign_number",
    "referer_host",
    "site_name",
    "utf8_text",
]
