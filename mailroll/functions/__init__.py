"""Column expressions of the report: text, measures, rates and time."""

from mailroll.functions.measures import (
    flag_as_count,
    is_attempt,
    is_bounced,
    is_declined,
    is_delivered,
    is_scrubbed,
    lob_label,
    plain_rate,
    rate,
    weighted_count,
)
from mailroll.functions.text import (
    campaign_cycle,
    campaign_number,
    concat_text,
    empty_to_null,
    is_campaign_file,
    slice_or_null,
)
from mailroll.functions.time import (
    day_label,
    in_window,
    log_stamp,
    send_day,
    window_bounds,
)

__all__ = [
    "campaign_cycle",
    "campaign_number",
    "concat_text",
    "day_label",
    "empty_to_null",
    "flag_as_count",
    "in_window",
    "is_attempt",
    "is_bounced",
    "is_campaign_file",
    "is_declined",
    "is_delivered",
    "is_scrubbed",
    "lob_label",
    "log_stamp",
    "plain_rate",
    "rate",
    "send_day",
    "slice_or_null",
    "weighted_count",
    "window_bounds",
]
