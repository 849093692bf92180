"""Column builders: scalar expressions that stay inside Spark's code generation."""

from riskframe.functions.predicates import differs, equals, nan_to_null, rate, smoothed_ratio
from riskframe.functions.text import (
    email_domain,
    email_local_part,
    gender_flag,
    holder_in_local_part,
    normalize_name,
)
from riskframe.functions.timestamps import (
    ISO_TIME_PATTERN,
    epoch_micros,
    is_bad_time_text,
    parse_timestamp,
    utc_hour,
    utc_weekday,
)

__all__ = [
    "ISO_TIME_PATTERN",
    "differs",
    "email_domain",
    "email_local_part",
    "epoch_micros",
    "equals",
    "gender_flag",
    "holder_in_local_part",
    "is_bad_time_text",
    "nan_to_null",
    "normalize_name",
    "parse_timestamp",
    "rate",
    "smoothed_ratio",
    "utc_hour",
    "utc_weekday",
]
