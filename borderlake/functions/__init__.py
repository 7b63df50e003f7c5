"""Column-level building blocks: missing-value tests, day-number dates, code text."""

from borderlake.functions.expressions import (
    age_band,
    code_text,
    decode_visa,
    epoch_days_to_date,
    is_missing,
    parse_date,
    percentage,
    present,
    split_coordinates,
    surrogate_key,
    whole_number,
)
