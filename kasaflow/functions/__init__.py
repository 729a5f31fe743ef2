"""Column-level functions: cleaning rules, text parsing and arithmetic.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation, and none depends on the session time zone or ANSI mode.
"""

from kasaflow.functions.arithmetic import exact_sum, ieee_divide, revenue
from kasaflow.functions.cleaning import (
    blank_to_null,
    epoch_to_null,
    month_start,
    ntz_literal,
    placeholder_to_null,
    start_of_day,
    whole_second,
    zero_to_null,
)
from kasaflow.functions.parsing import (
    MISSING_TOKENS,
    decimal_text,
    integer_text,
    missing_to_null,
    parse_timestamp_text,
)

__all__ = [
    "MISSING_TOKENS", "blank_to_null", "decimal_text", "epoch_to_null", "exact_sum", "ieee_divide",
    "integer_text", "missing_to_null", "month_start", "ntz_literal", "parse_timestamp_text",
    "placeholder_to_null", "revenue", "start_of_day", "whole_second", "zero_to_null",
]
