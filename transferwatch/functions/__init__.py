"""Column expressions shared by the operators; all run inside whole-stage codegen."""

from transferwatch.functions.columns import (
    amount_ratio,
    calendar_columns,
    epoch_micros,
    ntz_literal,
    parse_event_time_text,
    z_score,
)

__all__ = [
    "amount_ratio",
    "calendar_columns",
    "epoch_micros",
    "ntz_literal",
    "parse_event_time_text",
    "z_score",
]
