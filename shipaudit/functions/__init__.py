"""Column expressions shared by the audit jobs."""

from shipaudit.functions.numbers import (
    MONEY,
    decimal_sum,
    dollars,
    fee_difference,
    fee_match,
    recorded_text,
    round_money,
    to_number,
    weight_band,
    zone_number,
)
from shipaudit.functions.packed import (
    PACKED_COLUMNS,
    drop_zero_costs,
    has_billable_token,
    last_guarded_token,
    last_packed_value,
    split_packed,
    strip_guard,
)
from shipaudit.functions.text import (
    BACKTICK,
    guard_identifier,
    guard_identifier_list,
    reference_as_text,
    splittable_reference,
    strip,
)

__all__ = [
    "BACKTICK",
    "MONEY",
    "PACKED_COLUMNS",
    "decimal_sum",
    "dollars",
    "drop_zero_costs",
    "fee_difference",
    "fee_match",
    "guard_identifier",
    "guard_identifier_list",
    "has_billable_token",
    "last_guarded_token",
    "last_packed_value",
    "recorded_text",
    "reference_as_text",
    "round_money",
    "split_packed",
    "splittable_reference",
    "strip",
    "strip_guard",
    "to_number",
    "weight_band",
    "zone_number",
]
