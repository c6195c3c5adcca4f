"""Column expressions shared by the jobs."""

from piste.functions.scalars import (
    billed_days,
    enum_key,
    midnight,
    money_label,
    normalized_enum,
    round_half_up,
    season_of,
)
from piste.functions.text import fold_text

__all__ = [
    "billed_days",
    "enum_key",
    "fold_text",
    "midnight",
    "money_label",
    "normalized_enum",
    "round_half_up",
    "season_of",
]
