"""Column expressions: three-valued flags, recodes, shares and strict means."""

from panelcraft.functions.logic import classify, if_else, indicator, label_codes, recode
from panelcraft.functions.shares import (
    count_where,
    percent,
    present_only,
    ratio,
    share,
    strict_mean,
    weighted_count_mean,
)

__all__ = [
    "classify",
    "count_where",
    "if_else",
    "indicator",
    "label_codes",
    "percent",
    "present_only",
    "ratio",
    "recode",
    "share",
    "strict_mean",
    "weighted_count_mean",
]
