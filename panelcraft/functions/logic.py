"""Three-valued flags, recodes and first-match classification.

Survey codes are often missing.  These helpers keep SQL's three-valued logic
visible: a test on a NULL code is unknown, and an unknown test yields NULL
rather than silently falling into an "otherwise" branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def indicator(predicate: Column) -> Column:
    """1 when the predicate is true, 0 when false, NULL when unknown.

    ``NULL AND FALSE`` is false, so a conjunction with one failing test gives
    0 even when another operand is missing.
    """
    return predicate.cast("int")


def if_else(predicate: Column, when_true, when_false) -> Column:
    """Two-way choice that yields NULL when the predicate is unknown."""
    return F.when(predicate, when_true).when(~predicate, when_false)


def recode(column: Column, value, if_equal, otherwise) -> Column:
    """``if_equal`` where ``column == value``, ``otherwise`` for other non-NULL
    values, NULL where the column is NULL."""
    return if_else(column == value, if_equal, otherwise)


def classify(branches: Sequence[tuple[Column, object]], default) -> Column:
    """First-match classification over ``(predicate, value)`` pairs.

    The first true predicate picks its value; ``default`` applies when all are
    false.  An unknown predicate on the path taken stops the search with NULL,
    so later branches cannot claim a row whose earlier test was undecided.
    """
    result = default if isinstance(default, Column) else F.lit(default)
    for predicate, value in reversed(list(branches)):
        result = if_else(predicate, value, result)
    return result


def label_codes(column: Column, labels: dict) -> Column:
    """Map code values to label text with a literal lookup; unknown codes and
    NULL give NULL."""
    if not labels:
        return F.lit(None).cast("string")
    pairs = []
    for code, label in labels.items():
        pairs.extend([F.lit(code), F.lit(label)])
    return F.create_map(*pairs)[column]
