"""Whether a work-order status means the work is active, or completed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions.text import as_col

# Whole words (maximal runs of letters) that mark a status as active, and the
# negations that cancel them.
ACTIVE_WORDS = ["active", "progress", "ongoing", "working"]
NEGATION_WORDS = ["not", "no"]

# Whole words that mark work as completed.
COMPLETED_WORDS = ["completed", "complete", "done"]


def _whole_word(words: list[str]) -> str:
    return r"(?<!\p{L})(?:" + "|".join(words) + r")(?!\p{L})"


def is_active(c: Column | str, literal: bool = False) -> Column:
    """True when the lower-cased status holds an active word and no negation.

    ``literal=True`` uses plain substring tests instead, under which
    ``Inactive`` and ``Not working`` also count as active.  Null is never active.
    """
    s = F.lower(as_col(c))
    if literal:
        hit = F.lit(False)
        for w in ACTIVE_WORDS:
            hit = hit | s.contains(w)
        return F.coalesce(hit, F.lit(False))
    return F.coalesce(s.rlike(_whole_word(ACTIVE_WORDS)) & ~s.rlike(_whole_word(NEGATION_WORDS)), F.lit(False))


def is_completed(c: Column | str) -> Column:
    """True when the status holds a completed word and no negation.  Null is never completed."""
    s = F.lower(as_col(c))
    return F.coalesce(s.rlike(_whole_word(COMPLETED_WORDS)) & ~s.rlike(_whole_word(NEGATION_WORDS)), F.lit(False))
