"""Plain numbers written with thousands commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions.text import as_col

# Optional sign, digits with optional fraction, optional exponent.  Spark's own
# cast also accepts forms such as "1d" or "NaN", so the text is checked first.
NUMBER_RE = r"^[+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?$"


def number_text(c: Column | str) -> Column:
    return F.replace(as_col(c), F.lit(","), F.lit(""))


def looks_numeric(c: Column | str) -> Column:
    """True when the text, commas removed, is a plain number (null -> false)."""
    return F.coalesce(number_text(c).rlike(NUMBER_RE), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """Commas removed and cast to double; anything else is null, never NaN."""
    t = number_text(c)
    return F.when(t.rlike(NUMBER_RE), t.try_cast("double"))
