"""Money text to decimal amounts, with Indian lakh and crore units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions.text import WHITESPACE, as_col

# Currency symbols removed before parsing; amounts are taken at face value.
CURRENCY_SYMBOLS = "₹$€£¥"
MONEY_TYPE = "decimal(24,4)"

# Optional sign, digits with optional fraction (or a fraction alone), optional
# exponent, then an optional unit word.  Group 1 mantissa, 2 exponent, 3 unit.
_MONEY_RE = r"^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))(?:e([+-]?[0-9]+))?(lakhs?|crores?|cr)?$"
_PLAIN_NUMBER_RE = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?$"


def money_text(c: Column | str) -> Column:
    """Currency symbols, commas and all whitespace removed, lower-cased."""
    return F.lower(F.translate(as_col(c), CURRENCY_SYMBOLS + "," + WHITESPACE, ""))


def parse_money(c: Column | str, literal: bool = False) -> Column:
    """Parse messy money text into ``decimal(24,4)``; anything else is null.

    Default: a trailing ``lakh``/``lakhs`` multiplies by 10^5 and
    ``cr``/``crore``/``crores`` by 10^7 (``1.5 lakh`` -> 150000).  The unit is
    applied by shifting the decimal exponent, so the single string-to-decimal
    cast rounds half-up exactly once.

    ``literal=True`` replaces unit words as text instead (``lakh`` -> ``00000``
    then ``cr`` -> ``0000000``), so ``1.5 lakh`` reads as 1.5 and ``2 crore`` fails.
    """
    s = money_text(c)
    if literal:
        t = F.replace(F.replace(s, F.lit("lakh"), F.lit("00000")), F.lit("cr"), F.lit("0000000"))
        return F.when(t.rlike(_PLAIN_NUMBER_RE), t.try_cast(MONEY_TYPE))
    mantissa = F.regexp_extract(s, _MONEY_RE, 1)
    exp_txt = F.regexp_extract(s, _MONEY_RE, 2)
    unit = F.regexp_extract(s, _MONEY_RE, 3)
    unit_exp = F.when(unit.startswith("l"), F.lit(5)).when(unit.startswith("c"), F.lit(7)).otherwise(F.lit(0))
    exp = F.when(exp_txt == "", F.lit(0)).otherwise(exp_txt.try_cast("int")) + unit_exp
    sci = F.concat(mantissa, F.lit("e"), exp.cast("string"))
    # Most amounts have no unit; they are cast as they are.
    return F.when(s.rlike(_PLAIN_NUMBER_RE), s.try_cast(MONEY_TYPE)).when(mantissa != "", sci.try_cast(MONEY_TYPE))
