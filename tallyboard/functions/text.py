"""Text helpers: Unicode-aware trimming, title case and safe column references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() treats as whitespace: C0 controls
# TAB..CR, the file/group/record/unit separators, space, NEL, no-break space,
# Ogham space, the U+2000..U+200A spaces, line/paragraph separators, narrow
# no-break space, medium mathematical space and the ideographic space.
WHITESPACE = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
              *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def col_ref(name: str) -> Column:
    """Reference a column whose name may hold spaces, dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_col(c: Column | str) -> Column:
    return col_ref(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; null stays null.

    Spark's plain ``trim`` only removes ASCII spaces; ``btrim`` with an explicit
    character set is native (no regex) and keeps whole-stage codegen.
    """
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def strip_cell(cell: Column) -> Column:
    """``strip_ws`` of a cell that is cheap to read, faster where most cells have nothing to strip.

    A cell that begins and ends with printable ASCII is taken as it is.
    """
    ends = [F.ascii(c).between(0x21, 0x7E) for c in (cell, F.substring(cell, -1, 1))]
    return F.when(ends[0] & ends[1], cell).otherwise(strip_ws(cell))


def remove_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of the given characters (native ``translate``)."""
    return F.translate(as_col(c), chars, "")


def title_case(c: Column | str) -> Column:
    """Title-case by runs of letters: upper first letter, lower the rest.

    ``initcap`` only splits on spaces (``oil-field r&d`` -> ``Oil-field R&d``);
    here every maximal run of letters is capitalised (``Oil-Field R&D``).
    """
    runs = F.regexp_extract_all(as_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.array_join(cased, "")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or whitespace-only text."""
    s = as_col(c)
    return s.isNull() | (strip_ws(s) == F.lit(""))
