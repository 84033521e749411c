"""Day-first date parsing of mixed formats, value by value, zone-free."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions.text import as_col

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)?$"
_NUMERIC = r"^([0-9]{1,2})([-/.])([0-9]{1,2})\2([0-9]{4})\z"
_DAY_MONTH_NAME = r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$"
_MONTH_NAME_DAY = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"


def _date(s: Column, *patterns: str) -> Column:
    return F.coalesce(*[F.try_to_date(s, p) for p in patterns])


def parse_date(c: Column | str) -> Column:
    """Parse a trimmed date text to ``timestamp_ntz``; failures are null.

    Formats, tried in order: ``yyyy-MM-dd``; ``yyyy-MM-dd HH:mm:ss``;
    ``yyyy-MM-dd'T'HH:mm:ss`` with optional ``Z`` (wall time kept);
    ``d/M/yyyy``; ``d-M-yyyy``; ``d.M.yyyy``; ``d MMM yyyy``; ``d MMMM yyyy``;
    ``MMM d, yyyy``; ``M/d/yyyy``.  Month names are English in any case, years
    have four digits, impossible dates fail.  A cheap shape test routes each
    value to its candidate formats; numeric ones are put in ISO order and cast,
    which costs a fraction of parsing by a pattern.
    """
    s = as_col(c)

    def numeric(iso: str) -> Column:
        return F.regexp_replace(s, _NUMERIC, iso).try_cast("date")

    as_date = (
        F.when(s.rlike(_NUMERIC), F.coalesce(numeric("$4-$3-$1"), F.when(s.contains("/"), numeric("$4-$1-$3"))))
        .when(s.rlike(_DAY_MONTH_NAME), _date(s, "d MMM yyyy", "d MMMM yyyy"))
        .when(s.rlike(_MONTH_NAME_DAY), _date(s, "MMM d, yyyy"))
    )
    return F.when(s.rlike(_ISO), F.rtrim(s, F.lit("Z")).try_cast("timestamp_ntz")).otherwise(as_date.cast("timestamp_ntz"))
