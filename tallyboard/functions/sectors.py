"""Sector names: aliases mapped to canonical names, the rest title-cased."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions.text import as_col, strip_ws, title_case

# Sector aliases (matched after trimming and lower-casing) and their names.
SECTOR_ALIASES: dict[str, str] = {
    "energy": "Energy",
    "oil": "Energy",
    "oil & gas": "Energy",
    "oil and gas": "Energy",
    "power": "Energy",
    "solar": "Energy",
    "wind energy": "Energy",
    "renewable": "Energy",
    "renewables": "Energy",
    "mining": "Mining",
    "mines": "Mining",
    "infrastructure": "Infrastructure",
    "infra": "Infrastructure",
    "construction": "Infrastructure",
    "real estate": "Real Estate",
    "realty": "Real Estate",
    "agriculture": "Agriculture",
    "agri": "Agriculture",
    "telecom": "Telecom",
    "telecommunications": "Telecom",
    "government": "Government",
    "govt": "Government",
    "defence": "Defence",
    "defense": "Defence",
    "survey": "Survey",
    "surveying": "Survey",
    "mapping": "Survey",
    "logistics": "Logistics",
    "transport": "Logistics",
    "transportation": "Logistics",
}


def alias_map(mapping: dict[str, str] | None = None) -> Column:
    m = SECTOR_ALIASES if mapping is None else mapping
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(m.items())])


def normalize_sector(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Trim; null and "" pass through; aliases map; other text is title-cased.

    The 30-entry dictionary is a literal map inside the expression, so the
    lookup needs no join at all.  Normalising twice equals normalising once.
    """
    s = strip_ws(as_col(c))
    looked_up = F.try_element_at(alias_map(mapping), F.lower(s))
    return F.when(s.isNull() | (s == ""), s).otherwise(F.coalesce(looked_up, title_case(s)))
