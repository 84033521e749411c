"""Title keywords that give board columns their cleaning class and analytic role.

Titles match keywords as case-insensitive substrings.
"""

from __future__ import annotations

# Cleaning classes, tried in this order.
DATE_KEYWORDS = ["date", "created", "updated", "deadline", "due", "start", "end", "close"]
MONEY_KEYWORDS = ["value", "amount", "revenue", "price", "cost", "budget", "deal"]
SECTOR_KEYWORDS = ["sector", "industry", "vertical", "segment", "domain"]

# Analytic roles; the leftmost column matching any keyword of a role wins.
ROLE_KEYWORDS: dict[str, list[str]] = {
    "value": ["value", "amount", "revenue", "deal size", "price"],
    "stage": ["stage", "status", "phase", "deal stage"],
    "sector": ["sector", "industry", "vertical", "segment", "domain"],
    "status": ["status", "state", "progress", "stage"],
    "client": ["client", "customer", "account", "company"],
}


def title_matches(title: str, keywords: list[str]) -> bool:
    low = title.lower()
    return any(k in low for k in keywords)


def bind_role(columns: list[str], role: str, roles: dict[str, list[str]] | None = None) -> str | None:
    """Leftmost column whose title holds any keyword of the role, else None."""
    kws = (roles or ROLE_KEYWORDS)[role]
    return next((c for c in columns if title_matches(c, kws)), None)
