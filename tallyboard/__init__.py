"""tallyboard: analytics over exported work-tracking boards, as Spark jobs.

Boards of deals and work orders arrive as wide text exports or as landed
responses of the board service's paged API.  The package turns them into
current tables, cleans free-text cells (dates, money, numbers, sectors),
profiles completeness, and computes pipeline and operations metrics up to a
dated leadership report.  Every step is a DataFrame transformation built from
native Spark expressions so that Catalyst can prune, push down and codegen it.
"""

__version__ = "0.1.0"
