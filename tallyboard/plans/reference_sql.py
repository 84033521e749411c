"""DuckDB SQL that states the result of some board jobs independently.

Each constant reads the landed tables registered as views under their names
and is compared with the Spark job of the same purpose in the tests.
"""

from tallyboard.functions.text import WHITESPACE

_WS = WHITESPACE.replace("'", "''")


def _newest(table: str) -> str:
    return (f"SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER (PARTITION BY item_id "
            f"ORDER BY exported_at DESC) AS _r FROM {table}) WHERE _r = 1")


def _clean_text(col: str) -> str:
    return f"CASE WHEN {col} = '' THEN NULL ELSE trim({col}, '{_WS}') END"


_ACTIVE = (r"(regexp_matches(lower(s), '(^|[^\pL])(active|progress|ongoing|working)([^\pL]|$)') "
           r"AND NOT regexp_matches(lower(s), '(^|[^\pL])(not|no)([^\pL]|$)'))")

# Newest version of every deal / work order.
CURRENT_DEALS_SQL = _newest("deal_board")
CURRENT_WORK_ORDERS_SQL = _newest("work_order_board")

# Chat retention: more than 40 distinct turns keep the last 20.
RETAINED_CHAT_SQL = """
WITH d AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, text, sent_at FROM chat_turns),
l AS (SELECT *, count(*) OVER (PARTITION BY conv_id) AS len,
             row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) AS k FROM d)
SELECT conv_id, turn, role, text, sent_at FROM l WHERE len <= 40 OR k <= 20
"""

# Work orders per cleaned status, ranked before blank labels are hidden.
STATUS_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_WORK_ORDERS_SQL}),
c AS (SELECT {_clean_text('status')} AS status FROM cur),
g AS (SELECT status, count(*) AS n FROM c WHERE status IS NOT NULL GROUP BY status),
r AS (SELECT status, n, row_number() OVER (ORDER BY n DESC, status ASC) AS rank FROM g)
SELECT status, CAST(n AS BIGINT) AS n, CAST(rank AS INTEGER) AS rank FROM r WHERE status <> ''
"""

# The ten clients with most current work orders, blank clients hidden after the cut.
TOP_CLIENTS_SQL = f"""
WITH cur AS ({CURRENT_WORK_ORDERS_SQL}),
c AS (SELECT {_clean_text('customer')} AS client FROM cur),
g AS (SELECT client, count(*) AS n FROM c WHERE client IS NOT NULL GROUP BY client),
r AS (SELECT client, n, row_number() OVER (ORDER BY n DESC, client ASC) AS rank FROM g)
SELECT client, CAST(n AS BIGINT) AS n, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10 AND client <> ''
"""

# Active and total current work orders (whole words, negations excluded).
ACTIVE_WORK_COUNT_SQL = f"""
WITH cur AS ({CURRENT_WORK_ORDERS_SQL}),
c AS (SELECT {_clean_text('status')} AS s FROM cur)
SELECT CAST(count(*) FILTER (WHERE coalesce({_ACTIVE}, false)) AS BIGINT) AS n_active,
       CAST(count(*) AS BIGINT) AS n_total FROM c
"""

# Raw client spellings per normalised key across both boards.
CLIENT_NAME_VARIANTS_SQL = f"""
WITH raw AS (SELECT client AS raw FROM ({CURRENT_DEALS_SQL})
             UNION ALL SELECT customer AS raw FROM ({CURRENT_WORK_ORDERS_SQL})),
k AS (SELECT raw, lower(trim(raw, '{_WS}')) AS client_key FROM raw),
s AS (SELECT client_key, raw, count(*) AS n FROM k WHERE client_key IS NOT NULL AND client_key <> ''
      GROUP BY client_key, raw)
SELECT client_key, CAST(count(*) AS BIGINT) AS n_variants, CAST(sum(n) AS BIGINT) AS n_rows,
       arg_min(raw, (-n, raw)) AS top_variant
FROM s GROUP BY client_key
"""

# Per export board: rows, distinct rows, repeats, items, superseded rows, exports.
EXPORT_ROW_AUDIT_SQL = """
WITH t AS (
  SELECT 'deal_board' AS source, * FROM (SELECT item_id, board_id, exported_at, row_no, item_name, group_title,
         owner, client, sector, deal_stage, deal_value, probability, close_date, created, units, notes, count(*) AS copies
         FROM deal_board GROUP BY ALL)
), w AS (
  SELECT 'work_order_board' AS source, * FROM (SELECT item_id, board_id, exported_at, row_no, item_name, group_title,
         customer, sector, status, priority, start_date, end_date, amount_due, vendor, cost, hours, notes,
         count(*) AS copies FROM work_order_board GROUP BY ALL)
), both_ AS (
  SELECT source, item_id, board_id, exported_at, copies FROM t
  UNION ALL SELECT source, item_id, board_id, exported_at, copies FROM w
), latest AS (SELECT source, item_id, max(exported_at) AS last_at FROM both_ GROUP BY source, item_id)
SELECT b.source, b.board_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_repeats, CAST(count(DISTINCT b.item_id) AS BIGINT) AS n_items,
       CAST(count(*) FILTER (WHERE b.exported_at < l.last_at) AS BIGINT) AS n_superseded,
       CAST(count(DISTINCT b.exported_at) AS BIGINT) AS n_exports,
       min(b.exported_at) AS first_export, max(b.exported_at) AS last_export
FROM both_ b JOIN latest l USING (source, item_id) GROUP BY b.source, b.board_id
"""
