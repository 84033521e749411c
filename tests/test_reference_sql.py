import math
import os

import duckdb
import pytest

from tallyboard.plans import jobs
from tallyboard.plans import reference_sql as S

TABLES = ["deal_board", "work_order_board", "chat_turns", "board_pages"]

PAIRS = [
    (jobs.upsert_current_deals, S.CURRENT_DEALS_SQL),
    (jobs.upsert_current_work_orders, S.CURRENT_WORK_ORDERS_SQL),
    (jobs.trim_history, S.RETAINED_CHAT_SQL),
    (jobs.status_counts, S.STATUS_COUNTS_SQL),
    (jobs.top_clients, S.TOP_CLIENTS_SQL),
    (jobs.active_work_count, S.ACTIVE_WORK_COUNT_SQL),
    (jobs.client_name_variants, S.CLIENT_NAME_VARIANTS_SQL),
    (jobs.export_row_audit, S.EXPORT_ROW_AUDIT_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t + '.parquet')}')")
    rel = con.sql(sql)
    cols = rel.columns
    want = sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=repr)
    got_df = job(spark, sf01)
    got = sorted((tuple(norm(r[c]) for c in cols) for r in got_df.collect()), key=repr)
    assert len(got) == len(want)
    assert got == want
