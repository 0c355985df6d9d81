import os

import pytest

from retailflow.operators import auctions_sql as S
from retailflow.plans import snapshot_jobs
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

CASES = [
    ("import_snapshot", S.IMPORT_SNAPSHOT_SQL),
    ("ingest_requests", S.INGEST_REQUESTS_SQL),
    ("eligible_products", S.ELIGIBLE_PRODUCTS_SQL),
    ("price_listings", S.PRICE_LISTINGS_SQL),
    ("current_prices", S.CURRENT_PRICES_SQL),
    ("validate_bids", S.VALIDATE_BIDS_SQL),
    ("mark_outbid", S.MARK_OUTBID_SQL),
    ("close_by_price", S.CLOSE_BY_PRICE_SQL),
    ("expire_auctions", S.EXPIRE_AUCTIONS_SQL),
    ("settle_auctions", S.SETTLE_AUCTIONS_SQL),
    ("settle_auctions_bids", S.SETTLE_AUCTIONS_BIDS_SQL),
    ("bid_history", S.BID_HISTORY_SQL),
    ("bid_history_rejects", S.BID_HISTORY_REJECTS_SQL),
    ("audit_snapshot", S.AUDIT_SNAPSHOT_SQL),
    ("audit_base_tables", S.AUDIT_BASE_TABLES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_snapshot_rule_matches_reference_sql(spark, name, sql, folder_name):
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    df = getattr(snapshot_jobs, name)(spark, folder)
    assert_same_rows(df, duck(folder), sql)
