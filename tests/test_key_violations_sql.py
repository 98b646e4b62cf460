from collections import Counter

import duckdb

from shoplake.operators import quality
from shoplake.sources import tables


def test_key_violations_match_sql(spark, odd_dir):
    raw = [tables.read_table(spark, odd_dir, t) for t in ("shop_users", "shop_products", "shop_orders")]
    got = Counter(tuple(r) for r in quality.extract_key_violations(*raw).collect())
    con = duckdb.connect()
    for t in ("shop_users", "shop_products", "shop_orders"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables.table_path(odd_dir, t)}')")
    want = Counter(tuple(r) for r in con.execute(quality.KEY_VIOLATIONS_SQL).fetchall())
    assert got == want and len(got) > 0
