from emporia.operators import ranking
from emporia.plans import ranking as jobs
from emporia.sources.tables import Shop

from support import assert_same_rows


def test_trending_matches_sql(spark, sf_root, duck):
    df = ranking.trending_products(Shop(spark, sf_root))
    assert df.columns == ["rank", "product_id", "name", "price", "description", "sales_count"]
    assert_same_rows(df, duck, ranking.TRENDING_PRODUCTS_SQL)


def test_trending_refresh_serves_ten(spark, sf_root):
    rows = jobs.trending_refresh(spark, sf_root).orderBy("rank").collect()
    top = ranking.trending_products(Shop(spark, sf_root)).orderBy("rank").limit(10).collect()
    assert [r.product_id for r in rows] == [r.product_id for r in top]
    assert all(str(r.expires_at) == "2027-01-01 01:00:00" for r in rows)


def test_serve_rebuilds_only_after_expiry(spark, sf_root, tmp_path):
    shop = Shop(spark, sf_root)
    root = str(tmp_path / "board")
    ranking.serve_leaderboard(shop, root, "2027-01-01 00:00:00", 5)
    ranking.serve_leaderboard(shop, root, "2027-01-01 00:59:59", 5)
    from emporia.sources import snapshot
    assert len(snapshot.list_dirs(spark, root)) == 1
    ranking.serve_leaderboard(shop, root, "2027-01-01 01:00:00", 5)
    assert len(snapshot.list_dirs(spark, root)) == 2
