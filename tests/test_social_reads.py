"""Social-metric reads with their parameters, on metrics built here."""

from __future__ import annotations

from tickflow.operators import social as S

HOUR = 3600


def _metrics(spark):
    rows = []
    for coin, n, base in (("AAA", 200, 50.0), ("BBB", 30, 70.0), ("CCC", 5, None)):
        for i in range(n):
            t = 1_700_000_000 + i * HOUR
            g = None if base is None else base + (i % 5)
            rows.append((coin, t, t * 1000, 50.0, g, 3, 10, 1.0, 2, 3, 0, 1.5, 1e6, 2e6))
    schema = ("coin string, time bigint, time_ms bigint, sentiment double, galaxy_score double, alt_rank int, "
              "interactions bigint, social_dominance double, contributors_active bigint, posts_active bigint, "
              "spam bigint, close double, market_cap double, volume_24h double")
    return spark.createDataFrame(rows, schema)


def test_coins_list_orders_with_nulls_last(spark):
    latest = S.latest_social(_metrics(spark))
    desc = [(r.rank, r.coin) for r in S.coins_list(latest).collect()]
    assert desc == [(1, "BBB"), (2, "AAA"), (3, "CCC")]
    asc = [r.coin for r in S.coins_list(latest, descending=False, limit=2).collect()]
    assert asc == ["AAA", "BBB"]


def test_series_range_bounds_and_interval(spark):
    m = _metrics(spark)
    newest = 1_700_000_000 + 199 * HOUR
    assert S.series_range(m, "AAA").count() == 7 * 24 + 1
    assert S.series_range(m, "AAA", interval="1d").count() == 25
    assert S.series_range(m, "AAA", start=newest - 2 * HOUR).count() == 3
    assert S.series_range(m, "AAA", end=1_700_000_000 + HOUR).count() == 2
    assert S.series_range(m, "AAA", start=1_700_000_000, end=1_700_000_000).count() == 1


def test_horizon_scan_and_missing_source(spark):
    m = _metrics(spark)
    now = (1_700_000_000 + 199 * HOUR) * 1000
    assert S.scan_social_horizon(m, "AAA", now, days=1).count() == 24
    empty = S.scan_social_horizon(None, "AAA", now, spark=spark)
    assert empty.count() == 0 and empty.columns == S.HORIZON_COLUMNS
