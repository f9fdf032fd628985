"""Approximate reports checked against exact values within their error bounds."""

from __future__ import annotations

from barsignals.plans import market
from barsignals.plans import reference_sql as sql
from oracle_support import duck


def test_j_quantiles_fall_in_their_rank_band(spark, sf001):
    con = duck(sf001)
    exact = con.execute(sql.FEED_SIGNALS + "\nSELECT date, list(j ORDER BY j) FROM kdj WHERE j IS NOT NULL GROUP BY date").fetchall()
    by_day = {d: js for d, js in exact}
    got = market.market_j_quantiles(spark, sf001).collect()
    assert len(got) == len(by_day)
    for r in got:
        js = by_day[r["date"]]
        n = len(js)
        assert r["stocks"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(js) if abs(x - v) <= 1e-6]
            band = 0.01 * n + 1
            assert any(abs(rank - q * n) <= band for rank in ranks), (r, q)


def test_monthly_active_stocks_within_two_percent(spark, sf001):
    con = duck(sf001)
    exact = dict(
        con.execute(
            "SELECT date_trunc('month', date)::DATE, count(DISTINCT symbol) FROM bar_feed GROUP BY 1"
        ).fetchall()
    )
    got = {r["month"]: r["stocks"] for r in market.monthly_active_stocks(spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, count in exact.items():
        allowed = 1 if count < 50 else 0.02 * count
        assert abs(got[month] - count) <= allowed
