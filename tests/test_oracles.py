"""Every query against its DuckDB statement over the same landed tables."""

from __future__ import annotations

import pytest

from barsignals.plans import appending, listings, market, store
from barsignals.plans import reference_sql as sql
from oracle_support import duck, same_rows

QUERIES = {
    "kdj": market.kdj,
    "rolling_low": market.rolling_low,
    "rolling_high": market.rolling_high,
    "rsv": market.rsv,
    "j_line": market.j_line,
    "recursive_ewm": market.recursive_ewm,
    "previous_j": market.previous_j,
    "signal_classify": market.signal_classify,
    "signal_message": market.signal_message,
    "latest_signal": market.latest_signal,
    "signal_history": market.signal_history,
    "actionable_filter": market.actionable_filter,
    "signal_report": market.signal_report,
    "screen_from_bars": market.screen_from_bars,
    "daily_signal_breadth": market.daily_signal_breadth,
    "exchange_signal_summary": market.exchange_signal_summary,
    "most_oversold": market.most_oversold,
    "insufficient_history": market.insufficient_history,
    "kdj_param_sweep": market.kdj_param_sweep,
    "latest_kdj_recent_window": market.latest_kdj_recent_window,
    "daily_report_replay": market.daily_report_replay,
    "bar_projection": market.bar_projection,
    "bar_range_scan": market.bar_range_scan_all,
    "feed_symbol_profile": market.feed_symbol_profile,
    "feed_restatements": market.feed_restatements,
    "late_correction_audit": market.late_correction_audit,
    "feed_ingest": market.feed_ingest,
    "listing_scan": listings.listing_scan,
    "listing_normalize": listings.listing_normalize,
    "listing_guard": listings.listing_guard,
    "universe_union": listings.universe_union,
    "exchange_routing": listings.exchange_routing,
    "universe_collisions": listings.universe_collisions,
    "listing_ingest": listings.listing_ingest,
    "stale_listings": listings.stale_listings,
    "listed_without_bars": listings.listed_without_bars,
    "last_stored_date": store.last_stored_date,
    "next_start_date": store.next_start_date,
    "refresh_plan": store.refresh_plan,
    "delta_bars": store.delta_bars,
    "append_bars": store.append_bars,
    "refresh_changed_codes": store.refresh_changed_codes,
    "drop_stale_indicators": store.drop_stale_indicators,
    "attach_indicators": store.attach_indicators,
    "latest_bar": store.latest_bar,
    "stock_lookup": store.stock_lookup_all,
    "market_history": store.market_history,
    "incremental_refresh": store.incremental_refresh,
    "initial_history_build": store.initial_history_build,
    "full_history_rebuild": store.full_history_rebuild,
    "market_screen": store.market_screen,
    "incremental_refresh_append": appending.incremental_refresh_append,
    "market_screen_append": appending.market_screen_append,
    "signal_follow_through": market.signal_follow_through,
    "store_gap_audit": market.store_gap_audit,
    "industry_index_signals": market.industry_index_signals,
    "similar_price_stretches": market.similar_price_stretches,
}

# The odd tables hold two differing stored rows for some (code, date); jobs
# that require a consistent store refuse them, so they are checked apart.
REFUSE_ODD = {
    "incremental_refresh",
    "incremental_refresh_append",
    "market_screen",
    "market_screen_append",
}


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_oracle(spark, sf001, duck_sf001, name):
    expected = duck_sf001.execute(sql.ORACLES[name]).fetchall()
    actual = [tuple(r) for r in QUERIES[name](spark, sf001).collect()]
    assert same_rows(actual, expected) is None, same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - REFUSE_ODD))
def test_matches_oracle_on_odd_rows(spark, odd, duck_odd, name):
    expected = duck_odd.execute(sql.ORACLES[name]).fetchall()
    actual = [tuple(r) for r in QUERIES[name](spark, odd).collect()]
    assert same_rows(actual, expected) is None, same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(REFUSE_ODD))
def test_conflicting_store_is_refused(spark, odd, name):
    with pytest.raises(ValueError, match="conflicting stored bars"):
        QUERIES[name](spark, odd).collect()
