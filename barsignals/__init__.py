"""Daily bar tracking for Shanghai and Shenzhen A-shares on Spark.

Listings become a stock universe, a landed log of vendor bars becomes one
current bar per stock and day, a per-stock bar store is refreshed
incrementally, and the KDJ indicator and its BUY/SELL signals are computed for
the whole market at once, in batch or as Structured Streaming jobs.
"""
