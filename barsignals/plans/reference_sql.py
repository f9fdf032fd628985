"""DuckDB statements that state what the queries return, used as test oracles.

Each statement runs over the landed tables registered as views under their
own names (``listing_sh``, ``listing_sz``, ``bar_feed``, ``stock_history``).
They are written for clarity, not speed: the recursive smoother is a
recursive CTE stepping every stock forward one bar per iteration, using the
same operation order as the library so that results agree to the last bit.
"""

from __future__ import annotations

# Price columns of a bar, in stored order.
_PRICES = ["open", "high", "low", "close", "volume", "amount", "turnover"]
_BAR_COLS = "code, date, " + ", ".join(_PRICES)
_HIST_COLS = _BAR_COLS + ", k, d, j"


# Order of a stock's bars: by date, then every bar column, NULL first.
_BAR_ORDER = "date, " + ", ".join(
    f"{c} NULLS FIRST" for c in ["high", "low", "close", "open", "volume", "amount", "turnover"]
)


def _non_finite(col: str) -> str:
    # Tested on the text form: DuckDB may fold isnan() to false on Parquet
    # columns whose statistics do not record NaN.
    return f"lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity')"


def _finite(col: str) -> str:
    return f"CASE WHEN {_non_finite(col)} THEN NULL ELSE {col} END AS {col}"


# Current bars: per (symbol, date) the row of the latest fetch, NaN and
# infinities as NULL, the code being the symbol without its prefix.
CURRENT_BARS = f"""
current_bars AS (
    SELECT substr(symbol, 3) AS code, symbol, date,
           {", ".join(_finite(c) for c in _PRICES)},
           fetched_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) AS rn
        FROM bar_feed
    )
    WHERE rn = 1
)"""

# Stored bars: history rows without k, d, j, identical rows collapsed.
STORED_BARS = f"""
stored_bars AS (SELECT DISTINCT {_BAR_COLS} FROM stock_history)"""

# Universe of both listings: last line per code wins within a listing, the
# Shenzhen name wins across listings, the symbol prefix is sh when Shanghai
# lists the code.
UNIVERSE = """
sh_names AS (SELECT code, arg_max(short_name, row_no) AS name FROM listing_sh GROUP BY code),
sz_names AS (SELECT code, arg_max(short_name, row_no) AS name FROM listing_sz GROUP BY code),
universe AS (
    SELECT coalesce(sh.code, sz.code) AS code,
           CASE WHEN sz.code IS NOT NULL THEN sz.name ELSE sh.name END AS name,
           CASE WHEN sh.code IS NOT NULL THEN 'sh' ELSE 'sz' END AS exchange,
           (CASE WHEN sh.code IS NOT NULL THEN 'sh' ELSE 'sz' END) || coalesce(sh.code, sz.code) AS symbol
    FROM sh_names sh FULL OUTER JOIN sz_names sz ON sh.code = sz.code
)"""


def kdj_ctes(source: str, n: int = 9, m: int = 3, prefix: str = "") -> str:
    """CTEs ending in ``{prefix}kdj(code, date, i, k, d, j, prev_j)`` over ``source``.

    ``source`` needs code, date, high, low and close with one row per
    (code, date). ``i`` is the bar's position within its stock.
    """
    a = f"(1::DOUBLE / {m}::DOUBLE)"
    keep = f"(1::DOUBLE - 1::DOUBLE / {m}::DOUBLE)"
    p = prefix
    return f"""
{p}ranked AS (
    SELECT code, date, high, low, close,
           row_number() OVER (PARTITION BY code ORDER BY {_BAR_ORDER}) AS i,
           CASE WHEN count(low) OVER w = {n} THEN min(low) OVER w END AS low_n,
           CASE WHEN count(high) OVER w = {n} THEN max(high) OVER w END AS high_n
    FROM {source}
    WINDOW w AS (PARTITION BY code ORDER BY {_BAR_ORDER} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
),
{p}rsv AS (
    SELECT *, CASE WHEN high_n - low_n <> 0 THEN (close - low_n) / (high_n - low_n) * 100.0 END AS rsv
    FROM {p}ranked
),
{p}smooth AS (
    SELECT code, i, date, rsv, rsv AS k, 1::DOUBLE AS wk, rsv AS d, 1::DOUBLE AS wd
    FROM {p}rsv WHERE i = 1
    UNION ALL
    SELECT code, i, date, rsv, k, wk,
           CASE WHEN pd IS NULL THEN k WHEN k IS NULL THEN pd WHEN k = pd THEN pd
                ELSE ((pwd * {keep}) * pd + {a} * k) / ((pwd * {keep}) + {a}) END AS d,
           CASE WHEN pd IS NULL THEN pwd WHEN k IS NULL THEN pwd * {keep} ELSE 1::DOUBLE END AS wd
    FROM (
        SELECT r.code, r.i, r.date, r.rsv, s.d AS pd, s.wd AS pwd,
               CASE WHEN s.k IS NULL THEN r.rsv WHEN r.rsv IS NULL THEN s.k WHEN r.rsv = s.k THEN s.k
                    ELSE ((s.wk * {keep}) * s.k + {a} * r.rsv) / ((s.wk * {keep}) + {a}) END AS k,
               CASE WHEN s.k IS NULL THEN s.wk WHEN r.rsv IS NULL THEN s.wk * {keep}
                    ELSE 1::DOUBLE END AS wk
        FROM {p}smooth s JOIN {p}rsv r ON r.code = s.code AND r.i = s.i + 1
    )
),
{p}kdj AS (
    SELECT code, date, i, k, d, 3.0 * k - 2.0 * d AS j,
           lag(3.0 * k - 2.0 * d) OVER (PARTITION BY code ORDER BY i) AS prev_j
    FROM {p}smooth
)"""


# Signal of a row with j and prev_j: thresholds strict, ties in slope fire.
SIGNAL_CASE = """CASE WHEN j < 20 AND prev_j <= j THEN 'BUY'
                 WHEN j > 80 AND prev_j >= j THEN 'SELL' ELSE 'HOLD' END"""

# Alert phrases: "J rebounds from a bottom" and "J falls from a top".
MESSAGE_CASE = """CASE signal
        WHEN 'BUY' THEN strftime(date, '%Y-%m-%d') || ' J值触底回升：' || printf('%.2f', j)
        WHEN 'SELL' THEN strftime(date, '%Y-%m-%d') || ' J值见顶回落：' || printf('%.2f', j)
    END"""

# Report line: "stock code:<code>, signal type:<signal>, <message>", full width marks.
LINE_EXPR = "'股票代码：' || code || '，信号类型：' || signal || '，' || message"


def signals_ctes(source: str, prefix: str = "", n: int = 9, m: int = 3) -> str:
    """CTEs ending in ``{prefix}signals`` (per bar) and ``{prefix}latest`` (last bar per code)."""
    p = prefix
    return kdj_ctes(source, n, m, p) + f""",
{p}classified AS (SELECT *, {SIGNAL_CASE} AS signal FROM {p}kdj),
{p}signals AS (SELECT *, {MESSAGE_CASE} AS message FROM {p}classified),
{p}latest AS (
    SELECT code, date, j, prev_j, signal, message, i AS bars
    FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY date DESC) AS rk FROM {p}signals)
    WHERE rk = 1
)"""


FEED_SIGNALS = "WITH RECURSIVE " + CURRENT_BARS + "," + signals_ctes("current_bars")

KDJ = FEED_SIGNALS + "\nSELECT code, date, k, d, j FROM kdj"

ROLLING_LOW = "WITH RECURSIVE " + CURRENT_BARS + "," + kdj_ctes("current_bars") + "\nSELECT code, date, low_n FROM ranked"

ROLLING_HIGH = "WITH RECURSIVE " + CURRENT_BARS + "," + kdj_ctes("current_bars") + "\nSELECT code, date, high_n FROM ranked"

RSV = "WITH RECURSIVE " + CURRENT_BARS + "," + kdj_ctes("current_bars") + "\nSELECT code, date, rsv FROM rsv"

J_LINE = FEED_SIGNALS + "\nSELECT code, date, j FROM kdj"

PREVIOUS_J = FEED_SIGNALS + "\nSELECT code, date, j, prev_j FROM kdj"

SIGNAL_CLASSIFY = FEED_SIGNALS + "\nSELECT code, date, j, prev_j, signal FROM signals"

SIGNAL_MESSAGE = FEED_SIGNALS + "\nSELECT code, date, signal, message FROM signals WHERE signal <> 'HOLD'"

LATEST_SIGNAL = FEED_SIGNALS + "\nSELECT code, date, j, signal, message FROM latest"

SIGNAL_HISTORY = FEED_SIGNALS + "\nSELECT code, date, j, signal, message FROM signals WHERE signal <> 'HOLD'"

ACTIONABLE_FILTER = FEED_SIGNALS + "\nSELECT code, date, j, signal, message FROM latest WHERE signal <> 'HOLD'"

SIGNAL_REPORT = FEED_SIGNALS + f"\nSELECT code, {LINE_EXPR} AS line FROM latest WHERE signal <> 'HOLD'"

SCREEN_FROM_BARS = ACTIONABLE_FILTER

LATEST_KDJ_RECENT_WINDOW = FEED_SIGNALS + """
SELECT l.code, l.date, k.k, k.d, l.j, l.signal
FROM latest l JOIN kdj k ON k.code = l.code AND k.date = l.date"""

DAILY_SIGNAL_BREADTH = FEED_SIGNALS + """
SELECT date, count(*) AS stocks, count(j) AS with_j,
       count(*) FILTER (WHERE signal = 'BUY') AS buy,
       count(*) FILTER (WHERE signal = 'SELL') AS sell
FROM signals GROUP BY date"""

EXCHANGE_SIGNAL_SUMMARY = FEED_SIGNALS + """
SELECT b.exchange, l.signal, count(*) AS stocks, avg(l.j) AS avg_j
FROM latest l JOIN (SELECT DISTINCT code, substr(symbol, 1, 2) AS exchange FROM current_bars) b
  ON b.code = l.code
GROUP BY b.exchange, l.signal"""

MOST_OVERSOLD = FEED_SIGNALS + """
SELECT CAST(row_number() OVER (ORDER BY j, code) AS INTEGER) AS rank, code, date, j, signal
FROM latest WHERE j IS NOT NULL
ORDER BY j, code LIMIT 20"""

INSUFFICIENT_HISTORY = FEED_SIGNALS + """
SELECT code, bars, date AS last_date, bars < 10 AS short
FROM latest WHERE j IS NULL OR prev_j IS NULL"""

KDJ_PARAM_SWEEP = (
    "WITH RECURSIVE "
    + CURRENT_BARS
    + ","
    + ",".join(signals_ctes("current_bars", f"s{n}_{m}_", n, m) for n, m in [(9, 3), (5, 3), (14, 3), (9, 2), (9, 5)])
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT {n} AS n, {m} AS m, code, date, j, signal FROM s{n}_{m}_latest"
        for n, m in [(9, 3), (5, 3), (14, 3), (9, 2), (9, 5)]
    )
)

DAILY_REPORT_REPLAY = FEED_SIGNALS + """,
days AS (SELECT DISTINCT date AS run_date FROM current_bars),
as_of_bars AS (
    SELECT d.run_date, s.code, max(s.date) AS last_date
    FROM days d JOIN signals s ON s.date <= d.run_date
    GROUP BY d.run_date, s.code
)
SELECT a.run_date, s.code, s.date, s.j, s.signal, s.message
FROM as_of_bars a JOIN signals s ON s.code = a.code AND s.date = a.last_date
WHERE s.signal <> 'HOLD'"""

RECURSIVE_EWM = "WITH RECURSIVE " + STORED_BARS + f""",
series AS (
    SELECT code, date, row_number() OVER (PARTITION BY code ORDER BY {_BAR_ORDER}) AS i,
           CASE WHEN dayofmonth(date) % 7 IN (0, 1) THEN NULL ELSE close END AS x
    FROM stored_bars
),
smooth AS (
    SELECT code, i, date, x AS y, 1::DOUBLE AS w FROM series WHERE i = 1
    UNION ALL
    SELECT r.code, r.i, r.date,
           CASE WHEN s.y IS NULL THEN r.x WHEN r.x IS NULL THEN s.y WHEN r.x = s.y THEN s.y
                ELSE ((s.w * (1::DOUBLE - 1::DOUBLE / 3::DOUBLE)) * s.y + (1::DOUBLE / 3::DOUBLE) * r.x)
                     / ((s.w * (1::DOUBLE - 1::DOUBLE / 3::DOUBLE)) + (1::DOUBLE / 3::DOUBLE)) END,
           CASE WHEN s.y IS NULL THEN s.w WHEN r.x IS NULL THEN s.w * (1::DOUBLE - 1::DOUBLE / 3::DOUBLE)
                ELSE 1::DOUBLE END
    FROM smooth s JOIN series r ON r.code = s.code AND r.i = s.i + 1
)
SELECT code, date, y FROM smooth"""

LISTING_SCAN = """
SELECT 'sh' AS exchange, code, short_name AS name, list_date AS listed_on, row_no FROM listing_sh
UNION ALL
SELECT 'sz', code, short_name, list_date, row_no FROM listing_sz"""

LISTING_NORMALIZE = "WITH RECURSIVE " + UNIVERSE + """
SELECT 'sh' AS exchange, code, name FROM sh_names
UNION ALL SELECT 'sz', code, name FROM sz_names"""

LISTING_GUARD = """
SELECT 'sh' AS exchange, count(*) AS rows FROM listing_sh
UNION ALL SELECT 'sz', count(*) FROM listing_sz"""

UNIVERSE_UNION = "WITH RECURSIVE " + UNIVERSE + "\nSELECT code, name FROM universe"

EXCHANGE_ROUTING = "WITH RECURSIVE " + UNIVERSE + "\nSELECT code, exchange, symbol FROM universe"

LISTING_INGEST = "WITH RECURSIVE " + UNIVERSE + "\nSELECT code, name, exchange, symbol FROM universe"

UNIVERSE_COLLISIONS = "WITH RECURSIVE " + UNIVERSE + """
SELECT sh.code, sh.name AS sh_name, sz.name AS sz_name, sz.name AS name, 'sh' || sh.code AS symbol
FROM sh_names sh JOIN sz_names sz ON sh.code = sz.code"""

STALE_LISTINGS = """
SELECT code, max(date) AS last_date, count(*) AS rows
FROM (SELECT DISTINCT * FROM stock_history)
WHERE code NOT IN (SELECT code FROM listing_sh UNION SELECT code FROM listing_sz)
GROUP BY code"""

LISTED_WITHOUT_BARS = "WITH RECURSIVE " + UNIVERSE + """
SELECT code, exchange, name FROM universe
WHERE code NOT IN (SELECT code FROM stock_history)
  AND symbol NOT IN (SELECT symbol FROM bar_feed)"""

LAST_STORED_DATE = "SELECT code, max(date) AS last_date FROM stock_history GROUP BY code"

NEXT_START_DATE = """
SELECT code, strftime(max(date) + INTERVAL 1 DAY, '%Y%m%d') AS start_text
FROM stock_history GROUP BY code"""

# Refresh plan and the new bars it selects, with as_of the latest feed date.
PLAN = "WITH RECURSIVE " + UNIVERSE + "," + CURRENT_BARS + """,
last_dates AS (SELECT code, max(date) AS last_date FROM stock_history GROUP BY code),
plan AS (
    SELECT u.code, u.symbol,
           coalesce(CAST(l.last_date + INTERVAL 1 DAY AS DATE), DATE '1991-01-01') AS start_date
    FROM universe u LEFT JOIN last_dates l ON l.code = u.code
),
new_bars AS (
    SELECT p.code, b.date, b.open, b.high, b.low, b.close, b.volume, b.amount, b.turnover
    FROM current_bars b JOIN plan p ON b.symbol = p.symbol
    WHERE b.date >= p.start_date AND b.date <= (SELECT max(date) FROM bar_feed)
)"""

REFRESH_PLAN = PLAN + "\nSELECT code, symbol, start_date FROM plan"

DELTA_BARS = PLAN + "\nSELECT * FROM new_bars"

APPEND_BARS = PLAN + f"""
SELECT {_HIST_COLS} FROM (SELECT DISTINCT * FROM stock_history)
UNION ALL
SELECT {_BAR_COLS}, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM new_bars"""

REFRESH_CHANGED_CODES = PLAN + """
SELECT p.code, p.symbol, p.start_date, count(*) AS new_bars, min(n.date) AS first_new, max(n.date) AS last_new
FROM plan p JOIN new_bars n ON n.code = p.code
GROUP BY p.code, p.symbol, p.start_date"""

INCREMENTAL_REFRESH = PLAN + "," + STORED_BARS + f""",
changed AS (SELECT DISTINCT code FROM new_bars),
refresh_bars AS (
    SELECT * FROM stored_bars WHERE code IN (SELECT code FROM changed)
    UNION ALL SELECT * FROM new_bars
),""" + kdj_ctes("refresh_bars") + f"""
SELECT b.code, b.date, b.open, b.high, b.low, b.close, b.volume, b.amount, b.turnover, k.k, k.d, k.j
FROM refresh_bars b JOIN kdj k ON k.code = b.code AND k.date = b.date
UNION ALL
SELECT {_HIST_COLS} FROM (SELECT DISTINCT * FROM stock_history)
WHERE code NOT IN (SELECT code FROM changed)"""

REFRESH_RESUME = INCREMENTAL_REFRESH

INCREMENTAL_REFRESH_APPEND = PLAN + "," + STORED_BARS + """,
all_bars AS (SELECT * FROM stored_bars UNION ALL SELECT * FROM new_bars),""" + kdj_ctes("all_bars") + """
SELECT b.*, k.k, k.d, k.j FROM all_bars b JOIN kdj k ON k.code = b.code AND k.date = b.date"""

INITIAL_HISTORY_BUILD = "WITH RECURSIVE " + UNIVERSE + "," + CURRENT_BARS + """,
build_bars AS (
    SELECT u.code, b.date, b.open, b.high, b.low, b.close, b.volume, b.amount, b.turnover
    FROM current_bars b JOIN universe u ON u.symbol = b.symbol
    WHERE b.date <= (SELECT max(date) FROM bar_feed)
),""" + kdj_ctes("build_bars") + """
SELECT b.*, k.k, k.d, k.j FROM build_bars b JOIN kdj k ON k.code = b.code AND k.date = b.date"""

FULL_HISTORY_REBUILD = "WITH RECURSIVE " + UNIVERSE + "," + CURRENT_BARS + "," + STORED_BARS + """,
feed_part AS (
    SELECT u.code, b.date, b.open, b.high, b.low, b.close, b.volume, b.amount, b.turnover
    FROM current_bars b JOIN universe u ON u.symbol = b.symbol
    WHERE b.date <= (SELECT max(date) FROM bar_feed)
),
rebuild_bars AS (
    SELECT * FROM feed_part
    UNION ALL
    SELECT * FROM stored_bars WHERE code NOT IN (SELECT code FROM feed_part)
),""" + kdj_ctes("rebuild_bars") + """
SELECT b.*, k.k, k.d, k.j FROM rebuild_bars b JOIN kdj k ON k.code = b.code AND k.date = b.date"""

MARKET_SCREEN = (
    INCREMENTAL_REFRESH.replace(
        "\nSELECT b.code, b.date, b.open",
        ",\nstore AS (\nSELECT b.code, b.date, b.open",
        1,
    )
    + "\n)," + signals_ctes("store", "screen_") + f"""
SELECT code, date, j, signal, message, {LINE_EXPR} AS line
FROM screen_latest WHERE signal <> 'HOLD'"""
)

DROP_STALE_INDICATORS = f"SELECT {_BAR_COLS} FROM stock_history"

ATTACH_INDICATORS = "WITH RECURSIVE " + STORED_BARS + "," + kdj_ctes("stored_bars") + """
SELECT b.*, k.k, k.d, k.j FROM stored_bars b JOIN kdj k ON k.code = b.code AND k.date = b.date"""

MARKET_HISTORY = "SELECT DISTINCT * FROM stock_history"

STOCK_LOOKUP = MARKET_HISTORY

LATEST_BAR = f"""
SELECT {_HIST_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY date DESC) AS rk
    FROM (SELECT DISTINCT * FROM stock_history)
) WHERE rk = 1"""

CSV_HISTORY_SCAN = f"SELECT {_HIST_COLS} FROM stock_history"

STORE_LAYOUT_MIGRATION = CSV_HISTORY_SCAN

CSV_HISTORY_SINK = f"""
WITH rewritten AS (
    SELECT {_BAR_COLS}, NULL::DOUBLE AS k, NULL::DOUBLE AS d, NULL::DOUBLE AS j
    FROM stock_history WHERE ends_with(code, '3') AND date < DATE '2024-07-01'
)
SELECT {_HIST_COLS} FROM stock_history WHERE code NOT IN (SELECT code FROM rewritten)
UNION ALL
SELECT * FROM rewritten"""

BAR_PROJECTION = f"""
SELECT symbol, date, {", ".join(_finite(c) for c in _PRICES)} FROM bar_feed"""

BAR_RANGE_SCAN = "WITH RECURSIVE " + CURRENT_BARS + f"""
SELECT symbol, date, {", ".join(_PRICES)} FROM current_bars
WHERE date >= DATE '2024-01-01' AND date <= (SELECT max(date) FROM bar_feed)"""

FEED_INGEST = "WITH RECURSIVE " + CURRENT_BARS + f"""
SELECT code, substr(symbol, 1, 2) AS exchange, symbol, date, {", ".join(_PRICES)}, fetched_at
FROM current_bars
WHERE date IS NOT NULL AND regexp_full_match(symbol, '(sh|sz)[0-9]{{6}}')"""

FEED_SYMBOL_PROFILE = """
SELECT symbol, count(*) AS rows, count(DISTINCT date) AS dates, count(DISTINCT fetched_at) AS fetches,
       min(date) AS first_date, max(date) AS last_date,
       count(*) / (SELECT count(*) FROM bar_feed)::DOUBLE AS share
FROM bar_feed GROUP BY symbol"""

FEED_RESTATEMENTS = """
WITH versions AS (
    SELECT symbol, date,
           count(DISTINCT (open, high, low, close, volume, amount, outstanding_share, turnover)) AS versions,
           min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
           arg_min({'c': close}, fetched_at).c AS first_close, arg_max({'c': close}, fetched_at).c AS last_close
    FROM bar_feed GROUP BY symbol, date
)
SELECT symbol, date, versions, first_fetched, last_fetched,
       CASE WHEN """ + _non_finite("first_close") + """ THEN NULL ELSE first_close END AS first_close,
       CASE WHEN """ + _non_finite("last_close") + """ THEN NULL ELSE last_close END AS last_close
FROM versions WHERE versions >= 2"""

LATE_CORRECTION_AUDIT = "WITH RECURSIVE " + CURRENT_BARS + "," + STORED_BARS + """
SELECT s.code, s.date, s.close AS stored_close, c.close AS feed_close, c.fetched_at
FROM stored_bars s JOIN current_bars c ON c.code = s.code AND c.date = s.date
WHERE s.open IS DISTINCT FROM c.open OR s.high IS DISTINCT FROM c.high OR s.low IS DISTINCT FROM c.low
   OR s.close IS DISTINCT FROM c.close OR s.volume IS DISTINCT FROM c.volume
   OR s.amount IS DISTINCT FROM c.amount OR s.turnover IS DISTINCT FROM c.turnover"""

def accepted_ctes(seeded: bool) -> str:
    """CTEs ending in ``accepted`` (streamed rows kept) and ``rejected``.

    Rows are taken per symbol in fetch order, then date order; a row is kept
    when its date is later than every earlier row's date and, if ``seeded``,
    than its code's last stored date.
    """
    seed = "(SELECT max(date) FROM stock_history h WHERE h.code = substr(f.symbol, 3))" if seeded else "NULL"
    values = ", ".join(_finite(c) for c in _PRICES + ["outstanding_share"])
    return f"""
streamed AS (
    SELECT substr(symbol, 3) AS code, symbol, date, {values}, fetched_at,
           max(date) OVER (PARTITION BY symbol ORDER BY fetched_at, date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
           {seed} AS seed
    FROM bar_feed f
),
judged AS (
    SELECT *, date > coalesce(greatest(before, seed), before, seed, DATE '0001-01-01') AS accepted
    FROM streamed
),
accepted AS (SELECT * FROM judged WHERE accepted),
rejected AS (SELECT * FROM judged WHERE NOT accepted)"""


STREAM_SIGNALS = "WITH RECURSIVE " + accepted_ctes(False) + "," + signals_ctes("accepted")

STREAMING_KDJ = STREAM_SIGNALS + "\nSELECT code, date, k, d, j FROM kdj"

STREAMING_SIGNAL_ALERTS = STREAM_SIGNALS + """
SELECT s.code, s.date, s.j, s.signal, s.message, a.fetched_at
FROM signals s JOIN accepted a ON a.code = s.code AND a.date = s.date
WHERE s.signal <> 'HOLD'"""

STREAMING_LATEST_SIGNAL = STREAM_SIGNALS + "\nSELECT code, date, j, signal, message FROM latest"

STREAMING_DAILY_BREADTH = STREAM_SIGNALS + """
SELECT date, count(*) AS bars,
       count(*) FILTER (WHERE signal = 'BUY') AS buy,
       count(*) FILTER (WHERE signal = 'SELL') AS sell
FROM signals GROUP BY date"""

STREAMING_FEED_QUARANTINE = "WITH " + accepted_ctes(False) + """
SELECT r.symbol, r.date, r.fetched_at,
       CASE WHEN a.symbol IS NULL THEN 'late'
            WHEN r.open IS NOT DISTINCT FROM a.open AND r.high IS NOT DISTINCT FROM a.high
             AND r.low IS NOT DISTINCT FROM a.low AND r.close IS NOT DISTINCT FROM a.close
             AND r.volume IS NOT DISTINCT FROM a.volume AND r.amount IS NOT DISTINCT FROM a.amount
             AND r.outstanding_share IS NOT DISTINCT FROM a.outstanding_share
             AND r.turnover IS NOT DISTINCT FROM a.turnover THEN 'repeat'
            ELSE 'restated' END AS reason
FROM rejected r LEFT JOIN accepted a ON a.symbol = r.symbol AND a.date = r.date"""

STREAMING_STORE_UPSERT = "WITH RECURSIVE " + accepted_ctes(True) + "," + STORED_BARS + f""",
gained AS (SELECT DISTINCT code FROM accepted),
upsert_bars AS (
    SELECT * FROM stored_bars WHERE code IN (SELECT code FROM gained)
    UNION
    SELECT {_BAR_COLS} FROM accepted
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY {_BAR_ORDER}) AS i
    FROM upsert_bars
),""" + kdj_ctes("upsert_bars") + f"""
SELECT {", ".join("b." + c for c in _BAR_COLS.split(", "))}, k.k, k.d, k.j
FROM numbered b JOIN kdj k ON k.code = b.code AND k.i = b.i
UNION ALL
SELECT {_HIST_COLS} FROM (SELECT DISTINCT * FROM stock_history)
WHERE code NOT IN (SELECT code FROM gained)"""

STREAMING_RESTART = STREAMING_STORE_UPSERT

STREAMING_STORE_APPEND = "WITH RECURSIVE " + accepted_ctes(True) + "," + STORED_BARS + f""",
grown_bars AS (SELECT * FROM stored_bars UNION ALL SELECT {_BAR_COLS} FROM accepted),""" + kdj_ctes(
    "grown_bars"
) + """
SELECT b.*, k.k, k.d, k.j FROM grown_bars b JOIN kdj k ON k.code = b.code AND k.date = b.date"""

SIGNAL_FOLLOW_THROUGH = FEED_SIGNALS + """,
ahead AS (
    SELECT code, date, close, lead(close, 5) OVER (PARTITION BY code ORDER BY date) AS close_after
    FROM current_bars
)
SELECT s.code, s.date, s.signal, s.j, a.close, a.close_after,
       CASE WHEN a.close <> 0 THEN a.close_after / a.close - 1.0 END AS change
FROM signals s JOIN ahead a ON a.code = s.code AND a.date = s.date
WHERE s.signal <> 'HOLD'"""

STORE_GAP_AUDIT = "WITH " + CURRENT_BARS + "," + STORED_BARS + """,
spans AS (SELECT code, min(date) AS stored_from, max(date) AS stored_to FROM stored_bars GROUP BY code)
SELECT c.code, c.date, c.close, c.fetched_at, s.stored_from, s.stored_to
FROM current_bars c JOIN spans s ON s.code = c.code
WHERE c.date > s.stored_from AND c.date < s.stored_to
  AND NOT EXISTS (SELECT 1 FROM stored_bars b WHERE b.code = c.code AND b.date = c.date)"""

INDUSTRY_INDEX_SIGNALS = "WITH RECURSIVE " + UNIVERSE + "," + CURRENT_BARS + """,
newest_lines AS (
    SELECT * FROM listing_sz QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_no DESC) = 1
),
members AS (
    SELECT u.symbol, n.industry, TRY_CAST(replace(trim(n.float_shares), ',', '') AS DOUBLE) AS shares
    FROM newest_lines n JOIN universe u USING (code)
),
priced AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (
        PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM current_bars
),
moves AS (
    SELECT industry, date, count(*) AS members, sum(shares * high) / sum(shares * prev) AS up,
           sum(shares * low) / sum(shares * prev) AS down, sum(shares * close) / sum(shares * prev) AS move
    FROM priced JOIN members USING (symbol)
    WHERE shares > 0 AND prev > 0 AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    GROUP BY industry, date
),
levels AS (
    SELECT *, 1000 * coalesce(product(move) OVER (
        PARTITION BY industry ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS level
    FROM moves
),
index_bars AS (
    SELECT industry AS code, date, members, level * up AS high, level * down AS low, level * move AS close,
           NULL AS open, NULL AS volume, NULL AS amount, NULL AS turnover
    FROM levels
),""" + signals_ctes("index_bars") + """
SELECT b.code AS industry, date, members, high, low, close, k, d, j, signal
FROM index_bars b JOIN signals USING (code, date)"""

SIMILAR_PRICE_STRETCHES = "WITH " + CURRENT_BARS + """,
numbered AS (
    SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS i FROM current_bars
),
ends AS (
    SELECT symbol, i, date AS match_end, lag(date, 19) OVER bars AS match_start,
           lead(close, 5) OVER bars / nullif(close, 0) - 1 AS change_after,
           lead(i) OVER bars IS NULL AS latest
    FROM numbered
    WINDOW bars AS (PARTITION BY symbol ORDER BY date),
           stretch AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
    QUALIFY count(close) OVER stretch = 20 AND min(close) OVER stretch < max(close) OVER stretch
),
points AS (
    SELECT e.*, e.i - n.i AS place, n.close
    FROM ends e JOIN numbered n ON n.symbol = e.symbol AND n.i BETWEEN e.i - 19 AND e.i
),
compared AS (
    SELECT a.symbol, b.symbol AS match_symbol, b.match_start, b.match_end, b.change_after,
           corr(a.close, b.close) AS likeness
    FROM points a JOIN points b ON a.latest AND a.place = b.place AND b.match_end < a.match_start
    GROUP BY ALL
),
best AS (
    SELECT * FROM compared
    QUALIFY row_number() OVER (
        PARTITION BY symbol, match_symbol ORDER BY round(likeness, 9) DESC, match_end DESC) = 1
)
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY round(likeness, 9) DESC, match_symbol) AS rank,
       match_symbol, match_start, match_end, likeness, change_after
FROM best QUALIFY rank <= 5"""

ORACLES: dict[str, str] = {
    "industry_index_signals": INDUSTRY_INDEX_SIGNALS,
    "similar_price_stretches": SIMILAR_PRICE_STRETCHES,
    "kdj": KDJ,
    "rolling_low": ROLLING_LOW,
    "rolling_high": ROLLING_HIGH,
    "rsv": RSV,
    "j_line": J_LINE,
    "recursive_ewm": RECURSIVE_EWM,
    "previous_j": PREVIOUS_J,
    "signal_classify": SIGNAL_CLASSIFY,
    "signal_message": SIGNAL_MESSAGE,
    "latest_signal": LATEST_SIGNAL,
    "signal_history": SIGNAL_HISTORY,
    "actionable_filter": ACTIONABLE_FILTER,
    "signal_report": SIGNAL_REPORT,
    "screen_from_bars": SCREEN_FROM_BARS,
    "daily_signal_breadth": DAILY_SIGNAL_BREADTH,
    "exchange_signal_summary": EXCHANGE_SIGNAL_SUMMARY,
    "most_oversold": MOST_OVERSOLD,
    "insufficient_history": INSUFFICIENT_HISTORY,
    "kdj_param_sweep": KDJ_PARAM_SWEEP,
    "latest_kdj_recent_window": LATEST_KDJ_RECENT_WINDOW,
    "daily_report_replay": DAILY_REPORT_REPLAY,
    "bar_projection": BAR_PROJECTION,
    "bar_range_scan": BAR_RANGE_SCAN,
    "feed_symbol_profile": FEED_SYMBOL_PROFILE,
    "feed_restatements": FEED_RESTATEMENTS,
    "late_correction_audit": LATE_CORRECTION_AUDIT,
    "feed_ingest": FEED_INGEST,
    "listing_scan": LISTING_SCAN,
    "listing_normalize": LISTING_NORMALIZE,
    "listing_guard": LISTING_GUARD,
    "universe_union": UNIVERSE_UNION,
    "exchange_routing": EXCHANGE_ROUTING,
    "universe_collisions": UNIVERSE_COLLISIONS,
    "listing_ingest": LISTING_INGEST,
    "stale_listings": STALE_LISTINGS,
    "listed_without_bars": LISTED_WITHOUT_BARS,
    "last_stored_date": LAST_STORED_DATE,
    "next_start_date": NEXT_START_DATE,
    "refresh_plan": REFRESH_PLAN,
    "delta_bars": DELTA_BARS,
    "append_bars": APPEND_BARS,
    "refresh_changed_codes": REFRESH_CHANGED_CODES,
    "drop_stale_indicators": DROP_STALE_INDICATORS,
    "attach_indicators": ATTACH_INDICATORS,
    "latest_bar": LATEST_BAR,
    "stock_lookup": STOCK_LOOKUP,
    "market_history": MARKET_HISTORY,
    "incremental_refresh": INCREMENTAL_REFRESH,
    "incremental_refresh_append": INCREMENTAL_REFRESH_APPEND,
    "initial_history_build": INITIAL_HISTORY_BUILD,
    "full_history_rebuild": FULL_HISTORY_REBUILD,
    "market_screen": MARKET_SCREEN,
    "market_screen_append": MARKET_SCREEN,
    "refresh_resume": REFRESH_RESUME,
    "streaming_kdj": STREAMING_KDJ,
    "streaming_signal_alerts": STREAMING_SIGNAL_ALERTS,
    "streaming_latest_signal": STREAMING_LATEST_SIGNAL,
    "streaming_daily_breadth": STREAMING_DAILY_BREADTH,
    "streaming_feed_quarantine": STREAMING_FEED_QUARANTINE,
    "streaming_store_upsert": STREAMING_STORE_UPSERT,
    "streaming_store_append": STREAMING_STORE_APPEND,
    "streaming_restart": STREAMING_RESTART,
    "signal_follow_through": SIGNAL_FOLLOW_THROUGH,
    "store_gap_audit": STORE_GAP_AUDIT,
}
