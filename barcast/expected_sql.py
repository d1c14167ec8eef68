"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is a standalone query over the delivered tables registered as views
under their own names (``quote_batches``, ``fetch_manifest``, ``watchlist``,
``technical_archive``). They are written straightforwardly, row by row and with
whole-series windows, as an independent statement of the rules; the tests compare
every job with its statement. The exponential average is stated as a fold over each
series' prefix, which is quadratic and meant only for test-sized data.
"""

from __future__ import annotations

_PRICES = ["open", "high", "low", "close", "adj_close", "volume"]
_DERIVED = [
    "sma_7", "sma_14", "sma_21", "sma_30", "ema_7", "ema_14", "ema_21", "ema_30",
    '"pivot"', "resistance1", "support1", "resistance2", "support2", "price_wrt_vol", "change", "target_n7d",
]


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


# Landed bars: lines of logged-ok batches of tracked tickers, one per (batch_id, line_no).
LANDED_BARS_CTE = f"""
ok_batches AS (SELECT DISTINCT batch_id FROM fetch_manifest WHERE status = 'ok'),
routed AS (
    SELECT q.*, w.symbol
    FROM quote_batches q JOIN watchlist w ON q.ticker = w.ticker
    WHERE q.batch_id IN (SELECT batch_id FROM ok_batches)
),
unique_lines AS (
    SELECT * FROM routed
    QUALIFY row_number() OVER (PARTITION BY batch_id, line_no ORDER BY received_at) = 1
),
landed AS (
    SELECT symbol,
           CAST(batch_id * 1048576 + line_no AS BIGINT) AS ingest_seq,
           CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
                 AND NOT starts_with(date, '0000')
                THEN TRY_CAST(date AS TIMESTAMP) END AS date,
           {", ".join(_nan_null(c) for c in _PRICES)}
    FROM unique_lines
)"""

CLEAN_BARS_CTE = LANDED_BARS_CTE + """,
clean AS (
    SELECT * FROM landed
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) = 1
)"""


def _ema(span: int, order: str) -> str:
    a = 2.0 / (span + 1.0)
    return f"""list_reduce(
        list({{'p': pos, 'x': close}}) OVER (PARTITION BY symbol ORDER BY {order}
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        lambda acc, e: CASE
            WHEN e.x IS NULL THEN acc
            WHEN acc.y IS NULL THEN {{'y': e.x, 'last': e.p}}
            ELSE {{'y': (pow(1 - {a!r}, e.p - acc.last) * acc.y + {a!r} * e.x)
                        / (pow(1 - {a!r}, e.p - acc.last) + {a!r}), 'last': e.p}}
        END,
        {{'y': NULL::DOUBLE, 'last': NULL::BIGINT}}).y"""


def _sma(n: int, order: str) -> str:
    frame = f"(PARTITION BY symbol ORDER BY {order} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(close) OVER {frame} = {n} THEN avg(close) OVER {frame} END"


_OHLC_MEAN_AHEAD = """(
    coalesce(lead(open, 7) OVER w, 0) + coalesce(lead(high, 7) OVER w, 0)
    + coalesce(lead(low, 7) OVER w, 0) + coalesce(lead(close, 7) OVER w, 0)
) / nullif(
    (lead(open, 7) OVER w IS NOT NULL)::INT + (lead(high, 7) OVER w IS NOT NULL)::INT
    + (lead(low, 7) OVER w IS NOT NULL)::INT + (lead(close, 7) OVER w IS NOT NULL)::INT, 0)"""


def _ieee(num: str, den: str) -> str:
    return f"""CASE WHEN ({num}) IS NULL OR ({den}) IS NULL THEN NULL
        WHEN ({den}) = 0 THEN CASE WHEN ({num}) > 0 THEN 'inf'::DOUBLE WHEN ({num}) < 0 THEN '-inf'::DOUBLE END
        ELSE ({num}) / ({den}) END"""


_LEVELS = """(high + low + close) / 3 AS "pivot",
    2 * ((high + low + close) / 3) - low AS resistance1,
    2 * ((high + low + close) / 3) - high AS support1,
    (high + low + close) / 3 + (high - low) AS resistance2,
    (high + low + close) / 3 - (high - low) AS support2"""

# The technical layer over clean bars, ordered by date with the NULL date last.
TECHNICAL_CTE = CLEAN_BARS_CTE + f""",
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date NULLS LAST, ingest_seq) AS pos FROM clean
),
technical AS (
    SELECT symbol, ingest_seq, date, {", ".join(_PRICES)},
        {", ".join(f"{_sma(n, 'pos')} AS sma_{n}" for n in (7, 14, 21, 30))},
        {", ".join(f"{_ema(n, 'pos')} AS ema_{n}" for n in (7, 14, 21, 30))},
        {_LEVELS},
        {_ieee("volume - lag(volume) OVER w", "close - lag(open) OVER w")} AS price_wrt_vol,
        high - low AS change,
        {_OHLC_MEAN_AHEAD} AS target_n7d
    FROM ordered
    WINDOW w AS (PARTITION BY symbol ORDER BY pos)
)"""

_ARCHIVE_FIRST = """archive_first AS (
    SELECT * FROM technical_archive
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) = 1
)"""

JOINED_CTE = CLEAN_BARS_CTE + f""",
{_ARCHIVE_FIRST},
joined AS (
    SELECT c.symbol, c.date,
        {", ".join(f"a.{p} AS {p}_b" for p in _PRICES)},
        {", ".join(f"a.{d}" for d in _DERIVED)}
    FROM clean c
    LEFT JOIN archive_first a ON a.symbol = c.symbol AND a.date IS NOT DISTINCT FROM c.date
    WHERE c.symbol IN (SELECT symbol FROM technical_archive)
)"""

_FEATURES = [f"{p}_b" for p in _PRICES] + [d for d in _DERIVED if d != "target_n7d"]

PREPARED_CTE = JOINED_CTE + f""",
prepared AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS pos
    FROM joined
    WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in [*_FEATURES, "target_n7d"])}
)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte.strip()}\n{body}"


INGEST_BAR_BATCHES = _with(LANDED_BARS_CTE, "SELECT * FROM landed")

ROUTE_TICKERS = _with(
    LANDED_BARS_CTE,
    f"SELECT batch_id, line_no, ticker, symbol, date, {', '.join(_PRICES)}, received_at FROM routed",
)

COERCE_TIMESTAMP = """
SELECT batch_id, line_no, date,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
             AND NOT starts_with(date, '0000')
            THEN TRY_CAST(date AS TIMESTAMP) END AS date_ts
FROM quote_batches"""

DEDUP_BARS = _with(CLEAN_BARS_CTE, "SELECT * FROM clean")

TRAILING_PERIOD = _with(
    LANDED_BARS_CTE,
    "SELECT * FROM landed WHERE date BETWEEN TIMESTAMP '2019-06-28 00:00:00' AND TIMESTAMP '2024-06-28 00:00:00'",
)

SCAN_SERIES = _with(LANDED_BARS_CTE, "SELECT * FROM landed WHERE symbol IN (SELECT symbol FROM watchlist WHERE active)")

TECHNICAL_FEATURES = _with(TECHNICAL_CTE, "SELECT * FROM technical")

SMA = _with(TECHNICAL_CTE, "SELECT symbol, date, close, sma_7, sma_14, sma_21, sma_30 FROM technical")

EMA = _with(TECHNICAL_CTE, "SELECT symbol, date, close, ema_7, ema_14, ema_21, ema_30 FROM technical")

PRICE_WRT_VOL = _with(TECHNICAL_CTE, "SELECT symbol, date, price_wrt_vol FROM technical")

FORWARD_TARGET = _with(TECHNICAL_CTE, "SELECT symbol, date, target_n7d FROM technical")

SHIFT_COLUMNS = _with(CLEAN_BARS_CTE, """
SELECT symbol, date,
       lag(volume) OVER w AS prev_volume, lag(open) OVER w AS prev_open,
       lead(open, 7) OVER w AS next7_open, lead(high, 7) OVER w AS next7_high,
       lead(low, 7) OVER w AS next7_low, lead(close, 7) OVER w AS next7_close
FROM clean
WINDOW w AS (PARTITION BY symbol ORDER BY date NULLS LAST, ingest_seq)""")

PIVOT_LEVELS = _with(LANDED_BARS_CTE, f"SELECT symbol, ingest_seq, {_LEVELS} FROM landed")

BAR_RANGE = _with(LANDED_BARS_CTE, "SELECT symbol, ingest_seq, high - low AS change FROM landed")

ROW_MEAN = _with(LANDED_BARS_CTE, """
SELECT symbol, ingest_seq,
       (coalesce(open, 0) + coalesce(high, 0) + coalesce(low, 0) + coalesce(close, 0))
       / nullif((open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT
                + (close IS NOT NULL)::INT, 0) AS ohlc_mean
FROM landed""")

IEEE_DIVIDE = _with(LANDED_BARS_CTE, f"SELECT symbol, ingest_seq, {_ieee('volume', 'close - open')} AS ratio FROM landed")

SORT_CHRONOLOGICAL = _with(CLEAN_BARS_CTE, """
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY date NULLS LAST, ingest_seq) AS pos, date, close
FROM clean""")

LATEST_FIRST = _with(CLEAN_BARS_CTE, """
SELECT * FROM (
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY date DESC NULLS LAST, ingest_seq) AS pos,
           date, open, high, low, close, adj_close, volume
    FROM clean)
WHERE pos <= 5""")

JOIN_FEATURES = _with(CLEAN_BARS_CTE, f"""
SELECT c.symbol, c.date, c.ingest_seq AS ingest_seq_a,
       {", ".join(f"c.{p} AS {p}_a" for p in _PRICES)},
       a.ingest_seq AS ingest_seq_b,
       {", ".join(f"a.{p} AS {p}_b" for p in _PRICES)},
       {", ".join(f"a.{d}" for d in _DERIVED)}
FROM clean c
LEFT JOIN technical_archive a ON a.symbol = c.symbol AND a.date IS NOT DISTINCT FROM c.date""")

SERIES_WITH_FEATURES = _with(CLEAN_BARS_CTE, "SELECT * FROM clean WHERE symbol IN (SELECT symbol FROM technical_archive)")

SERIES_WITHOUT_FEATURES = _with(
    LANDED_BARS_CTE,
    "SELECT DISTINCT symbol FROM landed WHERE symbol NOT IN (SELECT symbol FROM technical_archive)",
)

JOINED_DATASET = _with(JOINED_CTE, "SELECT * FROM joined")

DROP_INCOMPLETE = _with(PREPARED_CTE, "SELECT * EXCLUDE (pos) FROM prepared")

PREPARE_TRAINING = _with(PREPARED_CTE, "SELECT * FROM prepared")

TRAINING_STATUS = _with(PREPARED_CTE, f"""
, per AS (
    SELECT symbol, count(*) AS n,
           max(({" OR ".join(f"isinf({c})" for c in [*_FEATURES, "target_n7d"])})::INT) AS has_inf
    FROM prepared GROUP BY symbol
),
s AS (
    SELECT j.symbol, coalesce(p.n, 0) AS n, coalesce(p.has_inf, 0) AS has_inf
    FROM (SELECT DISTINCT symbol FROM joined) j LEFT JOIN per p USING (symbol)
)
SELECT symbol,
       CASE WHEN n < 2 OR has_inf = 1 THEN 'failed' ELSE 'ok' END AS status,
       CAST(n - ceil(0.2 * n) AS BIGINT) AS n_train,
       CAST(ceil(0.2 * n) AS BIGINT) AS n_test,
       CASE WHEN n < 2 THEN 'too few complete rows: ' || n
            WHEN has_inf = 1 THEN 'infinite feature or label value' END AS reason
FROM s""")

BAR_VALIDATION_REPORT = _with(LANDED_BARS_CTE, """
SELECT symbol, ingest_seq, 'bad_date' AS rule FROM landed WHERE date IS NULL
UNION ALL SELECT symbol, ingest_seq, 'missing_price' FROM landed
    WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
UNION ALL SELECT symbol, ingest_seq, 'high_below_low' FROM landed WHERE high < low
UNION ALL SELECT symbol, ingest_seq, 'non_positive_price' FROM landed
    WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL SELECT symbol, ingest_seq, 'missing_volume' FROM landed WHERE volume IS NULL""")

BATCH_RECONCILIATION = """
WITH lines AS (
    SELECT batch_id, count(DISTINCT line_no) AS delivered, min(ticker) AS ticker
    FROM quote_batches GROUP BY batch_id
),
ids AS (SELECT batch_id FROM fetch_manifest UNION SELECT batch_id FROM lines)
SELECT i.batch_id,
       coalesce(m.ticker, l.ticker) AS ticker,
       m.status,
       m.n_rows AS announced,
       CAST(coalesce(l.delivered, 0) AS BIGINT) AS delivered,
       CASE WHEN m.batch_id IS NULL THEN 'unlogged'
            WHEN m.status IN ('error', 'empty') THEN 'failed'
            WHEN m.n_rows IS NOT NULL AND m.n_rows <> coalesce(l.delivered, 0) THEN 'short'
            ELSE 'ok' END AS state
FROM ids i
LEFT JOIN fetch_manifest m USING (batch_id)
LEFT JOIN lines l USING (batch_id)"""

DUPLICATE_BAR_REPORT = _with(LANDED_BARS_CTE, f"""
, firsts AS (
    SELECT * FROM landed QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) = 1
)
SELECT l.symbol, l.date, count(*) AS copies, min(f.ingest_seq) AS first_seq,
       bool_or({" OR ".join(f"l.{p} IS DISTINCT FROM f.{p}" for p in _PRICES)}) AS conflicting
FROM landed l JOIN firsts f ON l.symbol = f.symbol AND l.date IS NOT DISTINCT FROM f.date
GROUP BY l.symbol, l.date
HAVING count(*) >= 2""")

BAR_VERSION_HISTORY = _with(LANDED_BARS_CTE, f"""
, compared AS (
    SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{p} IS DISTINCT FROM lag({p}) OVER w" for p in _PRICES)} AS begins
    FROM landed WHERE date IS NOT NULL
    WINDOW w AS (PARTITION BY symbol, date ORDER BY ingest_seq)
)
SELECT symbol, date, row_number() OVER w AS version, {", ".join(_PRICES)},
       ingest_seq AS valid_from, lead(ingest_seq) OVER w AS valid_to
FROM compared WHERE begins
WINDOW w AS (PARTITION BY symbol, date ORDER BY ingest_seq)""")

# Every missed day as a row; days with the same number of own bars before them form a gap.
REFETCH_PLAN = _with(LANDED_BARS_CTE, """
, present AS (SELECT DISTINCT symbol, date FROM landed WHERE date IS NOT NULL),
spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM present GROUP BY symbol),
spanning AS (
    SELECT d.date, count(*) AS n FROM (SELECT DISTINCT date FROM present) d JOIN spans s ON d.date BETWEEN s.first_date AND s.last_date
    GROUP BY d.date
),
trading AS (
    SELECT p.date FROM present p JOIN spanning s ON p.date = s.date GROUP BY p.date, s.n HAVING 2 * count(*) >= s.n
),
missed AS (
    SELECT s.symbol, t.date, (SELECT count(*) FROM present p WHERE p.symbol = s.symbol AND p.date < t.date) AS bars_before
    FROM spans s JOIN trading t ON t.date > s.first_date
    WHERE (t.date < s.last_date OR s.symbol IN (SELECT symbol FROM watchlist WHERE active))
      AND NOT EXISTS (SELECT 1 FROM present p WHERE p.symbol = s.symbol AND p.date = t.date)
)
SELECT symbol, min(date) AS first_missing, max(date) AS last_missing, count(*) AS missing_days
FROM missed GROUP BY symbol, bars_before""")

SERIES_COVERAGE = _with(LANDED_BARS_CTE, """
SELECT symbol, min(date) AS first_date, max(date) AS last_date,
       count(*) AS landed_rows, count(DISTINCT date) AS distinct_dates,
       count(*) FILTER (WHERE date IS NULL) AS null_dates,
       count(*) - count(DISTINCT date) - CASE WHEN count(*) FILTER (WHERE date IS NULL) > 0 THEN 1 ELSE 0 END
           AS extra_copies
FROM landed GROUP BY symbol""")

WATCHLIST_COVERAGE = """
WITH ok_lines AS (
    SELECT ticker, count(DISTINCT (batch_id, line_no)) AS lines
    FROM quote_batches
    WHERE batch_id IN (SELECT batch_id FROM fetch_manifest WHERE status = 'ok')
    GROUP BY ticker
)
SELECT coalesce(l.ticker, w.ticker) AS ticker, w.symbol,
       CAST(coalesce(l.lines, 0) AS BIGINT) AS lines,
       CASE WHEN w.ticker IS NULL THEN 'untracked' WHEN l.ticker IS NULL THEN 'no_data' ELSE 'ok' END AS state
FROM ok_lines l FULL OUTER JOIN watchlist w ON l.ticker = w.ticker"""

FEATURE_GAP_REPORT = _with(JOINED_CTE, """
, flagged AS (
    SELECT j.symbol, j.date,
           EXISTS (SELECT 1 FROM technical_archive a WHERE a.symbol = j.symbol AND a.date = j.date) AS matched
    FROM joined j
)
SELECT symbol, count(*) AS joined_rows, count(*) FILTER (WHERE NOT matched) AS unmatched,
       min(date) FILTER (WHERE NOT matched) AS first_unmatched,
       max(date) FILTER (WHERE NOT matched) AS last_unmatched
FROM flagged GROUP BY symbol""")

LATEST_FEATURES_PER_SERIES = _with(TECHNICAL_CTE, """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC NULLS LAST) AS rn FROM technical)
WHERE rn = 1""")

DATABASE_LISTING = _with(JOINED_CTE.replace(CLEAN_BARS_CTE, TECHNICAL_CTE), f"""
, layers AS (
    SELECT 'stock_data' AS layer, symbol, ingest_seq, date, {", ".join(_PRICES)} FROM landed
    UNION ALL
    SELECT 'technical_features', symbol, ingest_seq, date, {", ".join(_PRICES)} FROM technical
    UNION ALL
    SELECT 'joined_data', symbol, NULL, date, {", ".join(f"{p}_b" for p in _PRICES)} FROM joined
)
SELECT layer, symbol,
       row_number() OVER (PARTITION BY layer, symbol ORDER BY date DESC NULLS LAST, ingest_seq) AS pos,
       date, {", ".join(_PRICES)}
FROM layers""")

LIST_SERIES = _with(JOINED_CTE.replace(CLEAN_BARS_CTE, TECHNICAL_CTE), """
SELECT DISTINCT 'stock_data' AS layer, symbol FROM landed
UNION SELECT DISTINCT 'technical_features', symbol FROM technical
UNION SELECT DISTINCT 'joined_data', symbol FROM joined
UNION SELECT DISTINCT 'technical_archive', symbol FROM technical_archive""")

DROP_SHADOWED = """
SELECT CAST(pos AS INTEGER) AS pos, column_name FROM (VALUES
    (1, 'symbol'), (2, 'date'), (3, 'open_b'), (4, 'high_b'), (5, 'low_b'), (6, 'close_b'),
    (7, 'adj_close_b'), (8, 'volume_b'), (9, 'sma_7'), (10, 'sma_14'), (11, 'sma_21'), (12, 'sma_30'),
    (13, 'ema_7'), (14, 'ema_14'), (15, 'ema_21'), (16, 'ema_30'), (17, 'pivot'), (18, 'resistance1'),
    (19, 'support1'), (20, 'resistance2'), (21, 'support2'), (22, 'price_wrt_vol'), (23, 'change'),
    (24, 'target_n7d')) AS t(pos, column_name)"""

ASSEMBLE_FEATURES = _with(PREPARED_CTE, f"""
SELECT symbol, date, [{", ".join(_FEATURES)}]::DOUBLE[] AS features, target_n7d AS label FROM prepared""")

# Per query name, the statement of its result.
BY_QUERY: dict[str, str] = {
    "ingest_bar_batches": INGEST_BAR_BATCHES,
    "route_tickers": ROUTE_TICKERS,
    "coerce_timestamp": COERCE_TIMESTAMP,
    "dedup_bars": DEDUP_BARS,
    "trailing_period": TRAILING_PERIOD,
    "scan_series": SCAN_SERIES,
    "technical_features": TECHNICAL_FEATURES,
    "sma": SMA,
    "ema": EMA,
    "price_wrt_vol": PRICE_WRT_VOL,
    "forward_target": FORWARD_TARGET,
    "shift_columns": SHIFT_COLUMNS,
    "pivot_levels": PIVOT_LEVELS,
    "bar_range": BAR_RANGE,
    "row_mean": ROW_MEAN,
    "ieee_divide": IEEE_DIVIDE,
    "sort_chronological": SORT_CHRONOLOGICAL,
    "latest_first": LATEST_FIRST,
    "join_features": JOIN_FEATURES,
    "series_with_features": SERIES_WITH_FEATURES,
    "series_without_features": SERIES_WITHOUT_FEATURES,
    "joined_dataset": JOINED_DATASET,
    "drop_incomplete": DROP_INCOMPLETE,
    "prepare_training": PREPARE_TRAINING,
    "training_status": TRAINING_STATUS,
    "bar_validation_report": BAR_VALIDATION_REPORT,
    "batch_reconciliation": BATCH_RECONCILIATION,
    "duplicate_bar_report": DUPLICATE_BAR_REPORT,
    "bar_version_history": BAR_VERSION_HISTORY,
    "refetch_plan": REFETCH_PLAN,
    "series_coverage": SERIES_COVERAGE,
    "watchlist_coverage": WATCHLIST_COVERAGE,
    "feature_gap_report": FEATURE_GAP_REPORT,
    "latest_features_per_series": LATEST_FEATURES_PER_SERIES,
    "database_listing": DATABASE_LISTING,
    "list_series": LIST_SERIES,
    "drop_shadowed": DROP_SHADOWED,
    "assemble_features": ASSEMBLE_FEATURES,
}
