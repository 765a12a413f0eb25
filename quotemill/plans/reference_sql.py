"""Reference SQL for DuckDB stating what some queries return.

Each constant is an independent statement of one query's result over the
tables registered as views under their names (``responses``,
``run_requests``, ``watchlist``, ``landed_files``, ``curated_bars``).  The
SQL reads JSON with DuckDB's own functions, so it shares no parsing with
the Spark code it checks.  ``ALL`` maps query names to their SQL.
"""

from quotemill.plans.context import DEFAULT_AS_OF

# The final attempt of each run, provider and symbol, with distinct attempts.
FINAL_ATTEMPT_PER_REQUEST = """
WITH d AS (SELECT DISTINCT * FROM responses),
counts AS (
  SELECT run_id, source, symbol, count(DISTINCT response_id) AS attempts
  FROM d GROUP BY run_id, source, symbol
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, source, symbol
    ORDER BY attempt DESC, fetched_at DESC NULLS LAST, response_id DESC) AS rn
  FROM d
)
SELECT r.run_id, r.source, r.symbol, r.response_id, r.attempt, r.fetched_at,
       r.http_status, c.attempts
FROM ranked r JOIN counts c USING (run_id, source, symbol)
WHERE r.rn = 1
"""

# Acceptance rule of each provider, as a DuckDB predicate over ``body``.
_VALID = """
CASE source
  WHEN 'alpha_vantage' THEN json_type(body) = 'OBJECT'
       AND list_contains(json_keys(body), 'Time Series (Daily)')
  WHEN 'yahoo' THEN json_type(body) = 'OBJECT'
       AND coalesce(json_type(body, '$.chart') = 'OBJECT', false)
       AND list_contains(json_keys(body, '$.chart'), 'result')
  WHEN 'finnhub' THEN json_type(body) = 'OBJECT'
       AND coalesce(json_type(body, '$.s') = 'VARCHAR', false)
       AND json_extract_string(body, '$.s') = 'ok'
  ELSE false END
"""

_REASON = f"""
CASE
  WHEN transport_error IS NOT NULL THEN 'transport'
  WHEN source = 'yahoo' AND http_status = 429 THEN 'rate_limited'
  WHEN source IN ('yahoo', 'finnhub') AND http_status IS DISTINCT FROM 200 THEN 'http_status'
  WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
  WHEN json_type(body) = 'NULL' THEN 'null_body'
  WHEN {_VALID} THEN NULL
  WHEN source = 'alpha_vantage' AND json_type(body) = 'OBJECT'
       AND len(list_intersect(json_keys(body), ['Note', 'Information', 'Error Message'])) > 0
       THEN 'provider_notice'
  ELSE 'invalid_shape' END
"""

_RETRY_SECONDS = """
CASE WHEN regexp_full_match(regexp_replace(retry_after, '^\\s+|\\s+$', '', 'g'), '[0-9]+')
     THEN TRY_CAST(regexp_replace(retry_after, '^\\s+|\\s+$', '', 'g') AS INTEGER) END
"""

# Classification of every final answer.
FINAL_ANSWER_STATUS = f"""
WITH d AS (SELECT DISTINCT * FROM responses),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, source, symbol
    ORDER BY attempt DESC, fetched_at DESC NULLS LAST, response_id DESC) AS rn
  FROM d
),
final AS (SELECT *, {_REASON} AS reason FROM ranked WHERE rn = 1)
SELECT run_id, source, symbol,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'error' END AS status,
       reason,
       CASE WHEN reason = 'rate_limited' THEN {_RETRY_SECONDS} END AS retry_after_s
FROM final
"""

# The ordered symbol list of every run, with the watchlist fallback.
REQUESTED_SYMBOLS_PER_RUN = """
WITH lists AS (
  SELECT run_id, coalesce(string_split(symbols_arg, ','), []) AS parts FROM run_requests
),
pieces AS (
  SELECT run_id, i AS pos,
         regexp_replace(parts[i], '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS symbol
  FROM lists, range(1, len(parts) + 1) AS t(i)
),
typed AS (
  SELECT run_id, symbol, min(pos) AS first_pos FROM pieces
  WHERE symbol <> '' GROUP BY run_id, symbol
),
fallback AS (
  SELECT r.run_id,
         CAST(row_number() OVER (PARTITION BY r.run_id ORDER BY w.position, w.symbol) AS INTEGER)
           AS position,
         w.symbol
  FROM run_requests r CROSS JOIN watchlist w
  WHERE r.run_id NOT IN (SELECT run_id FROM typed)
)
SELECT run_id,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY first_pos) AS INTEGER) AS position,
       symbol
FROM typed
UNION ALL
SELECT run_id, position, symbol FROM fallback
"""

# Each requested symbol of each run with each provider and its selection.
REQUESTS_PER_PROVIDER = f"""
WITH syms AS ({REQUESTED_SYMBOLS_PER_RUN}),
providers(source) AS (VALUES ('alpha_vantage'), ('yahoo'), ('finnhub'))
SELECT s.run_id, s.symbol, p.source,
       CASE WHEN NOT (r.only_alpha OR r.only_yahoo OR r.only_finnhub) THEN true
            WHEN p.source = 'alpha_vantage' THEN r.only_alpha
            WHEN p.source = 'yahoo' THEN r.only_yahoo
            ELSE r.only_finnhub END AS selected
FROM syms s JOIN run_requests r USING (run_id) CROSS JOIN providers p
"""

# Outcome of every planned request.
OUTCOME_PER_REQUEST = f"""
WITH plan AS ({REQUESTS_PER_PROVIDER}),
answers AS ({FINAL_ANSWER_STATUS}),
fetched AS (
  SELECT run_id, source, symbol, fetched_at FROM ({FINAL_ATTEMPT_PER_REQUEST})
)
SELECT p.run_id, p.source, p.symbol,
       CASE WHEN NOT p.selected THEN 'skipped' WHEN a.status IS NULL THEN 'error'
            ELSE a.status END AS status,
       CASE WHEN NOT p.selected THEN NULL WHEN a.status IS NULL THEN 'no_response'
            ELSE a.reason END AS reason,
       CASE WHEN p.selected THEN a.retry_after_s END AS retry_after_s,
       CASE WHEN p.selected THEN f.fetched_at END AS fetched_at,
       coalesce(CASE WHEN p.selected THEN CAST(timezone('UTC', f.fetched_at) AS DATE) END,
                strptime(substr(p.run_id, 1, 8), '%Y%m%d')::DATE) AS ingest_date
FROM plan p
LEFT JOIN answers a USING (run_id, source, symbol)
LEFT JOIN fetched f USING (run_id, source, symbol)
"""

# Per run: symbols requested, fully fetched from all three providers, the rest.
SYMBOLS_FETCHED_PER_RUN = f"""
WITH o AS ({OUTCOME_PER_REQUEST}),
per_symbol AS (
  SELECT run_id, symbol, bool_and(status = 'ok') AS all_ok FROM o GROUP BY run_id, symbol
)
SELECT run_id, count(*) AS total, count(*) FILTER (WHERE all_ok) AS fetched,
       count(*) - count(*) FILTER (WHERE all_ok) AS errors
FROM per_symbol GROUP BY run_id
"""

# Per run: when its answers arrived and how long it took.
RUN_ANSWER_TIMES = """
SELECT r.run_id, r.requested_at, coalesce(a.answers, 0) AS answers,
       a.first_fetch, a.last_fetch,
       (epoch_us(a.last_fetch) - epoch_us(r.requested_at)) / 1e6 AS duration_s
FROM run_requests r
LEFT JOIN (
  SELECT run_id, count(DISTINCT response_id) AS answers,
         min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM responses GROUP BY run_id
) a USING (run_id)
"""

# Answers logged more than an hour after they were fetched.
ANSWERS_LOGGED_LATE = """
SELECT DISTINCT response_id, run_id, source, symbol, fetched_at, logged_at,
       CAST(floor((epoch_us(logged_at) - epoch_us(fetched_at)) / 1e6) AS BIGINT) AS delay_s
FROM responses
WHERE fetched_at IS NOT NULL AND epoch_us(logged_at) - epoch_us(fetched_at) > 3600000000
"""

# Yahoo rate-limit answers with the asked wait and earliest refetch time.
YAHOO_RETRY_WAITS = f"""
WITH d AS (
  SELECT DISTINCT response_id, run_id, symbol, fetched_at, {_RETRY_SECONDS} AS retry_after_s
  FROM responses WHERE source = 'yahoo' AND http_status = 429
)
SELECT *, fetched_at + to_seconds(retry_after_s) AS retry_at FROM d
"""

_DATED = """
WITH p AS (
  SELECT path, modified_at, size_bytes,
    CASE WHEN regexp_full_match(path, 'raw/errors/[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+')
           THEN 'error'
         WHEN regexp_full_match(path, 'raw/[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+')
           THEN 'data' END AS kind
  FROM landed_files
),
g AS (
  SELECT path, modified_at, size_bytes, kind,
    CASE kind
      WHEN 'error' THEN regexp_extract(path,
        '^raw/errors/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([^/]+)$',
        ['s', 'y', 'm', 'd', 'f'])
      ELSE regexp_extract(path, '^raw/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([^/]+)$',
        ['s', 'y', 'm', 'd', 'f']) END AS x
  FROM p WHERE kind IS NOT NULL
)
SELECT path, kind, x.s AS source,
       TRY_CAST(x.y || '-' || x.m || '-' || x.d AS DATE) AS folder_date,
       x.f AS file_name, modified_at, size_bytes
FROM g
"""

# Provider, kind and folder date of every dated landing path.
DATED_LANDING_PATHS = f"SELECT path, kind, source, folder_date, file_name FROM ({_DATED})"

# Files copied into a folder after its day had ended.
FILES_COPIED_LATE = f"""
WITH d AS ({_DATED}),
e AS (SELECT *, timezone('UTC', CAST(folder_date + 1 AS TIMESTAMP)) AS day_end FROM d
      WHERE folder_date IS NOT NULL)
SELECT path, kind, source, folder_date, modified_at,
       CAST(floor((epoch_us(modified_at) - epoch_us(day_end)) / 86400e6) AS INTEGER) AS days_late
FROM e WHERE modified_at >= day_end
"""

# Storage per provider, kind and month of the landing folder.
LANDING_BYTES_PER_MONTH = f"""
SELECT source, kind, strftime(folder_date, '%Y-%m') AS month,
       count(*) AS files, sum(size_bytes) AS bytes, max(size_bytes) AS largest,
       count(*) FILTER (WHERE size_bytes = 0) AS empty
FROM ({_DATED}) WHERE folder_date IS NOT NULL
GROUP BY ALL
"""

_DOCS = """
WITH x AS (
  SELECT path, size_bytes, content,
    regexp_extract(path, '^raw/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([^/]+)\\.json$',
                   ['s', 'y', 'm', 'd', 'n']) AS g
  FROM landed_files
)
SELECT path AS file_path, g.s AS source,
       TRY_CAST(g.y || '-' || g.m || '-' || g.d AS DATE) AS ingest_date,
       g.n AS symbol, content AS payload
FROM x
WHERE g.s IN ('alpha_vantage', 'yahoo', 'finnhub') AND size_bytes > 0
  AND g.n <> '' AND NOT starts_with(g.n, '.') AND NOT starts_with(g.n, '_')
  AND TRY_CAST(g.y || '-' || g.m || '-' || g.d AS DATE) IS NOT NULL
"""

# Accepted documents of the landing listing with provider, day and symbol.
ACCEPTED_LANDING_DOCUMENTS = _DOCS

# File-name symbol next to the capitals-only rule.
FILE_NAME_SYMBOLS = f"""
SELECT file_path, symbol,
       CASE WHEN regexp_full_match(symbol, '[A-Z]+') THEN symbol ELSE '' END AS capitals_symbol
FROM ({_DOCS})
"""

# The most recent curated bar of each symbol and provider.
LATEST_CURATED_BAR = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, source
    ORDER BY timestamp DESC, ingestion_time DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
             volume DESC NULLS LAST) AS rn
  FROM curated_bars WHERE timestamp IS NOT NULL
)
SELECT symbol, source, timestamp, open, high, low, close, volume, ingestion_time
FROM r WHERE rn = 1
"""

# Size, span and repeated rows of every curated partition.
CURATED_PARTITION_SIZES = """
SELECT symbol, year, month, count(*) AS rows, count(DISTINCT source) AS sources,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(*) - count(DISTINCT {'t': timestamp, 'o': open, 'h': high, 'l': low,
         'c': close, 'v': volume, 's': symbol, 'p': source, 'i': ingestion_time,
         'y': year, 'm': month}) AS repeated_rows
FROM curated_bars GROUP BY symbol, year, month
"""

# Curated rows of the watchlist symbols with a known time.
WATCHLIST_HISTORY = """
SELECT timestamp, open, high, low, close, volume, symbol, source, ingestion_time, year, month
FROM curated_bars
WHERE symbol IN (SELECT symbol FROM watchlist) AND timestamp IS NOT NULL
"""

# Every curated row, unchanged (what compaction must keep).
CURATED_ROWS = """
SELECT timestamp, open, high, low, close, volume, symbol, source, ingestion_time, year, month
FROM curated_bars
"""

# Run summary ignoring providers a run did not select.
SYMBOLS_FETCHED_PER_RUN_SELECTED = f"""
WITH o AS ({OUTCOME_PER_REQUEST}),
per_symbol AS (
  SELECT run_id, symbol, bool_and(status <> 'error') AS all_ok FROM o GROUP BY run_id, symbol
)
SELECT run_id, count(*) AS total, count(*) FILTER (WHERE all_ok) AS fetched,
       count(*) - count(*) FILTER (WHERE all_ok) AS errors
FROM per_symbol GROUP BY run_id
"""

# Where each planned request is filed.
DESTINATION_PER_REQUEST = f"""
WITH o AS ({OUTCOME_PER_REQUEST})
SELECT o.run_id, o.source, o.symbol,
       CASE WHEN r.dry_run OR o.status = 'skipped' THEN 'none'
            WHEN o.status = 'ok' THEN 'landing' ELSE 'quarantine' END AS destination,
       o.ingest_date
FROM o JOIN run_requests r USING (run_id)
"""

# Daily requests, successes and errors per provider.
PROVIDER_DAILY_ERROR_RATES = f"""
SELECT source, ingest_date, count(*) AS requests,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'error') AS errors,
       (count(*) FILTER (WHERE status = 'error'))::DOUBLE / count(*) AS error_rate
FROM ({OUTCOME_PER_REQUEST}) WHERE status <> 'skipped'
GROUP BY source, ingest_date
"""

# Rejected requests per provider, reason and month.
REJECTIONS_PER_MONTH = f"""
SELECT source, reason, strftime(ingest_date, '%Y-%m') AS month,
       count(*) AS requests, count(DISTINCT symbol) AS symbols
FROM ({OUTCOME_PER_REQUEST}) WHERE status = 'error'
GROUP BY ALL
"""

# The twenty symbols with most failed requests.
MOST_FAILING_SYMBOLS = f"""
WITH e AS (
  SELECT symbol, count(*) AS errors, count(DISTINCT reason) AS reasons
  FROM ({OUTCOME_PER_REQUEST}) WHERE status = 'error' GROUP BY symbol
)
SELECT CAST(row_number() OVER (ORDER BY errors DESC, symbol) AS INTEGER) AS rank,
       symbol, errors, reasons
FROM e ORDER BY errors DESC, symbol LIMIT 20
"""

# Symbol and provider pairs without a success for more than thirty days.
PAIRS_WITHOUT_RECENT_SUCCESS = f"""
WITH t AS (SELECT * FROM ({OUTCOME_PER_REQUEST}) WHERE status <> 'skipped'),
r AS (SELECT max(ingest_date) AS latest FROM t),
p AS (
  SELECT symbol, source, max(ingest_date) FILTER (WHERE status = 'ok') AS last_ok_date,
         max(ingest_date) AS last_request_date
  FROM t GROUP BY symbol, source
)
SELECT symbol, source, last_ok_date, last_request_date,
       CAST(r.latest - last_ok_date AS INTEGER) AS days_since_ok
FROM p, r
WHERE last_ok_date IS NULL OR r.latest - last_ok_date > 30
"""

# Requests per provider and attempt count, and how many ended accepted.
ATTEMPTS_PER_REQUEST = f"""
WITH f AS ({FINAL_ATTEMPT_PER_REQUEST}), c AS ({FINAL_ANSWER_STATUS})
SELECT f.source, f.attempts, count(*) AS requests,
       count(*) FILTER (WHERE c.status = 'ok') AS final_ok
FROM f JOIN c USING (run_id, source, symbol)
GROUP BY f.source, f.attempts
"""

# Size statistics of accepted final bodies per provider.
ACCEPTED_BODY_SIZES = f"""
WITH d AS (SELECT DISTINCT * FROM responses),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, source, symbol
    ORDER BY attempt DESC, fetched_at DESC NULLS LAST, response_id DESC) AS rn
  FROM d
),
final AS (SELECT *, {_REASON} AS reason FROM ranked WHERE rn = 1)
SELECT source, count(*) AS documents, min(length(body)) AS min_chars,
       max(length(body)) AS max_chars, avg(length(body)) AS avg_chars
FROM final WHERE reason IS NULL GROUP BY source
"""

# Every symbol ever requested, with first and last request and run count.
SYMBOL_REQUEST_HISTORY = f"""
WITH lists AS (
  SELECT run_id, coalesce(string_split(symbols_arg, ','), []) AS parts FROM run_requests
),
pieces AS (
  SELECT run_id, regexp_replace(parts[i], '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS symbol
  FROM lists, range(1, len(parts) + 1) AS t(i)
),
typed AS (SELECT DISTINCT run_id, symbol FROM pieces WHERE symbol <> ''),
fallback AS (
  SELECT r.run_id, w.symbol FROM run_requests r CROSS JOIN watchlist w
  WHERE r.run_id NOT IN (SELECT run_id FROM typed)
),
s AS (
  SELECT run_id, symbol, false AS from_default FROM typed
  UNION ALL SELECT run_id, symbol, true FROM fallback
)
SELECT symbol, count(DISTINCT run_id) AS runs, min(r.requested_at) AS first_requested,
       max(r.requested_at) AS last_requested, bool_or(from_default) AS from_default
FROM s JOIN run_requests r USING (run_id) GROUP BY symbol
"""

_VALIDITY = """
SELECT DISTINCT response_id, run_id, symbol,
  coalesce(CASE WHEN json_valid(body) THEN ({rule}) ELSE false END, false) AS valid
FROM responses WHERE source = '{source}' AND transport_error IS NULL
"""

# Whether each alpha_vantage answer holds the daily series key.
ALPHA_VANTAGE_ANSWER_VALID = _VALIDITY.format(
    source="alpha_vantage",
    rule="json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'Time Series (Daily)')",
)
# Whether each yahoo answer holds a chart object with a result entry.
YAHOO_ANSWER_VALID = _VALIDITY.format(
    source="yahoo",
    rule="json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.chart') = 'OBJECT', false)"
    " AND list_contains(json_keys(body, '$.chart'), 'result')",
)
# Whether each finnhub answer is a candle object with status ok.
FINNHUB_ANSWER_VALID = _VALIDITY.format(
    source="finnhub",
    rule="json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.s') = 'VARCHAR', false)"
    " AND json_extract_string(body, '$.s') = 'ok'",
)

# Longest and current runs of failed requests per symbol and provider.
FAILURE_RUNS_PER_PAIR = f"""
WITH o AS (
  SELECT o.symbol, o.source, o.status, o.run_id, r.requested_at
  FROM ({OUTCOME_PER_REQUEST}) o JOIN run_requests r USING (run_id)
  WHERE o.status <> 'skipped'
),
seq AS (
  SELECT symbol, source, status,
         sum(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) OVER (
           PARTITION BY symbol, source ORDER BY requested_at, run_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS oks
  FROM o
),
runs AS (
  SELECT symbol, source, oks, count(*) AS len FROM seq WHERE status = 'error'
  GROUP BY symbol, source, oks
),
pairs AS (
  SELECT symbol, source, count(*) AS requests,
         count(*) FILTER (WHERE status = 'error') AS errors, max(oks) AS total_oks
  FROM seq GROUP BY symbol, source
)
SELECT p.symbol, p.source, p.requests, p.errors,
       CAST(coalesce(max(r.len), 0) AS INTEGER) AS longest_error_streak,
       CAST(coalesce(max(r.len) FILTER (WHERE r.oks = p.total_oks), 0) AS INTEGER)
         AS current_error_streak
FROM pairs p LEFT JOIN runs r USING (symbol, source)
GROUP BY p.symbol, p.source, p.requests, p.errors
"""

# Weekdays in the folder's span on which a provider landed no document.
WEEKDAYS_WITHOUT_DOCUMENTS = f"""
WITH d AS ({_DOCS}),
span AS (SELECT min(ingest_date) AS lo, max(ingest_date) AS hi FROM d),
days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
  FROM span WHERE lo IS NOT NULL
),
grid AS (
  SELECT p.source, days.day
  FROM days CROSS JOIN (VALUES ('alpha_vantage'), ('yahoo'), ('finnhub')) AS p(source)
  WHERE isodow(days.day) <= 5
)
SELECT source, day FROM grid
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.source = grid.source AND d.ingest_date = grid.day)
"""

# Symbols requested under spellings that differ only in letter case.
CASE_VARIANT_SYMBOLS = f"""
WITH s AS ({REQUESTED_SYMBOLS_PER_RUN})
SELECT upper(symbol) AS folded, list_sort(list(DISTINCT symbol)) AS spellings,
       count(DISTINCT run_id) AS runs
FROM s GROUP BY upper(symbol) HAVING count(DISTINCT symbol) >= 2
"""

# Reading JSON leaves the way the bar table types them, in DuckDB terms.
_NUMBER = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _double_sql(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {_NUMBER}) THEN TRY_CAST({x} AS DOUBLE) END"


def _volume_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, {_NUMBER}) THEN CASE WHEN regexp_matches({x}, "
        f"'^[+-]?[0-9]+$') THEN TRY_CAST({x} AS BIGINT) ELSE TRY_CAST(trunc(TRY_CAST({x} "
        f"AS DECIMAL(38,10))) AS BIGINT) END END"
    )


def _epoch_sql(x: str) -> str:
    seconds = f"TRY_CAST({x} AS DECIMAL(38,6))"
    return (
        f"CASE WHEN regexp_matches({x}, {_NUMBER}) AND {seconds} BETWEEN -62135596800 "
        f"AND 253402300799 THEN make_timestamp(CAST({seconds} * 1000000 AS BIGINT)) END"
    )


def _element(array: str, pos: str = "pos") -> str:
    return f"json_extract_string({array}, '$[' || {pos} || ']')"


def _alpha_bars_sql(docs: str) -> str:
    return f"""
WITH d AS (SELECT * FROM ({docs}) WHERE source = 'alpha_vantage'),
s AS (
  SELECT file_path, ingest_date, symbol,
         json_extract(payload, '$."Time Series (Daily)"') AS series
  FROM d WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
k AS (
  SELECT file_path, ingest_date, symbol, series,
         unnest(json_keys(series)) AS key, unnest(range(len(json_keys(series)))) AS pos
  FROM s WHERE json_type(series) = 'OBJECT'
),
e AS (SELECT *, json_extract(series, '$."' || key || '"') AS entry FROM k)
SELECT file_path, ingest_date, symbol, 'alpha_vantage' AS source, 0 AS result_pos,
  CAST(pos AS INTEGER) AS bar_pos,
  CASE WHEN regexp_matches(key, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
       THEN CAST(TRY_CAST(key AS DATE) AS TIMESTAMP) END AS "timestamp",
  {_double_sql("json_extract_string(entry, '$.\"1. open\"')")} AS open,
  {_double_sql("json_extract_string(entry, '$.\"2. high\"')")} AS high,
  {_double_sql("json_extract_string(entry, '$.\"3. low\"')")} AS low,
  {_double_sql("json_extract_string(entry, '$.\"4. close\"')")} AS close,
  {_volume_sql("json_extract_string(entry, '$.\"5. volume\"')")} AS volume
FROM e WHERE json_type(entry) = 'OBJECT'
"""


# Bars of every daily-series document, one per object entry in text order.
ALPHA_VANTAGE_DOCUMENT_BARS = _alpha_bars_sql(_DOCS)


def _zipped_bars(source: str, arrays_cte: str, result_pos: str) -> str:
    """Bars from six parallel arrays ``t, o, h, l, c, v`` padded to the longest."""
    lengths = ", ".join(f"CAST(json_array_length({a}) AS BIGINT)" for a in "tohlcv")
    present = " AND ".join(f"coalesce(json_type({a}) = 'ARRAY', false)" for a in "tohlcv")
    return f"""
  SELECT file_path, ingest_date, symbol, '{source}' AS source,
    CAST({result_pos} AS INTEGER) AS result_pos, CAST(pos AS INTEGER) AS bar_pos,
    {_epoch_sql(_element("t"))} AS "timestamp",
    {_double_sql(_element("o"))} AS open, {_double_sql(_element("h"))} AS high,
    {_double_sql(_element("l"))} AS low, {_double_sql(_element("c"))} AS close,
    {_volume_sql(_element("v"))} AS volume
  FROM (
    SELECT *, unnest(range(greatest({lengths}))) AS pos
    FROM {arrays_cte} WHERE {present}
  )
"""


def _yahoo_bars_sql(docs: str) -> str:
    return f"""
WITH d AS (SELECT * FROM ({docs}) WHERE source = 'yahoo'),
r AS (
  SELECT file_path, ingest_date, symbol, json_extract(payload, '$.chart.result') AS results
  FROM d WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
each AS (
  SELECT file_path, ingest_date, symbol, results,
         unnest(range(CAST(json_array_length(results) AS BIGINT))) AS rpos
  FROM r WHERE coalesce(json_type(results) = 'ARRAY', false)
),
q AS (
  SELECT file_path, ingest_date, symbol, rpos,
         json_extract(results, '$[' || rpos || ']') AS res
  FROM each
),
arrays AS (
  SELECT file_path, ingest_date, symbol, rpos,
    json_extract(res, '$.timestamp') AS t,
    json_extract(res, '$.indicators.quote[0].open') AS o,
    json_extract(res, '$.indicators.quote[0].high') AS h,
    json_extract(res, '$.indicators.quote[0].low') AS l,
    json_extract(res, '$.indicators.quote[0].close') AS c,
    json_extract(res, '$.indicators.quote[0].volume') AS v
  FROM q WHERE coalesce(json_type(res) = 'OBJECT', false)
)
{_zipped_bars("yahoo", "arrays", "rpos")}
"""


# Bars of every chart document: each result's first quote, by position.
YAHOO_DOCUMENT_BARS = _yahoo_bars_sql(_DOCS)

def _finnhub_bars_sql(docs: str) -> str:
    return f"""
WITH d AS (SELECT * FROM ({docs}) WHERE source = 'finnhub'),
arrays AS (
  SELECT file_path, ingest_date, symbol,
    json_extract(payload, '$.t') AS t, json_extract(payload, '$.o') AS o,
    json_extract(payload, '$.h') AS h, json_extract(payload, '$.l') AS l,
    json_extract(payload, '$.c') AS c, json_extract(payload, '$.v') AS v
  FROM d
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND coalesce(json_type(payload, '$.s') = 'VARCHAR', false)
    AND json_extract_string(payload, '$.s') = 'ok'
)
{_zipped_bars("finnhub", "arrays", "0")}
"""


# Bars of every candle document with status ok.
FINNHUB_DOCUMENT_BARS = _finnhub_bars_sql(_DOCS)

def _all_bars_sql(docs: str) -> str:
    return f"""
SELECT * FROM ({_alpha_bars_sql(docs)})
UNION ALL
SELECT * FROM ({_yahoo_bars_sql(docs)})
UNION ALL
SELECT * FROM ({_finnhub_bars_sql(docs)})
"""


def _latest_bars_sql(docs: str, by: str = "") -> str:
    keep = f"{by}, " if by else ""
    return f"""
WITH b AS ({_all_bars_sql(docs)}),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY {keep}symbol, source, "timestamp"
    ORDER BY ingest_date DESC, result_pos DESC, bar_pos DESC, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
             volume DESC NULLS LAST) AS rn
  FROM b
)
SELECT {keep}symbol, source, "timestamp", open, high, low, close, volume FROM r WHERE rn = 1
"""


# Bars of all three providers stacked.
ALL_DOCUMENT_BARS = _all_bars_sql(_DOCS)

# One bar per symbol, provider and time from the latest document.
LATEST_BAR_PER_KEY = _latest_bars_sql(_DOCS)

# Number of bars a full load writes.
BARS_AFTER_DEDUPE = f"SELECT count(*) AS bars FROM ({LATEST_BAR_PER_KEY})"

# The load time the example jobs stamp on bars.
_AS_OF = f"timezone('UTC', TIMESTAMP '{DEFAULT_AS_OF:%Y-%m-%d %H:%M:%S}')"
_CURATED = (
    '"timestamp", open, high, low, close, volume, symbol, source, ingestion_time, year, month'
)
_LATEST_DAY_DOCS = (
    f"SELECT * FROM ({_DOCS}) WHERE ingest_date = (SELECT max(ingest_date) FROM ({_DOCS}))"
)


def _enriched_sql(latest: str, keep: str = "") -> str:
    extra = f"{keep}, " if keep else ""
    return f"""
SELECT {extra}timezone('UTC', "timestamp") AS "timestamp", open, high, low, close, volume,
       symbol, source, {_AS_OF} AS ingestion_time,
       CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month
FROM ({latest})
"""


def _replaced_sql(batch: str) -> str:
    return f"""
WITH batch AS ({batch}),
parts AS (SELECT DISTINCT symbol, year, month FROM batch)
SELECT {_CURATED} FROM curated_bars c
WHERE NOT EXISTS (
  SELECT 1 FROM parts p WHERE p.symbol = c.symbol
    AND p.year IS NOT DISTINCT FROM c.year AND p.month IS NOT DISTINCT FROM c.month)
UNION ALL
SELECT {_CURATED} FROM batch
"""


def _merged_sql(batch: str) -> str:
    return f"""
WITH batch AS ({batch}),
parts AS (SELECT DISTINCT symbol, year, month FROM batch),
marked AS (
  SELECT c.*, EXISTS (
    SELECT 1 FROM parts p WHERE p.symbol = c.symbol
      AND p.year IS NOT DISTINCT FROM c.year AND p.month IS NOT DISTINCT FROM c.month
  ) AS touched
  FROM curated_bars c
),
candidates AS (
  SELECT {_CURATED}, 0 AS from_batch FROM marked WHERE touched
  UNION ALL
  SELECT {_CURATED}, 1 AS from_batch FROM batch
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, source, "timestamp"
    ORDER BY from_batch DESC, ingestion_time DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
             volume DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST) AS rn
  FROM candidates
)
SELECT {_CURATED} FROM marked WHERE NOT touched
UNION ALL
SELECT {_CURATED} FROM ranked WHERE rn = 1
"""


# Deduplicated bars stamped with the load time and their partition keys.
BARS_WITH_LOAD_STAMP = _enriched_sql(LATEST_BAR_PER_KEY)

# The first five stamped bars by symbol, provider and time.
FIRST_BARS_OF_LOAD = f"""
SELECT * FROM ({BARS_WITH_LOAD_STAMP})
ORDER BY symbol, source, "timestamp" NULLS FIRST LIMIT 5
"""

# The curated table after loading every document in replace mode.
CURATED_AFTER_FULL_REPLACE = _replaced_sql(BARS_WITH_LOAD_STAMP)

# The curated table after merging every document.
CURATED_AFTER_FULL_MERGE = _merged_sql(BARS_WITH_LOAD_STAMP)

_LATEST_DAY_BATCH = _enriched_sql(_latest_bars_sql(_LATEST_DAY_DOCS))

# The curated table after a replace-mode load of the latest folder day.
CURATED_AFTER_DAY_REPLACE = _replaced_sql(_LATEST_DAY_BATCH)

# The curated table after merging the latest folder day.
CURATED_AFTER_DAY_MERGE = _merged_sql(_LATEST_DAY_BATCH)

# Day-by-day replace loads: each partition holds the rows of the latest day touching it.
CURATED_AFTER_REPLAY = _replaced_sql(
    f"""
WITH per_day AS ({_enriched_sql(_latest_bars_sql(_DOCS, by="ingest_date"), keep="ingest_date")}),
last AS (
  SELECT symbol AS l_symbol, year AS l_year, month AS l_month, max(ingest_date) AS d
  FROM per_day GROUP BY symbol, year, month
)
SELECT {_CURATED} FROM per_day p JOIN last l
  ON p.symbol = l.l_symbol AND p.year IS NOT DISTINCT FROM l.l_year
 AND p.month IS NOT DISTINCT FROM l.l_month AND p.ingest_date = l.d
"""
)

# Curated rows a replace-mode load of the latest day would drop.
ROWS_LOST_BY_DAY_REPLACE = f"""
WITH batch AS ({_LATEST_DAY_BATCH}),
parts AS (SELECT DISTINCT symbol, year, month FROM batch),
touched AS (
  SELECT c.* FROM curated_bars c JOIN parts p ON p.symbol = c.symbol
   AND p.year IS NOT DISTINCT FROM c.year AND p.month IS NOT DISTINCT FROM c.month
)
SELECT symbol, year, month, source, count(*) AS lost_rows FROM touched t
WHERE NOT EXISTS (
  SELECT 1 FROM batch b WHERE b.symbol = t.symbol AND b.source = t.source
    AND b."timestamp" IS NOT DISTINCT FROM t."timestamp")
GROUP BY symbol, year, month, source
"""

# Which providers supplied a bar for each symbol and UTC day.
DAILY_PROVIDER_COVERAGE = f"""
SELECT symbol, CAST("timestamp" AS DATE) AS day,
       bool_or(source = 'alpha_vantage') AS has_alpha_vantage,
       bool_or(source = 'yahoo') AS has_yahoo, bool_or(source = 'finnhub') AS has_finnhub,
       CAST(count(DISTINCT source) AS INTEGER) AS providers
FROM ({LATEST_BAR_PER_KEY}) WHERE "timestamp" IS NOT NULL
GROUP BY symbol, CAST("timestamp" AS DATE)
"""

# Deduplicated bars breaking price-bar rules, one row per rule.
PRICE_RULE_BREAKS = f"""
WITH b AS ({LATEST_BAR_PER_KEY})
SELECT symbol, source, "timestamp", 'high_below_low' AS rule FROM b WHERE high < low
UNION ALL SELECT symbol, source, "timestamp", 'open_outside' FROM b
  WHERE low IS NOT NULL AND high IS NOT NULL AND (open < low OR open > high)
UNION ALL SELECT symbol, source, "timestamp", 'close_outside' FROM b
  WHERE low IS NOT NULL AND high IS NOT NULL AND (close < low OR close > high)
UNION ALL SELECT symbol, source, "timestamp", 'non_positive_price' FROM b
  WHERE coalesce(open <= 0, false) OR coalesce(high <= 0, false)
     OR coalesce(low <= 0, false) OR coalesce(close <= 0, false)
UNION ALL SELECT symbol, source, "timestamp", 'negative_volume' FROM b WHERE volume < 0
"""

# Bars with missing values per provider and month.
MISSING_VALUE_COUNTS = f"""
SELECT source, CAST(year("timestamp") AS INTEGER) AS year,
       CAST(month("timestamp") AS INTEGER) AS month, count(*) AS bars,
       count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                          OR volume IS NULL) AS any_null,
       count(*) FILTER (WHERE open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL
                          AND volume IS NULL) AS all_null
FROM ({LATEST_BAR_PER_KEY}) GROUP BY ALL
"""

# Yahoo intraday bars rolled up per symbol and UTC day.
YAHOO_DAILY_BARS = f"""
SELECT symbol, CAST("timestamp" AS DATE) AS day, count(*) AS bars,
       arg_min(open, "timestamp") FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, "timestamp") FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume
FROM ({LATEST_BAR_PER_KEY}) WHERE source = 'yahoo' AND "timestamp" IS NOT NULL
GROUP BY symbol, CAST("timestamp" AS DATE)
"""

# Closes of the two daily providers side by side.
DAILY_CLOSE_PAIRS = f"""
WITH b AS ({LATEST_BAR_PER_KEY})
SELECT a.symbol, a."timestamp", a.close AS alpha_close, f.close AS finnhub_close,
       abs(a.close - f.close) AS abs_diff,
       CASE WHEN f.close <> 0 THEN abs(a.close - f.close) / abs(f.close) END AS rel_diff
FROM b a JOIN b f ON a.symbol = f.symbol AND a."timestamp" = f."timestamp"
WHERE a.source = 'alpha_vantage' AND f.source = 'finnhub'
  AND a.close IS NOT NULL AND f.close IS NOT NULL
"""

# Landed bars the curated table does not hold, per symbol and provider.
BARS_NOT_IN_CURATED = f"""
SELECT b.symbol, b.source, count(*) AS missing_bars,
       min(b."timestamp") AS first_missing, max(b."timestamp") AS last_missing
FROM ({LATEST_BAR_PER_KEY}) b
WHERE b."timestamp" IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM curated_bars c WHERE c.symbol = b.symbol AND c.source = b.source
    AND c."timestamp" = timezone('UTC', b."timestamp"))
GROUP BY b.symbol, b.source
"""

# Bar keys found more than once, with files and value versions.
REPEATED_BAR_KEYS = f"""
SELECT symbol, source, "timestamp", count(*) AS candidates,
       count(DISTINCT file_path) AS files,
       count(DISTINCT {{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}}) AS versions
FROM ({ALL_DOCUMENT_BARS})
GROUP BY symbol, source, "timestamp" HAVING count(*) > 1
"""

# Files written after their folder's day ended, with the delay in hours.
LATE_FILE_ALERTS = f"""
WITH d AS ({_DATED}),
e AS (SELECT *, timezone('UTC', CAST(folder_date + 1 AS TIMESTAMP)) AS day_end FROM d
      WHERE folder_date IS NOT NULL)
SELECT path, kind, source, folder_date, modified_at,
       (epoch_us(modified_at) - epoch_us(day_end)) / 3600e6 AS hours_late
FROM e WHERE modified_at >= day_end
"""

# Answers per provider and UTC hour of fetch, logged at most a day late.
HOURLY_ANSWER_COUNTS = """
WITH d AS (
  SELECT DISTINCT response_id, source, fetched_at, body IS NOT NULL AS has_body,
         transport_error IS NOT NULL AS has_error
  FROM responses
  WHERE fetched_at IS NOT NULL AND epoch_us(logged_at) - epoch_us(fetched_at) <= 86400000000
),
h AS (SELECT *, to_timestamp(floor(epoch_us(fetched_at) / 3600e6) * 3600) AS window_start FROM d)
SELECT source, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS answers, count(*) FILTER (WHERE has_body) AS with_body,
       count(*) FILTER (WHERE has_error) AS transport_errors
FROM h GROUP BY source, window_start
"""

# Daily-series answers carrying a notice key, one row per key.
NOTICES_PER_ANSWER = """
WITH o AS (
  SELECT DISTINCT response_id, run_id, symbol, body FROM responses
  WHERE source = 'alpha_vantage'
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
k AS (
  SELECT o.*, t.k AS notice_key FROM o
  CROSS JOIN (VALUES ('Note'), ('Information'), ('Error Message')) AS t(k)
  WHERE list_contains(json_keys(o.body), t.k)
)
SELECT response_id, run_id, symbol, notice_key,
  CASE json_type(body, '$."' || notice_key || '"')
    WHEN 'VARCHAR' THEN json_extract_string(body, '$."' || notice_key || '"')
    WHEN 'NULL' THEN NULL
    ELSE CAST(json_extract(body, '$."' || notice_key || '"') AS VARCHAR) END AS notice_text,
  list_contains(json_keys(body), 'Time Series (Daily)') AS has_series
FROM k
"""

# Files and bars per provider for the latest folder day, zeros included.
LATEST_DAY_PROVIDER_VOLUME = f"""
WITH providers(source) AS (VALUES ('alpha_vantage'), ('yahoo'), ('finnhub')),
f AS (SELECT source, count(*) AS files FROM ({_LATEST_DAY_DOCS}) GROUP BY source),
b AS (SELECT source, count(*) AS bars FROM ({_all_bars_sql(_LATEST_DAY_DOCS)}) GROUP BY source)
SELECT p.source, coalesce(f.files, 0) AS files, coalesce(b.bars, 0) AS bars
FROM providers p LEFT JOIN f USING (source) LEFT JOIN b USING (source)
"""

# Accepted outcomes with the final answer's body.
_ACCEPTED_WITH_BODY = f"""
WITH o AS ({OUTCOME_PER_REQUEST}),
d AS (SELECT DISTINCT * FROM responses),
ranked AS (
  SELECT run_id, source, symbol, body, row_number() OVER (
    PARTITION BY run_id, source, symbol
    ORDER BY attempt DESC, fetched_at DESC NULLS LAST, response_id DESC) AS rn
  FROM d
)
SELECT o.run_id, o.source, o.symbol, o.ingest_date, o.fetched_at, r.body, q.dry_run
FROM o JOIN ranked r USING (run_id, source, symbol)
JOIN run_requests q USING (run_id)
WHERE o.status = 'ok' AND r.rn = 1
"""

# Accepted documents of runs that are not dry runs, as the landing table holds them.
LANDED_DOCUMENTS = f"""
SELECT run_id, source, ingest_date, symbol, fetched_at, body AS payload
FROM ({_ACCEPTED_WITH_BODY}) WHERE NOT dry_run
"""

# Bars read straight from every accepted answer, dry runs included.
ANSWER_BARS = f"""
WITH docs AS (
  SELECT run_id AS file_path, source, ingest_date, symbol, body AS payload
  FROM ({_ACCEPTED_WITH_BODY})
)
SELECT file_path AS run_id, source, symbol, ingest_date, result_pos, bar_pos, "timestamp",
       open, high, low, close, volume
FROM ({_all_bars_sql("SELECT * FROM docs")})
"""

# One accepted document per provider, day and symbol from both landing layouts.
DOCUMENTS_FROM_BOTH_LAYOUTS = f"""
WITH c AS (
  SELECT source, ingest_date, symbol, run_id, fetched_at, payload FROM ({LANDED_DOCUMENTS})
  UNION ALL
  SELECT source, ingest_date, symbol, NULL, NULL, payload FROM ({_DOCS})
),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY source, ingest_date, symbol
    ORDER BY fetched_at DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
  FROM c
)
SELECT source, ingest_date, symbol, run_id, fetched_at, payload FROM r WHERE rn = 1
"""

# The document filed for each rejected request.
QUARANTINE_DOCUMENT_PER_REJECTION = f"""
WITH o AS ({OUTCOME_PER_REQUEST}),
d AS (SELECT DISTINCT * FROM responses),
ranked AS (
  SELECT run_id, source, symbol, body, http_status, retry_after, transport_error,
    row_number() OVER (
      PARTITION BY run_id, source, symbol
      ORDER BY attempt DESC, fetched_at DESC NULLS LAST, response_id DESC) AS rn
  FROM d
),
e AS (
  SELECT o.run_id, o.source, o.symbol, o.reason, r.body, r.http_status, r.retry_after,
         r.transport_error, CASE WHEN json_valid(r.body) THEN true ELSE false END AS is_json
  FROM o LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r USING (run_id, source, symbol)
  WHERE o.status = 'error'
)
SELECT run_id, source, symbol, reason,
  CASE
    WHEN reason = 'no_response' THEN 'null'
    WHEN reason = 'transport' THEN CAST(json_object('error', transport_error) AS VARCHAR)
    WHEN source = 'alpha_vantage' THEN
      CASE WHEN coalesce(is_json, false) THEN body
           ELSE CAST(json_object('error', body) AS VARCHAR) END
    WHEN source = 'yahoo' AND http_status = 429 THEN CAST(json_object('error',
      'Yahoo 429: retry-after=' || coalesce(retry_after, 'None') || ' text=' || coalesce(body, 'None')) AS VARCHAR)
    WHEN (source IN ('yahoo', 'finnhub') AND http_status IS DISTINCT FROM 200)
      OR NOT coalesce(is_json, false)
      OR (source = 'yahoo' AND CASE WHEN is_json THEN json_type(body) = 'NULL' ELSE false END)
      THEN CAST(json_object('error', json_object('status', http_status, 'text', body)) AS VARCHAR)
    ELSE body END AS document
FROM e
"""

# Rejected requests of runs that are not dry runs, as the quarantine table holds them.
QUARANTINED_REQUESTS = f"""
WITH o AS ({OUTCOME_PER_REQUEST}), q AS ({QUARANTINE_DOCUMENT_PER_REJECTION})
SELECT o.run_id, o.source, o.ingest_date, o.symbol, o.reason, o.retry_after_s,
       o.fetched_at, q.document
FROM o JOIN q USING (run_id, source, symbol) JOIN run_requests r USING (run_id)
WHERE o.status = 'error' AND NOT r.dry_run
"""

# One status record per run and symbol.
STATUS_PER_RUN_SYMBOL = f"""
WITH o AS ({OUTCOME_PER_REQUEST}), q AS ({QUARANTINE_DOCUMENT_PER_REJECTION})
SELECT o.run_id, o.symbol,
  max(CASE WHEN o.source = 'alpha_vantage' THEN o.status END) AS alpha_status,
  max(CASE WHEN o.source = 'yahoo' THEN o.status END) AS yahoo_status,
  max(CASE WHEN o.source = 'finnhub' THEN o.status END) AS finnhub_status,
  max(CASE WHEN o.source = 'alpha_vantage' THEN q.document END) AS alpha_error,
  max(CASE WHEN o.source = 'yahoo' THEN q.document END) AS yahoo_error,
  max(CASE WHEN o.source = 'finnhub' THEN q.document END) AS finnhub_error
FROM o LEFT JOIN q USING (run_id, source, symbol)
GROUP BY o.run_id, o.symbol
"""

# Latest landed and quarantined document per provider, day and symbol.
LATEST_DOCUMENT_PER_KIND = f"""
WITH c AS (
  SELECT 'landing' AS kind, source, ingest_date, symbol, run_id, fetched_at,
         payload AS document
  FROM ({LANDED_DOCUMENTS})
  UNION ALL
  SELECT 'quarantine', source, ingest_date, symbol, run_id, fetched_at, document
  FROM ({QUARANTINED_REQUESTS})
),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY kind, source, ingest_date, symbol
    ORDER BY fetched_at DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
  FROM c
)
SELECT kind, source, ingest_date, symbol, run_id, fetched_at, document FROM r WHERE rn = 1
"""

# One typed row per run-summary file.
RUN_SUMMARY_FILES = """
WITH c AS (
  SELECT path, content,
         regexp_extract(path, '^raw/checkpoints/checkpoint_([0-9]{8}T[0-9]{6}Z)[.]json$', 1)
           AS stamp
  FROM landed_files
  WHERE regexp_full_match(path, 'raw/checkpoints/checkpoint_[0-9]{8}T[0-9]{6}Z[.]json')
),
j AS (
  SELECT *, CASE WHEN json_valid(content) THEN
              CASE WHEN json_type(content) = 'OBJECT' THEN content END END AS obj
  FROM c
)
SELECT path, stamp AS run_stamp,
  timezone('UTC', try_strptime(stamp, '%Y%m%dT%H%M%SZ')) AS stamp_time,
  CASE WHEN json_type(obj, '$.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(obj, '$.total') AS DOUBLE) = floor(TRY_CAST(json_extract_string(obj, '$.total') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(json_extract_string(obj, '$.total') AS DOUBLE) AS BIGINT) END AS total,
  CASE WHEN json_type(obj, '$.fetched') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(obj, '$.fetched') AS DOUBLE) = floor(TRY_CAST(json_extract_string(obj, '$.fetched') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(json_extract_string(obj, '$.fetched') AS DOUBLE) AS BIGINT) END AS fetched,
  CASE WHEN json_type(obj, '$.errors') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(obj, '$.errors') AS DOUBLE) = floor(TRY_CAST(json_extract_string(obj, '$.errors') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(json_extract_string(obj, '$.errors') AS DOUBLE) AS BIGINT) END AS errors,
  CASE WHEN json_type(obj, '$.per_symbol') = 'ARRAY'
       THEN CAST(json_array_length(obj, '$.per_symbol') AS INTEGER) END AS symbols
FROM j
"""

# Stretches of missing weekdays in each daily series.
DAILY_SERIES_GAPS = f"""
WITH d AS (
  SELECT DISTINCT symbol, source, CAST("timestamp" AS DATE) AS day
  FROM ({LATEST_BAR_PER_KEY})
  WHERE source IN ('alpha_vantage', 'finnhub') AND "timestamp" IS NOT NULL
),
p AS (
  SELECT symbol, source, day AS gap_start,
         lead(day) OVER (PARTITION BY symbol, source ORDER BY day) AS gap_end
  FROM d
),
between_days AS (
  SELECT p.symbol, p.source, p.gap_start, p.gap_end,
         CAST(unnest(generate_series(p.gap_start + 1, p.gap_end - 1, INTERVAL 1 DAY)) AS DATE) AS x
  FROM p WHERE p.gap_end IS NOT NULL AND p.gap_end - p.gap_start > 1
)
SELECT symbol, source, gap_start, gap_end,
       CAST(count(*) FILTER (WHERE isodow(x) <= 5) AS INTEGER) AS missing_weekdays
FROM between_days GROUP BY symbol, source, gap_start, gap_end
HAVING count(*) FILTER (WHERE isodow(x) <= 5) > 0
"""

ALL = {
    "final_attempts": FINAL_ATTEMPT_PER_REQUEST,
    "classify_responses": FINAL_ANSWER_STATUS,
    "normalize_symbol_list": REQUESTED_SYMBOLS_PER_RUN,
    "request_plan": REQUESTS_PER_PROVIDER,
    "intake_run": OUTCOME_PER_REQUEST,
    "intake_dry_run": OUTCOME_PER_REQUEST,
    "run_summary": SYMBOLS_FETCHED_PER_RUN,
    "streaming_intake": FINAL_ANSWER_STATUS,
    "streaming_run_summary": SYMBOLS_FETCHED_PER_RUN,
    "run_durations": RUN_ANSWER_TIMES,
    "late_logged_responses": ANSWERS_LOGGED_LATE,
    "yahoo_rate_limits": YAHOO_RETRY_WAITS,
    "ingest_date_from_path": DATED_LANDING_PATHS,
    "late_landed_files": FILES_COPIED_LATE,
    "landing_storage_by_month": LANDING_BYTES_PER_MONTH,
    "landed_file_scan": ACCEPTED_LANDING_DOCUMENTS,
    "symbol_from_file_name": FILE_NAME_SYMBOLS,
    "curated_latest_bar": LATEST_CURATED_BAR,
    "partition_inventory": CURATED_PARTITION_SIZES,
    "read_symbol_history": WATCHLIST_HISTORY,
    "compact_curated_partitions": CURATED_ROWS,
    "run_summary_selected_policy": SYMBOLS_FETCHED_PER_RUN_SELECTED,
    "route_landing_quarantine": DESTINATION_PER_REQUEST,
    "provider_error_rates_daily": PROVIDER_DAILY_ERROR_RATES,
    "quarantine_reasons_by_month": REJECTIONS_PER_MONTH,
    "top_failing_symbols": MOST_FAILING_SYMBOLS,
    "stale_symbols": PAIRS_WITHOUT_RECENT_SUCCESS,
    "retry_attempt_stats": ATTEMPTS_PER_REQUEST,
    "payload_size_stats": ACCEPTED_BODY_SIZES,
    "requested_symbols_history": SYMBOL_REQUEST_HISTORY,
    "alpha_vantage_validity": ALPHA_VANTAGE_ANSWER_VALID,
    "yahoo_validity": YAHOO_ANSWER_VALID,
    "finnhub_validity": FINNHUB_ANSWER_VALID,
    "symbol_failure_streaks": FAILURE_RUNS_PER_PAIR,
    "missed_run_days": WEEKDAYS_WITHOUT_DOCUMENTS,
    "symbol_case_collisions": CASE_VARIANT_SYMBOLS,
    "alpha_vantage_bars": ALPHA_VANTAGE_DOCUMENT_BARS,
    "yahoo_bars": YAHOO_DOCUMENT_BARS,
    "finnhub_bars": FINNHUB_DOCUMENT_BARS,
    "union_provider_bars": ALL_DOCUMENT_BARS,
    "dedupe_bars": LATEST_BAR_PER_KEY,
    "bar_count": BARS_AFTER_DEDUPE,
    "enrich_bars": BARS_WITH_LOAD_STAMP,
    "bar_preview": FIRST_BARS_OF_LOAD,
    "curated_partition_write": CURATED_AFTER_FULL_REPLACE,
    "transform_range_backfill": CURATED_AFTER_FULL_MERGE,
    "streaming_landing_to_curated": CURATED_AFTER_FULL_MERGE,
    "transform_day_replace": CURATED_AFTER_DAY_REPLACE,
    "transform_rerun_after_stop": CURATED_AFTER_DAY_REPLACE,
    "transform_day_merge": CURATED_AFTER_DAY_MERGE,
    "replay_missed_days": CURATED_AFTER_REPLAY,
    "replace_mode_history_loss": ROWS_LOST_BY_DAY_REPLACE,
    "provider_coverage": DAILY_PROVIDER_COVERAGE,
    "ohlc_sanity_violations": PRICE_RULE_BREAKS,
    "null_value_bars": MISSING_VALUE_COUNTS,
    "yahoo_intraday_daily_rollup": YAHOO_DAILY_BARS,
    "provider_close_disagreement": DAILY_CLOSE_PAIRS,
    "unloaded_bars": BARS_NOT_IN_CURATED,
    "duplicate_bar_audit": REPEATED_BAR_KEYS,
    "intake_restart_after_stop": OUTCOME_PER_REQUEST,
    "streaming_late_file_alerts": LATE_FILE_ALERTS,
    "streaming_hourly_fetch_counts": HOURLY_ANSWER_COUNTS,
    "provider_notice_detection": NOTICES_PER_ANSWER,
    "empty_provider_fallback": LATEST_DAY_PROVIDER_VOLUME,
    "landing_write": LANDED_DOCUMENTS,
    "response_bars": ANSWER_BARS,
    "combined_payloads": DOCUMENTS_FROM_BOTH_LAYOUTS,
    "quarantine_documents": QUARANTINE_DOCUMENT_PER_REJECTION,
    "quarantine_write": QUARANTINED_REQUESTS,
    "symbol_status": STATUS_PER_RUN_SYMBOL,
    "latest_landed_payloads": LATEST_DOCUMENT_PER_KIND,
    "streaming_latest_payloads": LATEST_DOCUMENT_PER_KIND,
    "checkpoint_files_parse": RUN_SUMMARY_FILES,
    "daily_bar_gaps": DAILY_SERIES_GAPS,
}
