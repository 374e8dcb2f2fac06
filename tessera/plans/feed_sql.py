"""Plain SQL (DuckDB dialect) stating what each query returns, for the message queries, over a view ``feed_messages``.

Timestamps are compared in UTC; windows are computed from epoch microseconds.
"""

from tessera.functions.tokenize import WHITESPACE

_WS = WHITESPACE.replace("'", "''")

_WIN = """make_timestamp(epoch_us(publish_ts) - (epoch_us(publish_ts) % 10000000 + 10000000) % 10000000)"""

WINDOWED = f"""
SELECT *, {_WIN} AS window_start, {_WIN} + INTERVAL 10 SECOND AS window_end FROM feed_messages
"""

WINDOW_ASSIGN = f"SELECT msg_id, ingest_ts, publish_ts, window_start, window_end FROM ({WINDOWED})"

WINDOWED_WORD_COUNT_BATCH = f"""
SELECT window_start, window_end, trim(piece, '{_WS}') AS word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT window_start, window_end, unnest(string_split(coalesce(data, ''), ' ')) AS piece FROM ({WINDOWED}))
GROUP BY ALL
"""

WINDOWED_MESSAGE_COUNTS = f"""
SELECT subscription, window_start, window_end, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT msg_id) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE data IS NULL) AS BIGINT) AS null_payloads
FROM ({WINDOWED}) GROUP BY ALL
"""

SLIDING_WINDOW_WORD_COUNT = f"""
WITH t AS (
  SELECT epoch_us(publish_ts) - (epoch_us(publish_ts) % 10000000 + 10000000) % 10000000 AS s0,
         unnest(string_split(coalesce(data, ''), ' ')) AS piece
  FROM feed_messages)
SELECT make_timestamp(s0 - k * 10000000) AS window_start,
       make_timestamp(s0 - k * 10000000 + 60000000) AS window_end,
       trim(piece, '{_WS}') AS word, CAST(count(*) AS BIGINT) AS n
FROM t, range(0, 6) r(k)
GROUP BY ALL
"""

# The arrival-order watermark of every delivery: the largest publish time among deliveries with a
# strictly smaller ingest time.
MARKED = f"""
SELECT *, window_end <= watermark AS late FROM (
  SELECT w.*, (SELECT max(publish_ts) FROM feed_messages e WHERE e.ingest_ts < w.ingest_ts) AS watermark
  FROM ({WINDOWED}) w)
"""

DELIVERY_LATENESS = f"""
SELECT msg_id, subscription, publish_ts, ingest_ts, window_end, watermark, coalesce(late, false) AS late FROM ({MARKED})
"""

LATE_MESSAGE_AUDIT = f"""
SELECT msg_id, subscription, publish_ts, ingest_ts, window_end, watermark FROM ({MARKED}) WHERE late
"""

STREAM_LATE_RATE_HOURLY = f"""
SELECT date_trunc('hour', publish_ts) AS hour_start, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM ({MARKED}) GROUP BY ALL
"""

STREAM_WORD_COUNT = f"""
SELECT window_start, window_end, word, n, word || ',' || CAST(n AS VARCHAR) AS csv_line FROM (
  SELECT window_start, window_end, trim(piece, '{_WS}') AS word, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT window_start, window_end, unnest(string_split(coalesce(data, ''), ' ')) AS piece
        FROM ({MARKED}) WHERE late IS NOT TRUE)
  GROUP BY ALL)
"""

STREAM_DEDUP_MESSAGES = """
SELECT subscription, msg_id, arg_min(publish_ts, ingest_ts) AS publish_ts, arg_min(data, ingest_ts) AS data,
       min(ingest_ts) AS first_ingest_ts, CAST(count(*) AS BIGINT) AS deliveries
FROM feed_messages GROUP BY subscription, msg_id
"""

STREAM_WORD_COUNT_DEDUP = f"""
SELECT window_start, window_end, trim(piece, '{_WS}') AS word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT {_WIN} AS window_start, {_WIN} + INTERVAL 10 SECOND AS window_end,
             unnest(string_split(coalesce(data, ''), ' ')) AS piece
      FROM ({STREAM_DEDUP_MESSAGES}))
GROUP BY ALL
"""

STREAM_TOP_WORDS = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM (
  SELECT word, CAST(count(*) AS BIGINT) AS n FROM (
    SELECT trim(unnest(string_split(coalesce(data, ''), ' ')), '{_WS}') AS word FROM feed_messages)
  GROUP BY word)
QUALIFY rank <= 5
"""

WINDOWED_TOP_WORDS = f"""
SELECT window_start, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT window_start, word, n, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS rank
  FROM (SELECT window_start, word, CAST(count(*) AS BIGINT) AS n
        FROM (SELECT window_start, unnest(regexp_extract_all(data, '\\p{{L}}+', 0)) AS word FROM ({WINDOWED}))
        GROUP BY ALL))
WHERE rank <= 5
"""

WINDOWED_COUNTS_UPSERT = f"SELECT window_start, word, n FROM ({WINDOWED_WORD_COUNT_BATCH})"

READ_MESSAGE_STREAM = "SELECT publish_ts AS ts, coalesce(data, '') AS line FROM feed_messages"

ATTRIBUTE_KEY_COUNTS = """
SELECT subscription, a.key AS key, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT a.value) AS BIGINT) AS distinct_values,
       CAST(count(*) FILTER (WHERE a.value IS NULL) AS BIGINT) AS null_values
FROM (SELECT subscription, unnest(attributes) AS a FROM feed_messages) WHERE a IS NOT NULL
GROUP BY ALL
"""

SUBSCRIPTION_HOURLY_VOLUME = """
SELECT subscription, date_trunc('hour', publish_ts) AS hour_start, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT msg_id) AS BIGINT) AS messages,
       CAST(count(*) - count(DISTINCT msg_id) AS BIGINT) AS redeliveries,
       CAST(count(*) FILTER (WHERE data IS NULL) AS BIGINT) AS null_payloads
FROM feed_messages GROUP BY ALL
"""

TRENDING_WORDS_HOURLY = r"""
WITH t AS (SELECT make_timestamp(epoch_us(publish_ts) // 3600000000 * 3600000000) AS hour_start,
                  unnest(regexp_extract_all(data, '\p{L}+')) AS word FROM feed_messages),
     c AS (SELECT hour_start, word, count(*) AS n FROM t GROUP BY ALL),
     h AS (SELECT hour_start, count(*) AS total FROM t GROUP BY ALL),
     r AS (SELECT c.hour_start, c.word, c.n, coalesce(p.n, 0) AS previous_n, h.total, coalesce(q.total, 1) AS previous_total
           FROM c JOIN h USING (hour_start)
           LEFT JOIN h q ON q.hour_start = c.hour_start - INTERVAL 1 HOUR
           LEFT JOIN c p ON p.hour_start = c.hour_start - INTERVAL 1 HOUR AND p.word = c.word)
SELECT hour_start,
       CAST(row_number() OVER (PARTITION BY hour_start ORDER BY n * previous_total - previous_n * total DESC, word) AS INTEGER) AS rank,
       word, n, previous_n, n / total - previous_n / previous_total AS rise
FROM r WHERE n * previous_total > previous_n * total QUALIFY rank <= 5
"""

STREAM_UNKNOWN_WORDS = r"""
SELECT word, CAST(count(*) AS BIGINT) AS n, min(publish_ts) AS first_publish_ts, CAST(count(DISTINCT subscription) AS BIGINT) AS subscriptions
FROM (SELECT publish_ts, subscription, unnest(regexp_extract_all(data, '\p{L}+')) AS word FROM feed_messages)
WHERE word NOT IN (SELECT unnest(regexp_extract_all(line, '\p{L}+')) FROM corpus_lines) GROUP BY word
"""

STREAM_REDELIVERY_DELAY = """
WITH deliveries AS (SELECT DISTINCT subscription, msg_id, ingest_ts FROM feed_messages),
firsts AS (SELECT *, min(ingest_ts) OVER (PARTITION BY subscription, msg_id) AS first_ingest_ts FROM deliveries)
SELECT subscription, msg_id, ingest_ts, first_ingest_ts, epoch_us(ingest_ts) - epoch_us(first_ingest_ts) AS delay_us
FROM firsts WHERE ingest_ts > first_ingest_ts
"""

SUBSCRIPTION_SILENCES = """
SELECT subscription, silence_start, silence_end FROM (
  SELECT subscription, publish_ts AS silence_start, lead(publish_ts) OVER (PARTITION BY subscription ORDER BY publish_ts) AS silence_end
  FROM feed_messages
) WHERE epoch_us(silence_end) - epoch_us(silence_start) > 300000000
"""

MESSAGE_BURSTS = """
WITH marked AS (
  SELECT *, coalesce(epoch_us(publish_ts) - epoch_us(lag(publish_ts) OVER w) >= 30000000, true) AS begins
  FROM feed_messages WINDOW w AS (PARTITION BY subscription ORDER BY publish_ts)
), numbered AS (
  SELECT *, sum(begins::int) OVER (PARTITION BY subscription ORDER BY publish_ts ROWS UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT subscription, min(publish_ts) AS burst_start, max(publish_ts) AS burst_end, count(*) AS deliveries,
  count(DISTINCT msg_id) AS messages, sum(len(string_split(coalesce(data, ''), ' ')))::bigint AS tokens
FROM numbered GROUP BY subscription, burst
"""

STREAM_IN_ARRIVAL_ORDER = """
WITH placed AS (
  SELECT *, row_number() OVER (ORDER BY ingest_ts, subscription, msg_id) - 1 AS position, count(*) OVER () AS deliveries FROM feed_messages
)
SELECT position, (position // ((deliveries + 7) // 8))::bigint AS batch, subscription, msg_id, ingest_ts, publish_ts, data FROM placed
"""

WORD_SKETCHES_BY_HOUR = r"""
WITH words AS (SELECT date_trunc('hour', publish_ts) AS hour, unnest(regexp_extract_all(data, '\p{L}+')) AS word FROM feed_messages),
counts AS (
  SELECT ends.hour - INTERVAL 23 HOUR AS range_start, ends.hour + INTERVAL 1 HOUR AS range_end, word, count(*) AS n
  FROM (SELECT DISTINCT hour FROM words) ends
  JOIN words ON words.hour BETWEEN ends.hour - INTERVAL 23 HOUR AND ends.hour
  GROUP BY ALL
)
SELECT range_start, range_end, row_number() OVER (PARTITION BY range_end ORDER BY n DESC, word)::int AS rank, word, n AS n_est,
  (sum(n) OVER (PARTITION BY range_end))::bigint AS tokens, count(*) OVER (PARTITION BY range_end) AS distinct_words
FROM counts QUALIFY rank <= 5
"""
