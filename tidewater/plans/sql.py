"""DuckDB statements that state what several jobs return, over the tables
registered as views under their own names. Tests compare each job with its
statement."""

# Origin of the 3 s batches as epoch microseconds: 2026-03-02 08:00:00 UTC.
_ORIGIN_US = "1772438400000000"

# Tokens of socket lines with Java single-space split rules, and their batch.
_SOCKET_TOKENS = f"""
WITH lines AS (
  SELECT line_id, value,
         CAST(floor((epoch_us(recv_ts) - {_ORIGIN_US}) / 3000000.0) AS BIGINT) AS batch_id
  FROM socket_lines
), tokens AS (
  SELECT line_id, batch_id, unnest(
    CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM lines
)
"""

SOCKET_BATCH_WORD_COUNT_SQL = _SOCKET_TOKENS + """
SELECT batch_id, word, count(*) AS cnt FROM tokens GROUP BY batch_id, word
"""

WINDOW_WORD_COUNT_SQL = _SOCKET_TOKENS + f"""
, win AS (
  SELECT word, unnest(CASE WHEN batch_id % 2 = 1 THEN [batch_id // 2 + 1, batch_id // 2 + 2]
                           ELSE [batch_id // 2 + 1] END) AS k
  FROM tokens
)
SELECT make_timestamptz(({_ORIGIN_US} + k * 6000000 - 9000000)) AS window_start,
       make_timestamptz(({_ORIGIN_US} + k * 6000000)) AS window_end,
       word, count(*) AS cnt
FROM win GROUP BY k, word
"""

DOCUMENTS_BATCH_WORD_COUNT_SQL = """
WITH lines AS (
  SELECT doc_id % 10 AS batch_id, unnest(string_split(text, chr(10))) AS value FROM documents
), words AS (
  SELECT batch_id,
         unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM lines
)
SELECT CAST(batch_id AS BIGINT) AS batch_id, word, count(*) AS cnt FROM words GROUP BY 1, 2
"""

EVENTS_BATCH_SUM_SQL = """
SELECT CAST(date_diff('day', DATE '2024-01-01', ts::DATE) AS BIGINT) AS batch_id,
       CAST(sum(CAST(round(value * 100) AS BIGINT)) AS BIGINT) AS total
FROM events WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY 1
"""

QUEUE_BATCH_SUM_SQL = f"""
SELECT CAST(floor((epoch_us(enqueue_ts) - {_ORIGIN_US}) / 6000000.0) AS BIGINT) AS batch_id,
       CAST(sum(CAST(v AS BIGINT)) AS BIGINT) AS total
FROM (SELECT enqueue_ts, unnest(nums) AS v FROM queue_datasets)
GROUP BY 1
"""

TOKENIZE_LINES_SQL = """
SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, word FROM (
  SELECT line_id, unnest(t) AS word, unnest(generate_series(1, len(t))) AS pos FROM (
    SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END AS t
    FROM socket_lines))
"""

KAFKA_CONSUMER_LAG_SQL = """
WITH cur AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, commit_ts) AS committed_offset
  FROM consumer_offsets GROUP BY 1, 2, 3
), b AS (
  SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end
  FROM topic_records GROUP BY 1, 2
)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, b.log_start, b.log_end,
       CASE WHEN b.log_start IS NULL THEN 'unknown'
            WHEN c.committed_offset < b.log_start THEN 'expired'
            WHEN c.committed_offset > b.log_end THEN 'ahead' ELSE 'ok' END AS status,
       CASE WHEN b.log_start IS NOT NULL AND c.committed_offset BETWEEN b.log_start AND b.log_end
            THEN b.log_end - c.committed_offset END AS lag
FROM cur c LEFT JOIN b USING (topic, "partition")
"""

RECEIVER_CHUNK_GAPS_SQL = """
WITH s AS (SELECT DISTINCT receiver, seq FROM receiver_chunks),
p AS (SELECT receiver, seq, coalesce(lag(seq) OVER (PARTITION BY receiver ORDER BY seq), 0) AS prev FROM s)
SELECT receiver, prev + 1 AS gap_start, seq - 1 AS gap_end, seq - prev - 1 AS missing
FROM p WHERE seq - prev > 1
"""

KAFKA_DELIVERY_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
g AS (SELECT DISTINCT * FROM fetch_ranges),
s AS (SELECT topic, "partition", min(from_offset) AS a, max(until_offset) AS b FROM g GROUP BY 1, 2)
SELECT r.topic, r."partition", r."offset", r."timestamp", count(g.batch_ts) AS reads,
       CASE WHEN count(g.batch_ts) = 0 THEN 'lost' ELSE 'repeated' END AS problem,
       min(g.batch_ts) AS first_batch_ts, max(g.batch_ts) AS last_batch_ts
FROM r JOIN s ON r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= a AND r."offset" < b
LEFT JOIN g ON r.topic = g.topic AND r."partition" = g."partition"
           AND r."offset" >= from_offset AND r."offset" < until_offset
GROUP BY 1, 2, 3, 4 HAVING count(g.batch_ts) <> 1
"""

KAFKA_CHAT_FEED_CONTEXT_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition" AS p, "offset" AS o, "timestamp" AS t, decode(key) AS k
  FROM topic_records WHERE key IS NOT NULL
)
SELECT c.p AS "partition", c.o AS "offset", c.k AS key_text, c.t AS "timestamp",
       f.p AS feed_partition, f.o AS feed_offset, f.t AS feed_ts
FROM (SELECT * FROM r WHERE topic = 'chat-text') c
LEFT JOIN (SELECT * FROM r WHERE topic = 'feed-text') f ON f.k = c.k AND f.t <= c.t
QUALIFY row_number() OVER (PARTITION BY c.p, c.o ORDER BY f.t DESC, f.p DESC, f.o DESC) = 1
"""

CUSTOM_KEYED_STATE_SQL = f"""
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS t, decode(key) AS key_text, octet_length(value) AS n
  FROM topic_records WHERE key IS NOT NULL
), b AS (
  SELECT CAST(floor((epoch_us(t) - {_ORIGIN_US}) / 3000000.0) AS BIGINT) AS batch_id, key_text,
         count(*) AS c, coalesce(sum(n), 0) AS s, max(t) AS m
  FROM r GROUP BY 1, 2
)
SELECT batch_id, key_text, CAST(sum(c) OVER w AS BIGINT) AS records_total,
       CAST(sum(s) OVER w AS BIGINT) AS bytes_total, max(m) OVER w AS last_ts
FROM b WINDOW w AS (PARTITION BY key_text ORDER BY batch_id)
"""

QUEUE_REPLAY_SQL = """
WITH q AS (SELECT *, row_number() OVER (ORDER BY enqueue_ts, dataset_id) AS seq FROM queue_datasets)
SELECT seq, dataset_id, CAST(sum(CAST(v AS BIGINT)) AS BIGINT) AS total
FROM (SELECT seq, dataset_id, unnest(nums) AS v FROM q) GROUP BY 1, 2
"""

ORACLE_SQL = {
    "kafka_delivery_audit": KAFKA_DELIVERY_AUDIT_SQL,
    "kafka_chat_feed_context": KAFKA_CHAT_FEED_CONTEXT_SQL,
    "custom_keyed_state": CUSTOM_KEYED_STATE_SQL,
    "socket_batch_word_count": SOCKET_BATCH_WORD_COUNT_SQL,
    "transform_batch_word_count": SOCKET_BATCH_WORD_COUNT_SQL,
    "batch_word_count_table_sink": SOCKET_BATCH_WORD_COUNT_SQL,
    "window_word_count": WINDOW_WORD_COUNT_SQL,
    "fused_window_word_count": WINDOW_WORD_COUNT_SQL,
    "incremental_window_word_count": WINDOW_WORD_COUNT_SQL,
    "resume_window_counts": WINDOW_WORD_COUNT_SQL,
    "queue_batch_sum": QUEUE_BATCH_SUM_SQL,
    "tokenize_lines": TOKENIZE_LINES_SQL,
    "kafka_consumer_lag": KAFKA_CONSUMER_LAG_SQL,
}
