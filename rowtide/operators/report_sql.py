"""Order, quality, monitoring, run-metric, file and publish reports restated in DuckDB SQL."""

from rowtide.operators.decode_sql import FILE_EVENTS, LINES_CTE, LOG_EVENTS, RECORDS_CTE

VALID = """
, v AS (SELECT *, CAST(floor(epoch_us(log_ts) / 60000000) AS BIGINT) AS batch_id FROM ev WHERE error_reason IS NULL)
"""

KEY_ORDERED = LOG_EVENTS + """
SELECT arrival, user_id, op,
  row_number() OVER (PARTITION BY user_id ORDER BY arrival) AS key_rank,
  count(*) OVER (PARTITION BY user_id) AS key_events
FROM ev WHERE user_id IS NOT NULL
"""

ORDER_BY_EVENT_TIME = LOG_EVENTS + VALID + """
, r AS (
  SELECT arrival, user_id, event_ts,
    row_number() OVER (PARTITION BY user_id ORDER BY arrival) AS arrival_rank,
    row_number() OVER (PARTITION BY user_id ORDER BY event_ts, arrival) AS time_rank
  FROM v
)
SELECT *, arrival_rank <> time_rank AS moved FROM r
"""

SPLIT_SINGLE_MULTI = LOG_EVENTS + VALID + """
SELECT arrival, batch_id, user_id,
  CASE WHEN count(*) OVER (PARTITION BY batch_id, user_id) = 1 THEN 'single' ELSE 'multi' END AS grp
FROM v
"""

AUDIT_ORDER = LOG_EVENTS + VALID + """
, m AS (
  SELECT *, max(event_ts) OVER (PARTITION BY user_id, batch_id ORDER BY arrival
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM v
)
SELECT batch_id, arrival, user_id, event_ts, newest_before FROM m WHERE event_ts < newest_before
"""

AUDIT_OUT_OF_ORDER = LOG_EVENTS + VALID + """
, m AS (
  SELECT *, max(event_ts) OVER (PARTITION BY user_id ORDER BY arrival
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM v
)
SELECT arrival, user_id, op, event_ts, newest_before, newest_before - event_ts AS behind_ms
FROM m WHERE event_ts < newest_before
"""

WATERMARKED = LOG_EVENTS + VALID + """
, w AS (
  SELECT *, max(event_ts) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark_ms
  FROM v
)
"""

LATE_EVENTS = WATERMARKED + """
SELECT arrival, user_id, op, event_ts, watermark_ms, watermark_ms - event_ts AS lateness_ms
FROM w WHERE event_ts < watermark_ms
"""

STREAM_OP_COUNTS_PER_MINUTE = WATERMARKED + """
SELECT make_timestamp((event_ts // 60000) * 60000 * 1000) AS window_start, op,
       count(*) AS events, count(DISTINCT user_id) AS keys
FROM w WHERE watermark_ms IS NULL OR event_ts >= watermark_ms GROUP BY ALL
"""

ENRICH_LOOKUP = LOG_EVENTS + VALID + """
SELECT v.arrival, v.user_id, v.op, p.country_code, p.tier, p.signup_channel, p.user_id IS NOT NULL AS found
FROM v LEFT JOIN user_profiles p ON p.user_id = v.user_id
"""

FAILED = LOG_EVENTS + """
, f AS (
  SELECT ev.*, CAST(floor(epoch_us(log_ts) / 60000000) AS BIGINT) AS batch_id,
    coalesce(error_reason, CASE WHEN p.user_id IS NULL THEN 'lookup_miss' END) AS failure
  FROM ev LEFT JOIN (SELECT user_id FROM user_profiles) p ON p.user_id = ev.user_id
)
"""

DEAD_LETTER = FAILED + """
SELECT arrival, log_partition, log_offset, batch_id, user_id, op, failure AS error_reason, value
FROM f WHERE failure IS NOT NULL
"""

QUARANTINE_KEYS = FAILED + """
, first AS (
  SELECT batch_id, user_id, min(arrival) AS first_failed FROM f
  WHERE failure IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)
SELECT f.arrival, f.batch_id, f.user_id, f.op, first.first_failed
FROM f JOIN first USING (batch_id, user_id)
WHERE f.failure IS NULL AND f.arrival > first.first_failed
"""

LOOKUP_MISS_REPORT = LOG_EVENTS + VALID + """
, j AS (SELECT v.*, p.user_id IS NULL AS miss FROM v LEFT JOIN user_profiles p ON p.user_id = v.user_id)
SELECT CAST(log_ts AS DATE) AS day, count(*) AS events, count(*) FILTER (WHERE miss) AS misses,
       count(*) FILTER (WHERE miss) / count(*) AS miss_rate,
       count(DISTINCT user_id) FILTER (WHERE miss) AS missing_keys
FROM j GROUP BY ALL
"""

REDELIVERED_RECORDS = "WITH " + RECORDS_CTE + """
SELECT value, count(*) AS copies, min(arrival) AS first_arrival, max(arrival) AS last_arrival,
       (epoch_us(max(log_ts)) - epoch_us(min(log_ts))) // 1000 AS spread_ms
FROM rec
WHERE value IS NOT NULL AND regexp_matches(value, '^\\s*\\{') AND json_valid(value)
  AND json_type(CAST(value AS JSON)) = 'OBJECT'
GROUP BY value HAVING count(*) >= 2
"""

BATCH_METRICS = LOG_EVENTS + """
, b AS (SELECT *, CAST(floor(epoch_us(log_ts) / 60000000) AS BIGINT) AS batch_id, error_reason IS NULL AS ok FROM ev)
SELECT batch_id, make_timestamp(batch_id * 60000000) AS batch_start, count(*) AS records,
  count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS invalid,
  count(*) FILTER (WHERE ok AND op = 'c') AS creates, count(*) FILTER (WHERE ok AND op = 'u') AS updates,
  count(*) FILTER (WHERE ok AND op = 'd') AS deletes, count(DISTINCT user_id) FILTER (WHERE ok) AS keys
FROM b GROUP BY batch_id
"""

PARTITION_SKEW = "WITH " + RECORDS_CTE + """
, k AS (SELECT log_partition, record_key, count(*) AS n FROM rec GROUP BY ALL)
, top AS (
  SELECT log_partition, arg_min(record_key, (-n, record_key)) AS top_key, max(n) AS top_key_records
  FROM k WHERE record_key IS NOT NULL GROUP BY ALL
)
, p AS (
  SELECT log_partition, sum(n) AS records, count(record_key) AS keys,
         coalesce(sum(n) FILTER (WHERE record_key IS NULL), 0) AS keyless
  FROM k GROUP BY ALL
)
SELECT p.log_partition, CAST(p.records AS BIGINT) AS records, p.records / (SELECT sum(records) FROM p) AS share,
       p.keys, CAST(p.keyless AS BIGINT) AS keyless, top.top_key, top.top_key_records
FROM p LEFT JOIN top USING (log_partition)
"""

HOT_KEYS = LOG_EVENTS + VALID + """
, c AS (SELECT user_id, count(*) AS events FROM v GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events,
       events / (SELECT sum(events) FROM c) AS share
FROM c ORDER BY events DESC, user_id LIMIT 10
"""

DELIVERY_LAG_BY_PARTITION = LOG_EVENTS + VALID + """
, l AS (SELECT *, epoch_us(log_ts) // 1000 - event_ts AS lag_ms FROM v)
SELECT log_partition, count(*) AS events, avg(lag_ms) AS avg_lag_ms, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE lag_ms > 60000) AS over_minute, count(*) FILTER (WHERE lag_ms < 0) AS ahead
FROM l GROUP BY ALL
"""

ATTEMPTS = "WITH a AS (SELECT DISTINCT * FROM batch_runs)"

METRICS_HISTORY = ATTEMPTS + """
SELECT query_id, batch_id,
  arg_max(status, (logged_at, status = 'SUCCESS', total_ms)) AS status,
  arg_max(records, (logged_at, status = 'SUCCESS', total_ms)) AS records,
  arg_max(total_ms, (logged_at, status = 'SUCCESS', total_ms)) AS total_ms,
  arg_max(sql_retries, (logged_at, status = 'SUCCESS', total_ms)) AS sql_retries,
  arg_max(commit_retries, (logged_at, status = 'SUCCESS', total_ms)) AS commit_retries,
  max(logged_at) AS logged_at, count(*) AS attempts,
  arg_max(records, (logged_at, status = 'SUCCESS', total_ms)) = 0 AS empty
FROM a GROUP BY ALL
"""

FAILED_BATCHES = ATTEMPTS + """
SELECT query_id, batch_id, count(*) FILTER (WHERE status = 'FAILED') AS failures,
  min(logged_at) FILTER (WHERE status = 'FAILED') AS first_failed_at,
  coalesce(max(logged_at) FILTER (WHERE status = 'SUCCESS') > max(logged_at) FILTER (WHERE status = 'FAILED'), false) AS recovered,
  bool_or(status = 'FAILED' AND commit_ms IS NOT NULL) AS commit_tried
FROM a GROUP BY ALL HAVING count(*) FILTER (WHERE status = 'FAILED') > 0
"""

RETRY_SUMMARY = ATTEMPTS + """
SELECT query_id, count(*) AS attempts, count(DISTINCT batch_id) AS batches,
  CAST(sum(sql_retries) AS BIGINT) AS sql_retries, CAST(sum(commit_retries) AS BIGINT) AS commit_retries,
  avg(CASE WHEN sql_retries > 0 OR commit_retries > 0 THEN 1.0 ELSE 0.0 END) AS retried_share,
  avg(total_ms) AS avg_total_ms, max(total_ms) AS max_total_ms,
  min(logged_at) AS first_logged, max(logged_at) AS last_logged
FROM a GROUP BY ALL
"""

METRICS_HISTORY_DAILY = ATTEMPTS + """
SELECT query_id, CAST(logged_at AS DATE) AS day,
  count(DISTINCT batch_id) FILTER (WHERE status = 'SUCCESS') AS batches,
  count(*) FILTER (WHERE status = 'FAILED') AS failed_attempts,
  CAST(coalesce(sum(records) FILTER (WHERE status = 'SUCCESS'), 0) AS BIGINT) AS records,
  avg(total_ms) AS avg_total_ms, max(total_ms) AS max_total_ms,
  CAST(sum(sql_retries) AS BIGINT) AS sql_retries, CAST(sum(commit_retries) AS BIGINT) AS commit_retries
FROM a GROUP BY ALL
"""

LEDGER_DUPLICATES = """
SELECT batch_id, count(*) AS commits, count(DISTINCT query_id) AS queries,
       min(committed_at) AS first_commit, max(committed_at) AS last_commit
FROM commit_ledger GROUP BY batch_id HAVING count(*) >= 2
"""

UNCOMMITTED_BATCHES = "WITH " + RECORDS_CTE + """
, b AS (SELECT CAST(floor(epoch_us(log_ts) / 60000000) AS BIGINT) AS batch_id, count(*) AS records FROM rec GROUP BY 1)
SELECT batch_id, records, coalesce(batch_id < (SELECT max(batch_id) FROM commit_ledger), false) AS before_stop
FROM b WHERE batch_id NOT IN (SELECT batch_id FROM commit_ledger)
"""

STAGE_EVENTS = LOG_EVENTS + VALID + """
SELECT batch_id, arrival, user_id, op, name, 'ENRICHED-' || user_id AS enriched_data, event_ts
FROM v WHERE batch_id = (SELECT max(batch_id) FROM v)
"""

BATCH_APPLY_FILES_EVENTS = FILE_EVENTS

RESENT_FILES = """
WITH f AS (SELECT file_path, count(*) AS lines FROM change_files GROUP BY ALL)
, pairs AS (
  SELECT a.file_path, b.file_path AS other, a.lines
  FROM f a JOIN f b ON a.lines = b.lines AND b.file_path < a.file_path
  WHERE NOT EXISTS (
    SELECT 1 FROM change_files x LEFT JOIN change_files y ON y.file_path = b.file_path AND y.line_no = x.line_no
    WHERE x.file_path = a.file_path AND y.line IS DISTINCT FROM x.line)
)
SELECT file_path, min(other) AS original, any_value(lines) AS lines FROM pairs GROUP BY file_path
"""

_CASE_FOLD = "lower(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g'))"

CASE_COLLIDING_KEYS = LOG_EVENTS + """
, k AS (SELECT DISTINCT user_id FROM (SELECT user_id FROM ev UNION ALL SELECT user_id FROM user_snapshot) x
        WHERE user_id IS NOT NULL)
SELECT """ + _CASE_FOLD + """ AS folded, count(*) AS variants, list_sort(list(user_id)) AS keys
FROM k GROUP BY 1 HAVING count(*) >= 2
"""

PUBLISHED_CTE = "WITH " + LINES_CTE + """
, o AS (
  SELECT *, CAST(line AS JSON) AS j FROM lines
  WHERE regexp_matches(line, '^\\s*\\{') AND json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT'
)
, k AS (
  SELECT *, CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN
      CASE WHEN json_type(j, '$.after.userId') = 'VARCHAR' THEN json_extract_string(j, '$.after.userId') END
    ELSE CASE WHEN json_type(j, '$.before') = 'OBJECT' AND json_type(j, '$.before.userId') = 'VARCHAR'
              THEN json_extract_string(j, '$.before.userId') END END AS record_key
  FROM o
)
, units AS (
  SELECT file_path, line_no, list_reduce(
      list_prepend(0::BIGINT, flatten(list_transform(string_split(record_key, ''), lambda ch:
        CASE WHEN unicode(ch) < 65536 THEN [unicode(ch)::BIGINT]
             ELSE [(55296 + ((unicode(ch) - 65536) >> 10))::BIGINT, (56320 + ((unicode(ch) - 65536) & 1023))::BIGINT] END))),
      lambda h, u: (h * 31 + u) % 4294967296) AS h
  FROM k WHERE record_key IS NOT NULL AND record_key <> ''
)
, pub AS (
  SELECT k.file_path, k.line_no, k.record_key, k.line AS value, k.arrival,
    CAST(abs(CASE WHEN coalesce(u.h, 0) >= 2147483648 THEN coalesce(u.h, 0) - 4294967296 ELSE coalesce(u.h, 0) END) % 12 AS INTEGER) AS log_partition
  FROM k LEFT JOIN units u USING (file_path, line_no) WHERE k.record_key IS NOT NULL
)
, published AS (
  SELECT *, row_number() OVER (PARTITION BY log_partition ORDER BY arrival) - 1 AS log_offset FROM pub
)
"""

DELIVERY_REPORT = PUBLISHED_CTE + """
, kc AS (SELECT log_partition, record_key, count(*) AS n FROM published GROUP BY ALL)
SELECT p.log_partition, count(*) AS records, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       (SELECT count(*) FROM kc WHERE kc.log_partition = p.log_partition) AS keys,
       (SELECT arg_min(record_key, (-n, record_key)) FROM kc WHERE kc.log_partition = p.log_partition) AS top_key
FROM published p GROUP BY p.log_partition
"""

ROUTE_BY_KEY = LOG_EVENTS + """
, keys AS (SELECT DISTINCT user_id FROM ev WHERE user_id IS NOT NULL)
, units AS (
  SELECT user_id, list_reduce(
      list_prepend(0::BIGINT, flatten(list_transform(string_split(user_id, ''), lambda ch:
        CASE WHEN unicode(ch) < 65536 THEN [unicode(ch)::BIGINT]
             ELSE [(55296 + ((unicode(ch) - 65536) >> 10))::BIGINT, (56320 + ((unicode(ch) - 65536) & 1023))::BIGINT] END))),
      lambda h, u: (h * 31 + u) % 4294967296) AS h
  FROM keys WHERE user_id <> ''
)
, signed AS (
  SELECT k.user_id, CASE WHEN coalesce(u.h, 0) >= 2147483648 THEN coalesce(u.h, 0) - 4294967296 ELSE coalesce(u.h, 0) END AS s
  FROM keys k LEFT JOIN units u USING (user_id)
)
SELECT user_id, CAST(s AS INTEGER) AS java_hash, CAST(abs(s) % 12 AS INTEGER) AS log_partition FROM signed
"""

PUBLISH_IN_TIME_ORDER = PUBLISHED_CTE + """
, t AS (
  SELECT p.*, CASE
      WHEN json_type(CAST(value AS JSON), '$.timestamp') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(json_extract(CAST(value AS JSON), '$.timestamp') AS BIGINT)
      WHEN json_type(CAST(value AS JSON), '$.timestamp') = 'VARCHAR' THEN CASE
        WHEN regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]+')
          THEN TRY_CAST(json_extract_string(value, '$.timestamp') AS BIGINT)
        WHEN regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
          THEN epoch_us(try_strptime(json_extract_string(value, '$.timestamp'), '%Y-%m-%dT%H:%M:%SZ')) // 1000
        WHEN regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z')
          THEN epoch_us(try_strptime(json_extract_string(value, '$.timestamp'), '%Y-%m-%dT%H:%M:%S.%gZ')) // 1000
      END
    END AS event_ts
  FROM published p
)
SELECT file_path, line_no, record_key, log_partition, event_ts,
       row_number() OVER (PARTITION BY record_key ORDER BY event_ts NULLS LAST, arrival) AS key_position
FROM t
"""

PUBLISH_CHANGE_FILES = PUBLISHED_CTE + """
SELECT file_path, line_no, record_key, value, log_partition, log_offset FROM published
"""

MISROUTED_RECORDS = LOG_EVENTS + """
, units AS (
  SELECT arrival, list_reduce(
      list_prepend(0::BIGINT, flatten(list_transform(string_split(user_id, ''), lambda ch:
        CASE WHEN unicode(ch) < 65536 THEN [unicode(ch)::BIGINT]
             ELSE [(55296 + ((unicode(ch) - 65536) >> 10))::BIGINT, (56320 + ((unicode(ch) - 65536) & 1023))::BIGINT] END))),
      lambda h, u: (h * 31 + u) % 4294967296) AS h
  FROM ev WHERE user_id IS NOT NULL AND user_id <> ''
)
, routed AS (
  SELECT ev.arrival, ev.user_id, ev.log_partition, ev.record_key,
    CAST(abs(CASE WHEN coalesce(u.h, 0) >= 2147483648 THEN coalesce(u.h, 0) - 4294967296 ELSE coalesce(u.h, 0) END) % 12
         AS INTEGER) AS expected_partition
  FROM ev LEFT JOIN units u USING (arrival) WHERE ev.user_id IS NOT NULL
)
SELECT arrival, user_id, log_partition, expected_partition, record_key FROM routed
WHERE log_partition <> expected_partition
"""
