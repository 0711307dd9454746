"""The decoding rules restated in DuckDB SQL, for checking the Spark jobs.

The tables are DuckDB views named after the stored tables. ``LOG_EVENTS`` is a
WITH-clause prefix defining ``rec`` (distinct records with arrival), ``obj``
(records whose payload is one JSON object) and ``ev`` (decoded events).
"""

DECODE_CTE = """
obj AS (
  SELECT r.*, CAST(r.{value} AS JSON) AS j
  FROM {source} r
  WHERE r.{value} IS NOT NULL AND regexp_matches(r.{value}, '^\\s*\\{{')
    AND json_valid(r.{value}) AND json_type(CAST(r.{value} AS JSON)) = 'OBJECT'
),
img AS (
  SELECT *,
    CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN 'after'
         WHEN json_type(j, '$.before') = 'OBJECT' THEN 'before' ELSE 'none' END AS key_source,
    CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN json_extract(j, '$.after')
         WHEN json_type(j, '$.before') = 'OBJECT' THEN json_extract(j, '$.before') END AS im,
    json_type(j, '$.timestamp') AS tt,
    json_extract_string(j, '$.timestamp') AS ts_text
  FROM obj
),
timed AS (
  SELECT *,
    CASE WHEN tt IS NULL OR tt = 'NULL' THEN 'missing'
         WHEN tt IN ('UBIGINT', 'BIGINT') THEN 'number'
         WHEN tt = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]+') THEN 'digits'
         WHEN tt = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
              AND try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL THEN 'iso'
         WHEN tt = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}Z')
              AND try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL THEN 'iso'
         ELSE 'other' END AS ts_form
  FROM img
),
dec AS (
  SELECT *,
    CASE WHEN json_type(j, '$.op') = 'VARCHAR' THEN json_extract_string(j, '$.op') END AS op,
    CASE WHEN json_type(im, '$.userId') = 'VARCHAR' THEN json_extract_string(im, '$.userId') END AS user_id,
    CASE WHEN json_type(im, '$.name') = 'VARCHAR' THEN json_extract_string(im, '$.name') END AS name,
    CASE WHEN json_type(im, '$.createdTimestamp') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract(im, '$.createdTimestamp') AS BIGINT) END AS created_ms,
    CASE WHEN json_type(im, '$.lastModifiedTimestamp') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract(im, '$.lastModifiedTimestamp') AS BIGINT) END AS modified_ms,
    CASE ts_form
      WHEN 'number' THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT)
      WHEN 'digits' THEN TRY_CAST(ts_text AS BIGINT)
      WHEN 'iso' THEN epoch_us(coalesce(try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%gZ'),
                                        try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ'))) // 1000
    END AS event_ts
  FROM timed
),
{name} AS (
  SELECT s.*, d.op, d.user_id, d.name, d.created_ms, d.modified_ms, d.event_ts, d.key_source, d.ts_form,
    CASE WHEN d.{key} IS NULL THEN 'malformed'
         WHEN d.op IS NULL OR d.op NOT IN ('c', 'u', 'd') THEN 'unknown_op'
         WHEN d.user_id IS NULL THEN 'no_key'
         WHEN d.event_ts IS NULL THEN 'bad_timestamp'
         WHEN d.op IN ('c', 'u') AND (d.name IS NULL OR length(d.name) > 255 OR length(d.user_id) > 64)
              THEN 'constraint'
    END AS error_reason
  FROM {source} s LEFT JOIN dec d USING ({key})
)
"""

RECORDS_CTE = """
rec AS (
  SELECT *, row_number() OVER (ORDER BY log_ts, log_partition, log_offset) AS arrival
  FROM (SELECT DISTINCT log_partition, log_offset, log_ts, record_key, value FROM change_log) x
)
"""

LINES_CTE = """
cleaned AS (
  SELECT file_path, line_no,
         regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS line
  FROM change_files
),
lines AS (
  SELECT *, row_number() OVER (ORDER BY file_path, line_no) AS arrival
  FROM cleaned WHERE NOT regexp_full_match(line, '\\s*')
)
"""

LOG_EVENTS = "WITH " + RECORDS_CTE + "," + DECODE_CTE.format(
    value="value", source="rec", name="ev", key="arrival"
)
FILE_EVENTS = "WITH " + LINES_CTE + "," + DECODE_CTE.format(
    value="line", source="lines", name="ev", key="arrival"
)

SCAN_CHANGE_LOG = "WITH " + RECORDS_CTE + " SELECT log_partition, log_offset, log_ts, record_key, value, arrival FROM rec"

SCAN_CHANGE_FILES = "WITH " + LINES_CTE + " SELECT file_path, line_no, line, arrival FROM lines"

DECODE_EVENTS = LOG_EVENTS + """
SELECT arrival, op, user_id, name, created_ms, modified_ms, event_ts, error_reason FROM ev
"""

NORMALIZE_EVENT_TIME = LOG_EVENTS + """
SELECT arrival, ts_form, event_ts, make_timestamp(event_ts * 1000) AS event_time
FROM ev WHERE ts_form IS NOT NULL
"""

EXTRACT_KEY = LOG_EVENTS + """
SELECT arrival, user_id, key_source,
       CASE WHEN record_key IS NOT NULL AND user_id IS NOT NULL THEN record_key = user_id END AS matches_record_key
FROM ev WHERE key_source IS NOT NULL
"""

FLATTEN_IMAGE = LOG_EVENTS + """
SELECT arrival, op, user_id, name, coalesce(created_ms, event_ts) AS created_ts,
       coalesce(modified_ms, event_ts) AS modified_ts, event_ts
FROM ev WHERE error_reason IS DISTINCT FROM 'malformed'
"""

ENRICH_TAG = LOG_EVENTS + """
SELECT arrival, op, user_id, 'ENRICHED-' || user_id AS enriched_data FROM ev WHERE user_id IS NOT NULL
"""

DEFINE_TARGET = LOG_EVENTS + """
SELECT arrival, user_id, name, 'ENRICHED-' || user_id AS enriched_data,
       make_timestamp(coalesce(created_ms, event_ts) * 1000) AS created_timestamp,
       make_timestamp(coalesce(modified_ms, event_ts) * 1000) AS last_modified_timestamp
FROM ev WHERE error_reason IS NULL AND op IN ('c', 'u')
"""

VALIDATE_EVENTS = LOG_EVENTS + """
SELECT log_partition, op, coalesce(error_reason, 'valid') AS outcome, count(*) AS events
FROM ev GROUP BY ALL
"""

DECODE_ERRORS = LOG_EVENTS + """
SELECT error_reason, log_partition, count(*) AS records, min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM ev WHERE error_reason IS NOT NULL GROUP BY ALL
"""

CONSTRAINT_VIOLATIONS = LOG_EVENTS + """
SELECT arrival, user_id, op,
       CASE WHEN name IS NULL THEN 'null_name' WHEN length(name) > 255 THEN 'long_name'
            WHEN length(user_id) > 64 THEN 'long_key' END AS rule,
       CAST(length(name) AS INTEGER) AS name_chars, CAST(length(user_id) AS INTEGER) AS key_chars
FROM ev WHERE error_reason = 'constraint'
"""

KEY_CHANGING_UPDATES = "WITH " + RECORDS_CTE + """
, o AS (
  SELECT arrival, CAST(value AS JSON) AS j FROM rec
  WHERE value IS NOT NULL AND regexp_matches(value, '^\\s*\\{') AND json_valid(value)
    AND json_type(CAST(value AS JSON)) = 'OBJECT'
)
SELECT arrival, json_extract_string(j, '$.before.userId') AS before_key, json_extract_string(j, '$.after.userId') AS after_key
FROM o
WHERE json_type(j, '$.op') = 'VARCHAR' AND json_extract_string(j, '$.op') = 'u'
  AND json_type(j, '$.before') = 'OBJECT' AND json_type(j, '$.after') = 'OBJECT'
  AND json_type(j, '$.before.userId') = 'VARCHAR' AND json_type(j, '$.after.userId') = 'VARCHAR'
  AND json_extract_string(j, '$.before.userId') <> json_extract_string(j, '$.after.userId')
"""

SCHEMA_DRIFT = "WITH " + RECORDS_CTE + """
, o AS (
  SELECT arrival, log_ts, CAST(value AS JSON) AS j FROM rec
  WHERE value IS NOT NULL AND regexp_matches(value, '^\\s*\\{') AND json_valid(value)
    AND json_type(CAST(value AS JSON)) = 'OBJECT'
),
f AS (
  SELECT arrival, log_ts, 'envelope' AS scope, unnest(json_keys(j)) AS field FROM o
  UNION ALL
  SELECT arrival, log_ts, 'before', unnest(json_keys(j, '$.before')) FROM o WHERE json_type(j, '$.before') = 'OBJECT'
  UNION ALL
  SELECT arrival, log_ts, 'after', unnest(json_keys(j, '$.after')) FROM o WHERE json_type(j, '$.after') = 'OBJECT'
)
SELECT scope, field, count(DISTINCT arrival) AS records, min(log_ts) AS first_seen FROM f
WHERE (scope = 'envelope' AND field NOT IN ('op', 'before', 'after', 'timestamp'))
   OR (scope <> 'envelope' AND field NOT IN ('userId', 'name', 'createdTimestamp', 'lastModifiedTimestamp'))
GROUP BY ALL
"""

FILE_LINE_ERRORS = FILE_EVENTS + """
SELECT file_path, coalesce(error_reason, 'valid') AS outcome, count(*) AS lines, min(line_no) AS first_line
FROM ev GROUP BY ALL
"""

STREAM_DEAD_LETTER = LOG_EVENTS + """
SELECT log_partition, log_offset, log_ts, error_reason, value FROM ev WHERE error_reason IS NOT NULL
"""
