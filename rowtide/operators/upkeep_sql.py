"""The upkeep jobs restated in DuckDB SQL, for checking the Spark jobs."""

from rowtide.operators.apply_sql import APPLY_CHANGES, ARRIVAL_EFFECTS, FINAL_TABLE, _effects
from rowtide.operators.decode_sql import LOG_EVENTS, RECORDS_CTE

TARGET = "fin.user_id, fin.name, fin.enriched_data, fin.created_timestamp, fin.last_modified_timestamp"

EVOLVE_USER_TABLE = ARRIVAL_EFFECTS + f"""
, written AS (SELECT user_id, max(arrival) FILTER (WHERE took AND op IN ('c', 'u')) AS arrival FROM eff GROUP BY user_id)
SELECT {TARGET}, CASE WHEN json_type(im, '$.locale') = 'VARCHAR' THEN json_extract_string(im, '$.locale') END AS locale
FROM fin JOIN written USING (user_id) LEFT JOIN img ON img.arrival = written.arrival WHERE live_end
"""

REPLAY_DEAD_LETTERS = ARRIVAL_EFFECTS + f"""
, looked_up AS (
  SELECT ev.*, CAST(floor(epoch_us(log_ts) / 60000000) AS BIGINT) AS batch_id,
         coalesce(error_reason, CASE WHEN p.user_id IS NULL THEN 'lookup_miss' END) AS failure
  FROM ev LEFT JOIN user_profiles p ON p.user_id = ev.user_id
)
, first_failed AS (
  SELECT batch_id, user_id, min(arrival) AS first FROM looked_up
  WHERE failure IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)
, waiting AS (
  SELECT l.user_id, count(*) AS events FROM looked_up l LEFT JOIN first_failed f USING (batch_id, user_id)
  WHERE error_reason IS NULL AND (failure IS NOT NULL OR l.arrival > f.first) GROUP BY l.user_id
)
SELECT {TARGET}, coalesce(waiting.events, 0) AS replayed FROM fin LEFT JOIN waiting USING (user_id) WHERE live_end
"""

REPARTITION_TOPIC = LOG_EVENTS + """
, keyed AS (
  SELECT arrival, log_partition AS old_partition, log_offset AS old_offset, value,
         CASE WHEN json_type(im, '$.userId') = 'VARCHAR' THEN json_extract_string(im, '$.userId') END AS record_key
  FROM img
)
, hashed AS (
  SELECT *, CASE WHEN record_key = '' THEN 0 ELSE list_reduce(
      list_prepend(0::BIGINT, flatten(list_transform(string_split(record_key, ''), lambda ch:
        CASE WHEN unicode(ch) < 65536 THEN [unicode(ch)::BIGINT]
             ELSE [(55296 + ((unicode(ch) - 65536) >> 10))::BIGINT, (56320 + ((unicode(ch) - 65536) & 1023))::BIGINT] END))),
      lambda h, u: (h * 31 + u) % 4294967296) END AS h
  FROM keyed WHERE record_key IS NOT NULL
)
, placed AS (
  SELECT *, CAST(abs(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 24 AS INTEGER) AS log_partition FROM hashed
)
SELECT old_partition, old_offset, record_key, value, log_partition,
       row_number() OVER (PARTITION BY log_partition ORDER BY arrival) - 1 AS log_offset
FROM placed
"""

ERASE_DELETED_USERS = ARRIVAL_EFFECTS + """
, deleted AS (
  SELECT user_id FROM eff JOIN fin USING (user_id)
  GROUP BY user_id HAVING bool_or(took AND op = 'd') AND NOT bool_or(live_end)
)
, named AS (
  SELECT rec.arrival, unnest([
      rec.record_key,
      CASE WHEN json_type(j, '$.before.userId') = 'VARCHAR' THEN json_extract_string(j, '$.before.userId') END,
      CASE WHEN json_type(j, '$.after.userId') = 'VARCHAR' THEN json_extract_string(j, '$.after.userId') END]) AS user_id
  FROM rec LEFT JOIN obj USING (arrival)
)
, hit AS (SELECT DISTINCT arrival, true AS erased FROM named WHERE user_id IN (SELECT user_id FROM deleted))
SELECT log_partition, log_offset, log_ts, record_key, CASE WHEN erased IS NULL THEN value END AS value,
       coalesce(erased, false) AS erased
FROM rec LEFT JOIN hit USING (arrival)
"""

STREAM_ARCHIVE_TOPIC = "WITH " + RECORDS_CTE + """
SELECT log_partition, log_offset, log_ts, record_key, value, CAST(log_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM rec
"""

WITHOUT_PERIOD = _effects(where="AND NOT (log_ts >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND log_ts < TIMESTAMPTZ '2026-03-11 00:00:00+00')")

UNDO_FAULTY_PERIOD = f"""
WITH stored AS ({APPLY_CHANGES}), wanted AS ({WITHOUT_PERIOD + FINAL_TABLE})
SELECT coalesce(w.user_id, s.user_id) AS user_id,
       CASE WHEN s.user_id IS NULL THEN 'insert' WHEN w.user_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       w.name, w.enriched_data, w.created_timestamp, w.last_modified_timestamp
FROM stored s FULL JOIN wanted w ON s.user_id = w.user_id
WHERE s.user_id IS NULL OR w.user_id IS NULL OR (s.name, s.enriched_data, s.created_timestamp, s.last_modified_timestamp)
      IS DISTINCT FROM (w.name, w.enriched_data, w.created_timestamp, w.last_modified_timestamp)
"""

LOST_CHANGES = ARRIVAL_EFFECTS + """
, asked AS (
  SELECT arrival, ev.op, json_extract_string(j, '$.before.userId') AS user_id, json_extract_string(j, '$.before.name') AS before_name
  FROM img JOIN ev USING (arrival)
  WHERE error_reason IS NULL AND ev.op IN ('u', 'd')
    AND json_type(j, '$.before.userId') = 'VARCHAR' AND json_type(j, '$.before.name') = 'VARCHAR'
)
SELECT a.arrival, a.op, a.user_id, before_name, CASE WHEN e.op <> 'd' THEN e.name END AS stored_name,
       CASE WHEN e.arrival > 0 THEN e.arrival END AS last_change
FROM asked a ASOF LEFT JOIN (SELECT * FROM eff WHERE took) e ON a.user_id = e.user_id AND a.arrival > e.arrival
WHERE e.op IS NULL OR e.op = 'd' OR e.name IS DISTINCT FROM before_name
"""

STREAM_TABLE_CHANGES = ARRIVAL_EFFECTS + """
, row_after AS (
  SELECT arrival, user_id, op, CASE WHEN op <> 'd' THEN name END AS name, CASE WHEN op <> 'd' THEN enriched_data END AS enriched_data,
         CASE WHEN op <> 'd' THEN last_value(CASE WHEN op IN ('s', 'c') THEN created_at END IGNORE NULLS) OVER until_now END AS created,
         CASE WHEN op <> 'd' THEN modified_at END AS modified, count(*) FILTER (WHERE op <> 's') OVER until_now AS change_no
  FROM eff WHERE took WINDOW until_now AS (PARTITION BY user_id ORDER BY arrival ROWS UNBOUNDED PRECEDING)
)
, both_rows AS (
  SELECT *, lag(name) OVER w AS old_name, lag(enriched_data) OVER w AS old_data, lag(created) OVER w AS old_created, lag(modified) OVER w AS old_modified
  FROM row_after WINDOW w AS (PARTITION BY user_id ORDER BY arrival)
)
SELECT log_partition AS source_partition, log_offset AS source_offset, user_id, op, change_no,
       old_name AS before_name, old_data AS before_enriched_data, old_created AS before_created_timestamp, old_modified AS before_last_modified_timestamp,
       name AS after_name, enriched_data AS after_enriched_data, created AS after_created_timestamp, modified AS after_last_modified_timestamp
FROM both_rows JOIN rec USING (arrival)
"""

STREAM_LIVE_USER_COUNTS = ARRIVAL_EFFECTS + """
SELECT country_code, tier, count(*) FILTER (WHERE op = 's') AS started, count(*) FILTER (WHERE op = 'c') AS created,
       count(*) FILTER (WHERE op = 'd') AS deleted, started + created - deleted AS live_users
FROM eff LEFT JOIN user_profiles p ON p.user_id = eff.user_id WHERE took AND op <> 'u' GROUP BY country_code, tier
"""
