"""The apply rules restated in DuckDB SQL, for checking the Spark jobs.

``EFFECTS`` is a WITH-clause prefix (after the decoding prefix) that defines
``eff``: the starting rows (op ``s``, arrival 0) and the valid events, each
with ``live_before`` and ``took`` (took effect) under the table's rules.
"""

from rowtide.operators.decode_sql import FILE_EVENTS, LOG_EVENTS

EFFECTS_CTE = """
, chg AS (
  SELECT arrival, user_id, op, name, 'ENRICHED-' || user_id AS enriched_data,
         make_timestamp(coalesce(created_ms, event_ts) * 1000) AS created_at,
         make_timestamp(coalesce(modified_ms, event_ts) * 1000) AS modified_at,
         event_ts, log_ts, {order_extra}
  FROM ev WHERE error_reason IS NULL {where}
)
, allrows AS (
  SELECT 0 AS arrival, user_id, 's' AS op, name, enriched_data, created_timestamp AS created_at,
         last_modified_timestamp AS modified_at, NULL::BIGINT AS event_ts, NULL::TIMESTAMPTZ AS log_ts,
         {mark_extra}
  FROM user_snapshot
  UNION ALL SELECT * FROM chg
)
, lb AS (
  SELECT *, last_value(CASE WHEN op IN ('c', 'd', 's') THEN op END IGNORE NULLS) OVER (
      PARTITION BY user_id ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_cd
  FROM allrows
)
, eff AS (
  SELECT *, coalesce(last_cd IN ('c', 's'), false) AS live_before,
         CASE WHEN op = 's' THEN true
              WHEN op = 'c' THEN NOT coalesce(last_cd IN ('c', 's'), false)
              ELSE coalesce(last_cd IN ('c', 's'), false) END AS took
  FROM lb
)
, fin AS (
  SELECT user_id,
    arg_max(op IN ('c', 's'), {order_tuple}) FILTER (WHERE op IN ('c', 'd', 's')) AS live_end,
    arg_max(name, {order_tuple}) FILTER (WHERE took AND op IN ('s', 'c', 'u')) AS name,
    arg_max(enriched_data, {order_tuple}) FILTER (WHERE took AND op IN ('s', 'c', 'u')) AS enriched_data,
    arg_max(created_at, {order_tuple}) FILTER (WHERE took AND op IN ('s', 'c')) AS created_timestamp,
    arg_max(modified_at, {order_tuple}) FILTER (WHERE took AND op IN ('s', 'c', 'u')) AS last_modified_timestamp
  FROM eff GROUP BY user_id
)
"""


def _effects(order="arrival", order_extra="0 AS o1, 0 AS o2", mark_extra="0 AS o1, 0 AS o2", where="",
             events=LOG_EVENTS):
    return events + EFFECTS_CTE.format(
        order=order, order_tuple="(" + order + ")" if "," in order else order,
        order_extra=order_extra, mark_extra=mark_extra, where=where,
    )


ARRIVAL_EFFECTS = _effects()

FINAL_TABLE = """
SELECT user_id, name, enriched_data, created_timestamp, last_modified_timestamp FROM fin WHERE live_end
"""

APPLY_CHANGES = ARRIVAL_EFFECTS + FINAL_TABLE

STATE_AS_OF = _effects(where="AND log_ts < TIMESTAMPTZ '2026-03-15 00:00:00+00'") + FINAL_TABLE

APPLY_IN_EVENT_TIME_ORDER = _effects(
    order="o1, coalesce(event_ts, -9223372036854775807), arrival",
    order_extra="1 AS o1, 0 AS o2", mark_extra="0 AS o1, 0 AS o2",
) + FINAL_TABLE

BULK_APPLY = _effects(
    order="o1, o2, coalesce(event_ts, -9223372036854775807), arrival",
    order_extra="1 AS o1, CAST(floor(epoch_us(log_ts) / 60000000) AS BIGINT) AS o2",
    mark_extra="0 AS o1, 0 AS o2",
) + FINAL_TABLE

RESUME_AFTER_STOP = _effects(
    where="AND CAST(floor(epoch_us(log_ts) / 60000000) AS BIGINT) NOT IN (SELECT batch_id FROM commit_ledger)"
) + FINAL_TABLE

NET_CHANGES = ARRIVAL_EFFECTS + """
, per AS (
  SELECT user_id, count(*) FILTER (WHERE op <> 's') AS events, count(*) FILTER (WHERE op <> 's' AND took) AS effective,
         bool_or(op = 's') AS live_start
  FROM eff GROUP BY user_id
)
SELECT per.user_id,
  CASE WHEN NOT live_start AND fin.live_end THEN 'insert' WHEN live_start AND NOT fin.live_end THEN 'delete'
       WHEN live_start AND fin.live_end AND effective > 0 THEN 'update' ELSE 'none' END AS action,
  CASE WHEN fin.live_end AND (NOT live_start OR effective > 0) THEN fin.name END AS name,
  CASE WHEN fin.live_end AND (NOT live_start OR effective > 0) THEN fin.enriched_data END AS enriched_data,
  CASE WHEN fin.live_end AND (NOT live_start OR effective > 0) THEN fin.created_timestamp END AS created_timestamp,
  CASE WHEN fin.live_end AND (NOT live_start OR effective > 0) THEN fin.last_modified_timestamp END AS last_modified_timestamp,
  events, effective
FROM per JOIN fin USING (user_id) WHERE events > 0
"""

APPLY_INSERTS = LOG_EVENTS + """
, firsts AS (
  SELECT user_id, arg_min(name, arrival) AS name, arg_min(coalesce(created_ms, event_ts), arrival) AS c,
         arg_min(coalesce(modified_ms, event_ts), arrival) AS m
  FROM ev WHERE error_reason IS NULL AND op = 'c' GROUP BY user_id
)
SELECT user_id, name, enriched_data, created_timestamp, last_modified_timestamp, false AS inserted FROM user_snapshot
UNION ALL
SELECT user_id, name, 'ENRICHED-' || user_id, make_timestamp(c * 1000), make_timestamp(m * 1000), true
FROM firsts WHERE user_id NOT IN (SELECT user_id FROM user_snapshot)
"""

APPLY_UPDATES = LOG_EVENTS + """
, lasts AS (
  SELECT user_id, arg_max(name, arrival) AS name, arg_max(coalesce(modified_ms, event_ts), arrival) AS m
  FROM ev WHERE error_reason IS NULL AND op = 'u' GROUP BY user_id
)
SELECT s.user_id, coalesce(l.name, s.name) AS name,
       CASE WHEN l.user_id IS NULL THEN s.enriched_data ELSE 'ENRICHED-' || s.user_id END AS enriched_data,
       s.created_timestamp,
       CASE WHEN l.user_id IS NULL THEN s.last_modified_timestamp ELSE make_timestamp(l.m * 1000) END AS last_modified_timestamp,
       l.user_id IS NOT NULL AS updated
FROM user_snapshot s LEFT JOIN lasts l USING (user_id)
"""

APPLY_DELETES = LOG_EVENTS + """
SELECT user_id, name, enriched_data, created_timestamp, last_modified_timestamp FROM user_snapshot
WHERE user_id NOT IN (SELECT user_id FROM ev WHERE error_reason IS NULL AND op = 'd')
"""

ORPHAN_CHANGES = ARRIVAL_EFFECTS + """
, ever AS (
  SELECT *, bool_or(op IN ('c', 's')) OVER (PARTITION BY user_id ORDER BY arrival
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ever_live
  FROM eff
)
SELECT arrival, user_id, op, coalesce(ever_live, false) AS ever_live FROM ever
WHERE op IN ('u', 'd') AND NOT live_before
"""

DUPLICATE_CREATES = ARRIVAL_EFFECTS + """
, since AS (
  SELECT *, last_value(CASE WHEN took AND op IN ('c', 's') THEN arrival END IGNORE NULLS) OVER (
      PARTITION BY user_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s
  FROM eff
)
SELECT arrival, user_id, name, CASE WHEN s > 0 THEN s END AS live_since FROM since WHERE op = 'c' AND live_before
"""

ROW_VERSIONS = ARRIVAL_EFFECTS + """
, v AS (
  SELECT *,
    count(*) FILTER (WHERE took AND op IN ('c', 'u')) OVER (PARTITION BY user_id ORDER BY arrival
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS opened,
    min(CASE WHEN took THEN arrival END) OVER (PARTITION BY user_id ORDER BY arrival
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_by,
    last_value(CASE WHEN took AND op IN ('c', 's') THEN created_at END IGNORE NULLS) OVER (
        PARTITION BY user_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS created
  FROM eff
)
SELECT user_id, name, enriched_data, created AS created_timestamp, modified_at AS last_modified_timestamp,
       CASE WHEN op = 's' THEN 0 ELSE opened END AS version,
       CASE WHEN op <> 's' THEN arrival END AS opened_by, closed_by, closed_by IS NULL AS is_current
FROM v WHERE op = 's' OR (took AND op IN ('c', 'u'))
"""

USER_LIFECYCLES = ARRIVAL_EFFECTS + """
SELECT user_id,
  count(*) FILTER (WHERE took AND op = 'c') AS created,
  count(*) FILTER (WHERE took AND op = 'u') AS updated,
  count(*) FILTER (WHERE took AND op = 'd') AS deleted,
  count(*) FILTER (WHERE NOT took AND op <> 's') AS ignored,
  count(*) FILTER (WHERE took AND op IN ('c', 's')) AS lives,
  arg_max(op IN ('c', 's'), arrival) FILTER (WHERE op IN ('c', 'd', 's')) IS TRUE
    OR (count(*) FILTER (WHERE op IN ('c', 'd', 's')) = 0) AND false AS live_at_end,
  min(arrival) FILTER (WHERE op <> 's') AS first_arrival,
  max(arrival) FILTER (WHERE op <> 's') AS last_arrival
FROM eff GROUP BY user_id HAVING count(*) FILTER (WHERE op <> 's') > 0
"""

DAILY_LIVE_ROWS = ARRIVAL_EFFECTS + """
, days AS (
  SELECT unnest(generate_series(min(CAST(log_ts AS DATE)), max(CAST(log_ts AS DATE)), INTERVAL 1 DAY)) AS d FROM change_log
)
, per AS (
  SELECT CAST(log_ts AS DATE) AS day,
    count(*) FILTER (WHERE took AND op = 'c') AS inserted,
    count(*) FILTER (WHERE took AND op = 'u') AS updated,
    count(*) FILTER (WHERE took AND op = 'd') AS deleted
  FROM eff WHERE op <> 's' GROUP BY ALL
)
SELECT CAST(d AS DATE) AS day,
  (SELECT count(*) FROM user_snapshot) + sum(coalesce(inserted, 0) - coalesce(deleted, 0)) OVER (ORDER BY d) AS live_rows,
  coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated, coalesce(deleted, 0) AS deleted
FROM days LEFT JOIN per ON per.day = CAST(days.d AS DATE)
"""

SNAPSHOT_DIFF = ARRIVAL_EFFECTS + """
, new AS (SELECT * FROM fin WHERE live_end)
, j AS (
  SELECT coalesce(o.user_id, n.user_id) AS user_id, o.user_id IS NOT NULL AS in_old, n.user_id IS NOT NULL AS in_new,
    list_filter([
      CASE WHEN o.created_timestamp IS DISTINCT FROM n.created_timestamp THEN 'created_timestamp' END,
      CASE WHEN o.enriched_data IS DISTINCT FROM n.enriched_data THEN 'enriched_data' END,
      CASE WHEN o.last_modified_timestamp IS DISTINCT FROM n.last_modified_timestamp THEN 'last_modified_timestamp' END,
      CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END], lambda x: x IS NOT NULL) AS diff
  FROM user_snapshot o FULL OUTER JOIN new n USING (user_id)
)
SELECT user_id, CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_old AND in_new THEN diff ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_old OR NOT in_new OR len(diff) > 0
"""

BATCH_APPLY_FILES = _effects(events=FILE_EVENTS.replace(
    "SELECT s.*, d.op", "SELECT s.*, NULL::TIMESTAMPTZ AS log_ts, d.op")) + FINAL_TABLE

ENRICH_WITH_DEAD_LETTERS = _effects(where="""
  AND user_id IN (SELECT user_id FROM user_profiles)
  AND NOT EXISTS (
    SELECT 1 FROM ev f LEFT JOIN user_profiles p ON p.user_id = f.user_id
    WHERE f.user_id = ev.user_id
      AND CAST(floor(epoch_us(f.log_ts) / 60000000) AS BIGINT) = CAST(floor(epoch_us(ev.log_ts) / 60000000) AS BIGINT)
      AND f.arrival < ev.arrival AND (f.error_reason IS NOT NULL OR p.user_id IS NULL))
""") + FINAL_TABLE
