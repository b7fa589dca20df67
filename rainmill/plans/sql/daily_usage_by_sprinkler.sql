-- ON seconds per sprinkler and UTC day, intervals of the 30-day window cut at midnights.
WITH i AS (
WITH w AS (
  SELECT * FROM sprinkler_states
  WHERE ts >= TIMESTAMPTZ '2026-10-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-10-31 00:00:00+00'
), r AS (
  SELECT * FROM w
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
), s AS (
  SELECT *, coalesce(sprinkler_state <> 'OFF', true) AS is_on FROM r
), p AS (
  SELECT *, coalesce(lag(is_on) OVER (PARTITION BY device_id ORDER BY ts), false) AS prev_on FROM s
), c AS (
  SELECT * FROM p WHERE is_on <> prev_on
), n AS (
  SELECT *, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS nxt,
         lead(sprinkler_state) OVER (PARTITION BY device_id ORDER BY ts) AS nxt_state
  FROM c
)
SELECT device_id, ts AS start_time, sprinkler_state AS prev_state, lat, lon,
       coalesce(nxt, TIMESTAMPTZ '2026-10-31 00:00:00+00') AS end_time,
       coalesce(nxt_state, 'OFF') AS current_state,
       (epoch_us(coalesce(nxt, TIMESTAMPTZ '2026-10-31 00:00:00+00')) - epoch_us(ts)) / 1e6 AS sp_on_duration,
       nxt IS NULL AS is_open
FROM n WHERE is_on

), d AS (
  SELECT device_id, start_time, end_time,
         unnest(generate_series(CAST(timezone('UTC', start_time) AS DATE), CAST(timezone('UTC', end_time) AS DATE), INTERVAL 1 DAY)) AS day0
  FROM i
), pieces AS (
  SELECT device_id, CAST(day0 AS DATE) AS day,
         (epoch_us(least(end_time, timezone('UTC', CAST(day0 AS TIMESTAMP) + INTERVAL 1 DAY))) - epoch_us(greatest(start_time, timezone('UTC', CAST(day0 AS TIMESTAMP))))) / 1e6 AS secs
  FROM d
)
SELECT device_id, day, sum(secs) AS on_seconds, count(*) AS intervals FROM pieces WHERE secs > 0 GROUP BY device_id, day
