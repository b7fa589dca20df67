-- 30-day totals ranked from least to most with chart labels.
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

), t AS (
  SELECT device_id, lat, lon, sum(sp_on_duration) AS sp_on_duration FROM i GROUP BY device_id, lat, lon
), f AS (
  SELECT *, rtrim(printf('%.4f', round_even(lat, 4)), '0') AS la, rtrim(printf('%.4f', round_even(lon, 4)), '0') AS lo FROM t
)
SELECT CAST(row_number() OVER (ORDER BY sp_on_duration, device_id, lat, lon) AS INTEGER) AS rank,
       device_id || ':' || CASE WHEN ends_with(la, '.') THEN la || '0' ELSE la END || ',' || chr(10)
         || CASE WHEN ends_with(lo, '.') THEN lo || '0' ELSE lo END AS label,
       device_id, lat, lon, sp_on_duration FROM f
