-- ON intervals over the whole state log: one row per opening 'non-OFF' row
-- that follows an off (or no) row; closed by the next exact 'OFF' row.
WITH r AS (
  SELECT * FROM sprinkler_states
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
), s AS (
  SELECT *, coalesce(sprinkler_state <> 'OFF', true) AS is_on FROM r
), p AS (
  SELECT *, coalesce(lag(is_on) OVER (PARTITION BY device_id ORDER BY ts), false) AS prev_on FROM s
), c AS (
  SELECT * FROM p WHERE is_on <> prev_on
), n AS (
  SELECT *, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS end_time,
         lead(sprinkler_state) OVER (PARTITION BY device_id ORDER BY ts) AS current_state
  FROM c
)
SELECT device_id, ts AS start_time, sprinkler_state AS prev_state, lat, lon, end_time,
       current_state, (epoch_us(end_time) - epoch_us(ts)) / 1e6 AS sp_on_duration,
       end_time IS NULL AS is_open
FROM n WHERE is_on
