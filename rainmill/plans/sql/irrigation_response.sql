-- Mean zone moisture in the 24 hours before and after each closed ON interval.
WITH s AS (
  SELECT *, coalesce(sprinkler_state <> 'OFF', true) AS is_on FROM (
    SELECT * FROM sprinkler_states QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1)
), c AS (
  SELECT * FROM s QUALIFY is_on <> coalesce(lag(is_on) OVER (PARTITION BY device_id ORDER BY ts), false)
), w AS (
  SELECT device_id, ts AS start_time, is_on, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS end_time FROM c
), r AS (
  SELECT * FROM soil_readings QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
), z AS (
  SELECT p.mapped_sprinkler_id AS device_id, r.ts, r.soil_moisture
  FROM r JOIN sensor_provisions p ON p.device_id = r.device_id AND p.ts <= r.ts
  QUALIFY row_number() OVER (PARTITION BY r.device_id, r.ts ORDER BY p.ts DESC, p.seq DESC) = 1
), m AS (
  SELECT * FROM z WHERE soil_moisture BETWEEN 0 AND 100 AND NOT isnan(soil_moisture)
), pairs AS (
  SELECT w.device_id, w.start_time, w.end_time, m.soil_moisture, m.ts,
         m.ts < w.start_time AND m.ts >= w.start_time - INTERVAL 24 HOUR AS is_before,
         m.ts >= w.end_time AND m.ts < w.end_time + INTERVAL 24 HOUR AS is_after
  FROM w LEFT JOIN m ON m.device_id = w.device_id
    AND m.ts >= w.start_time - INTERVAL 24 HOUR AND m.ts < w.end_time + INTERVAL 24 HOUR
  WHERE w.is_on AND w.end_time IS NOT NULL
)
SELECT device_id, start_time, end_time,
       count(*) FILTER (is_before) AS readings_before, count(*) FILTER (is_after) AS readings_after,
       avg(soil_moisture) FILTER (is_before) AS moisture_before,
       avg(soil_moisture) FILTER (is_after) AS moisture_after
FROM pairs GROUP BY device_id, start_time, end_time
