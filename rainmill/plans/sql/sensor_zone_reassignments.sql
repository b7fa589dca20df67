-- Re-registrations of a sensor to a different sprinkler (nulls compared as values).
WITH r AS (
  SELECT * FROM sensor_provisions
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
), p AS (
  SELECT device_id, ts, mapped_sprinkler_id,
         lag(mapped_sprinkler_id) OVER (PARTITION BY device_id ORDER BY ts) AS prev_sp,
         row_number() OVER (PARTITION BY device_id ORDER BY ts) AS n
  FROM r
)
SELECT device_id, ts, prev_sp AS from_sprinkler, mapped_sprinkler_id AS to_sprinkler
FROM p WHERE n > 1 AND prev_sp IS DISTINCT FROM mapped_sprinkler_id
