-- Resolved registrations as validity periods per sensor.
WITH r AS (
  SELECT * FROM sensor_provisions
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
)
SELECT device_id, ts AS valid_from, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS valid_to,
       seq, lat, lon, mapped_sprinkler_id FROM r
