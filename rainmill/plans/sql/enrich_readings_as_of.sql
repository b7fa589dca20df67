-- Resolved readings with the registration in force at each reading's time.
WITH r AS (
  SELECT * FROM soil_readings
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
)
SELECT r.device_id, r.ts, r.seq, r.soil_moisture, r.soil_temperature, p.mapped_sprinkler_id, p.lat, p.lon
FROM r JOIN sensor_provisions p ON p.device_id = r.device_id AND p.ts <= r.ts
QUALIFY row_number() OVER (PARTITION BY r.device_id, r.ts ORDER BY p.ts DESC, p.seq DESC) = 1
