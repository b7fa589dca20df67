-- Sensors registered by 2026-10-31 00:00:00 UTC with no reading in the 24 hours before.
WITH reg AS (
  SELECT * FROM sensor_provisions WHERE ts <= TIMESTAMPTZ '2026-10-31 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT r.device_id, r.mapped_sprinkler_id, r.ts AS registered_at,
       (SELECT max(s.ts) FROM soil_readings s WHERE s.device_id = r.device_id
          AND s.ts <= TIMESTAMPTZ '2026-10-31 00:00:00+00') AS last_reading
FROM reg r
WHERE NOT EXISTS (SELECT 1 FROM soil_readings s WHERE s.device_id = r.device_id
                  AND s.ts > TIMESTAMPTZ '2026-10-30 00:00:00+00' AND s.ts <= TIMESTAMPTZ '2026-10-31 00:00:00+00')
