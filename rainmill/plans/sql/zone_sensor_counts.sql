-- Sensors per sprinkler at 2026-10-31 00:00:00 UTC and how many reported in the last day.
WITH reg AS (
  SELECT * FROM sensor_provisions WHERE ts <= TIMESTAMPTZ '2026-10-31 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC) = 1
), seen AS (
  SELECT DISTINCT device_id FROM soil_readings
  WHERE ts > TIMESTAMPTZ '2026-10-30 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-10-31 00:00:00+00'
)
SELECT r.mapped_sprinkler_id AS device_id, count(*) AS sensors, count(s.device_id) AS reporting,
       count(DISTINCT CASE WHEN r.lat IS NOT NULL AND r.lon IS NOT NULL THEN (r.lat, r.lon) END) AS locations
FROM reg r LEFT JOIN seen s ON s.device_id = r.device_id
WHERE r.mapped_sprinkler_id IS NOT NULL GROUP BY r.mapped_sprinkler_id
