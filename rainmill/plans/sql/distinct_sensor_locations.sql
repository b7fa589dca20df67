-- Distinct non-null locations of sensors registered at 2026-10-15 12:00:00 UTC.
WITH reg AS (
  SELECT * FROM sensor_provisions WHERE ts <= TIMESTAMPTZ '2026-10-15 12:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT lat, lon, count(*) AS sensors FROM reg
WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY lat, lon
