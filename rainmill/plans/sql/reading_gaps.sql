-- Gaps of more than 6 hours between consecutive distinct reading times per sensor.
WITH t AS (SELECT DISTINCT device_id, ts FROM soil_readings), p AS (
  SELECT device_id, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS gap_start, ts AS gap_end FROM t
)
SELECT device_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 > 6
