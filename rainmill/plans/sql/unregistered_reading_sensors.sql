-- Reading device ids that match no registration exactly.
SELECT device_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM soil_readings WHERE device_id NOT IN (SELECT device_id FROM sensor_provisions WHERE device_id IS NOT NULL)
GROUP BY device_id
