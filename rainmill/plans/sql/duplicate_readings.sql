-- (device_id, ts) keys stored more than once, with the number of distinct value pairs.
SELECT device_id, ts, count(*) AS copies,
       count(DISTINCT (coalesce(CAST(soil_moisture AS VARCHAR), '<null>'), coalesce(CAST(soil_temperature AS VARCHAR), '<null>'))) AS variants,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM soil_readings GROUP BY device_id, ts HAVING count(*) > 1
