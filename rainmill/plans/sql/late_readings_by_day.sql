-- Lateness behind the greatest earlier-arrived reading time, per UTC day of reading time.
WITH l AS (
  SELECT ts, greatest(coalesce((epoch_us(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(ts)) / 1e6, 0), 0) AS lat_s
  FROM soil_readings
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS readings, count(*) FILTER (WHERE lat_s > 3600) AS late,
       max(lat_s) / 3600.0 AS max_lateness_hours
FROM l GROUP BY ALL
