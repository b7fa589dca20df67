-- Five-minute means per sensor, dropping rows more than an hour behind the
-- greatest reading time of all earlier-arrived rows (by seq).
WITH l AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM soil_readings
), k AS (
  SELECT device_id, make_timestamptz(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS window_start,
         CASE WHEN isnan(soil_moisture) THEN NULL ELSE soil_moisture END AS m,
         CASE WHEN isnan(soil_temperature) THEN NULL ELSE soil_temperature END AS t
  FROM l WHERE ahead IS NULL OR epoch_us(ahead) - epoch_us(ts) <= 3600000000
)
SELECT device_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS readings,
       avg(m) AS moisture_mean, avg(t) AS soil_temp_mean
FROM k GROUP BY device_id, window_start
