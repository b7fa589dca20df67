-- Per sensor and UTC day over resolved readings; NaN counts as missing.
WITH r AS (
  SELECT device_id, ts,
         CASE WHEN isnan(soil_moisture) THEN NULL ELSE soil_moisture END AS m,
         CASE WHEN isnan(soil_temperature) THEN NULL ELSE soil_temperature END AS t
  FROM soil_readings
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
)
SELECT device_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE m IS NULL) AS missing_moisture,
       avg(m) AS moisture_mean, min(m) AS moisture_min, max(m) AS moisture_max,
       avg(t) AS soil_temp_mean, min(t) AS soil_temp_min, max(t) AS soil_temp_max
FROM r GROUP BY ALL
