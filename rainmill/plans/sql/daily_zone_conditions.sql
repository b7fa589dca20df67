-- Per sprinkler zone and UTC day over readings matched to the registration in force then.
WITH r AS (
  SELECT * FROM soil_readings
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
), e AS (
  SELECT r.device_id, r.ts, p.mapped_sprinkler_id,
         CASE WHEN isnan(r.soil_moisture) THEN NULL ELSE r.soil_moisture END AS m,
         CASE WHEN isnan(r.soil_temperature) THEN NULL ELSE r.soil_temperature END AS t
  FROM r JOIN sensor_provisions p ON p.device_id = r.device_id AND p.ts <= r.ts
  QUALIFY row_number() OVER (PARTITION BY r.device_id, r.ts ORDER BY p.ts DESC, p.seq DESC) = 1
)
SELECT mapped_sprinkler_id AS device_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS readings,
       count(DISTINCT device_id) AS sensors, avg(m) AS moisture_mean, min(m) AS moisture_min,
       max(m) AS moisture_max, avg(t) AS soil_temp_mean
FROM e WHERE mapped_sprinkler_id IS NOT NULL GROUP BY ALL
