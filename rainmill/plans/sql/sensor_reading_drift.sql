-- Sensor-days whose means depart by more than 15 from the zone's other sensors that day.
WITH r AS (
  SELECT * FROM soil_readings
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
)
, e AS (
SELECT r.device_id, r.ts, r.seq, r.soil_moisture, r.soil_temperature, p.mapped_sprinkler_id, p.lat, p.lon
FROM r JOIN sensor_provisions p ON p.device_id = r.device_id AND p.ts <= r.ts
QUALIFY row_number() OVER (PARTITION BY r.device_id, r.ts ORDER BY p.ts DESC, p.seq DESC) = 1
), s AS (
  SELECT mapped_sprinkler_id AS zone, device_id, CAST(timezone('UTC', ts) AS DATE) AS day,
         sum(CASE WHEN isnan(soil_moisture) THEN NULL ELSE soil_moisture END) AS m_sum,
         count(CASE WHEN isnan(soil_moisture) THEN NULL ELSE soil_moisture END) AS m_cnt,
         sum(CASE WHEN isnan(soil_temperature) THEN NULL ELSE soil_temperature END) AS t_sum,
         count(CASE WHEN isnan(soil_temperature) THEN NULL ELSE soil_temperature END) AS t_cnt
  FROM e WHERE mapped_sprinkler_id IS NOT NULL GROUP BY ALL
), z AS (
  SELECT zone, day, sum(m_sum) AS zm_sum, sum(m_cnt) AS zm_cnt, sum(t_sum) AS zt_sum, sum(t_cnt) AS zt_cnt
  FROM s GROUP BY ALL
), o AS (
  SELECT s.device_id, s.day, s.zone AS sprinkler_id,
         m_sum / nullif(m_cnt, 0) AS moisture_mean,
         (zm_sum - coalesce(m_sum, 0)) / nullif(zm_cnt - m_cnt, 0) AS zone_moisture_mean,
         t_sum / nullif(t_cnt, 0) AS soil_temp_mean,
         (zt_sum - coalesce(t_sum, 0)) / nullif(zt_cnt - t_cnt, 0) AS zone_soil_temp_mean
  FROM s JOIN z ON z.zone = s.zone AND z.day = s.day
)
SELECT *, abs(moisture_mean - zone_moisture_mean) AS moisture_gap, abs(soil_temp_mean - zone_soil_temp_mean) AS soil_temp_gap
FROM o WHERE abs(moisture_mean - zone_moisture_mean) > 15 OR abs(soil_temp_mean - zone_soil_temp_mean) > 15
