-- ON seconds per sprinkler and UTC day beside the means of its zone's readings and their weather.
WITH usage AS (
WITH i AS (
WITH w AS (
  SELECT * FROM sprinkler_states
  WHERE ts >= TIMESTAMPTZ '2026-10-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-10-31 00:00:00+00'
), r AS (
  SELECT * FROM w
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
), s AS (
  SELECT *, coalesce(sprinkler_state <> 'OFF', true) AS is_on FROM r
), p AS (
  SELECT *, coalesce(lag(is_on) OVER (PARTITION BY device_id ORDER BY ts), false) AS prev_on FROM s
), c AS (
  SELECT * FROM p WHERE is_on <> prev_on
), n AS (
  SELECT *, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS nxt,
         lead(sprinkler_state) OVER (PARTITION BY device_id ORDER BY ts) AS nxt_state
  FROM c
)
SELECT device_id, ts AS start_time, sprinkler_state AS prev_state, lat, lon,
       coalesce(nxt, TIMESTAMPTZ '2026-10-31 00:00:00+00') AS end_time,
       coalesce(nxt_state, 'OFF') AS current_state,
       (epoch_us(coalesce(nxt, TIMESTAMPTZ '2026-10-31 00:00:00+00')) - epoch_us(ts)) / 1e6 AS sp_on_duration,
       nxt IS NULL AS is_open
FROM n WHERE is_on

), d AS (
  SELECT device_id, start_time, end_time,
         unnest(generate_series(CAST(timezone('UTC', start_time) AS DATE), CAST(timezone('UTC', end_time) AS DATE), INTERVAL 1 DAY)) AS day0
  FROM i
), pieces AS (
  SELECT device_id, CAST(day0 AS DATE) AS day,
         (epoch_us(least(end_time, timezone('UTC', CAST(day0 AS TIMESTAMP) + INTERVAL 1 DAY))) - epoch_us(greatest(start_time, timezone('UTC', CAST(day0 AS TIMESTAMP))))) / 1e6 AS secs
  FROM d
)
SELECT device_id, day, sum(secs) AS on_seconds, count(*) AS intervals FROM pieces WHERE secs > 0 GROUP BY device_id, day
), r AS (
  SELECT * FROM soil_readings
  WHERE ts >= TIMESTAMPTZ '2026-10-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-10-31 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
), reg AS (
  SELECT r.*, p.mapped_sprinkler_id, p.lat, p.lon
  FROM r JOIN sensor_provisions p ON p.device_id = r.device_id AND p.ts <= r.ts
  QUALIFY row_number() OVER (PARTITION BY r.device_id, r.ts ORDER BY p.ts DESC, p.seq DESC) = 1
), places AS (
  SELECT DISTINCT lat, lon, ts FROM reg
), wx AS (
  SELECT p.lat, p.lon, p.ts, w.body
  FROM places p JOIN weather_responses w ON w.lat = p.lat AND w.lon = p.lon AND w.fetched_at <= p.ts
  QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon, p.ts ORDER BY w.fetched_at DESC, w.body DESC) = 1
), parsed AS (
  SELECT lat, lon, ts,
         coalesce(json_valid(body) AND json_type(body, '$.cod') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
                  AND CAST(json_extract(body, '$.cod') AS DOUBLE) = 200, false) AS ok,
         CASE WHEN json_valid(body) AND json_type(body, '$.main.temp') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(body, '$.main.temp') AS DOUBLE) END AS t,
         CASE WHEN json_valid(body) AND json_type(body, '$.main.humidity') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(body, '$.main.humidity') AS DOUBLE) END AS h
  FROM wx
), c AS (
  SELECT reg.mapped_sprinkler_id AS device_id, CAST(timezone('UTC', reg.ts) AS DATE) AS day, count(*) AS readings,
         count(*) FILTER (NOT coalesce(w.ok, false)) AS weather_failed,
         avg(soil_moisture) FILTER (NOT isnan(soil_moisture)) AS moisture_mean,
         avg(soil_temperature) FILTER (NOT isnan(soil_temperature)) AS soil_temp_mean,
         avg(CASE WHEN w.ok THEN w.t ELSE 0 END) AS air_temp_mean,
         avg(CASE WHEN w.ok THEN w.h ELSE 0 END) AS humidity_mean
  FROM reg LEFT JOIN parsed w ON w.lat = reg.lat AND w.lon = reg.lon AND w.ts = reg.ts
  WHERE reg.mapped_sprinkler_id IS NOT NULL GROUP BY ALL
)
SELECT device_id, day, coalesce(on_seconds, 0) AS on_seconds, coalesce(readings, 0) AS readings,
       coalesce(weather_failed, 0) AS weather_failed, moisture_mean, soil_temp_mean, air_temp_mean, humidity_mean
FROM usage FULL JOIN c USING (device_id, day)
