-- Command messages of the backfilled decisions that change state.
WITH r AS (
  SELECT * FROM soil_readings
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
), win AS (
  SELECT device_id, seq,
         CASE WHEN isnan(soil_moisture) THEN NULL ELSE soil_moisture END AS m,
         CASE WHEN isnan(soil_temperature) THEN NULL ELSE soil_temperature END AS st,
         make_timestamptz(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS window_start,
         make_timestamptz(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000 + 300000000) AS window_end
  FROM r
), reg AS (
  SELECT w.*, p.mapped_sprinkler_id, p.lat, p.lon
  FROM win w JOIN sensor_provisions p ON p.device_id = w.device_id AND p.ts <= w.window_end
  QUALIFY row_number() OVER (PARTITION BY w.device_id, w.seq ORDER BY p.ts DESC, p.seq DESC) = 1
), wloc AS (
  SELECT DISTINCT lat, lon, window_end FROM reg WHERE mapped_sprinkler_id IS NOT NULL
), wx AS (
  SELECT l.lat, l.lon, l.window_end, w.body
  FROM wloc l JOIN weather_responses w ON w.lat = l.lat AND w.lon = l.lon AND w.fetched_at <= l.window_end
  QUALIFY row_number() OVER (PARTITION BY l.lat, l.lon, l.window_end ORDER BY w.fetched_at DESC, w.body DESC) = 1
), wxp AS (
  SELECT lat, lon, window_end,
         CASE WHEN json_valid(body) AND json_type(body, '$.cod') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(body, '$.cod') AS DOUBLE) END AS cod_d,
         CASE WHEN json_valid(body) AND json_type(body, '$.main.temp') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(body, '$.main.temp') AS DOUBLE) END AS t,
         CASE WHEN json_valid(body) AND json_type(body, '$.main.humidity') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(body, '$.main.humidity') AS DOUBLE) END AS h
  FROM wx
), enriched AS (
  SELECT r.mapped_sprinkler_id AS device_id, r.window_start, r.window_end, r.m, r.st,
         CASE WHEN x.cod_d = 200 THEN x.t ELSE 0.0 END AS temperature,
         CASE WHEN x.cod_d = 200 THEN x.h ELSE 0.0 END AS humidity
  FROM reg r LEFT JOIN wxp x ON x.lat = r.lat AND x.lon = r.lon AND x.window_end = r.window_end
  WHERE r.mapped_sprinkler_id IS NOT NULL
), means AS (
  SELECT device_id, window_start, window_end, avg(m) AS a, avg(st) AS b, avg(temperature) AS c, avg(humidity) AS d
  FROM enriched GROUP BY ALL
), scores AS (
  SELECT device_id, window_start, window_end,
         CASE WHEN (a IS NOT NULL)::INT + (b IS NOT NULL)::INT + (c IS NOT NULL)::INT + (d IS NOT NULL)::INT > 0
              THEN (coalesce(a, 0) + coalesce(b, 0) + coalesce(c, 0) + coalesce(d, 0))
                   / ((a IS NOT NULL)::INT + (b IS NOT NULL)::INT + (c IS NOT NULL)::INT + (d IS NOT NULL)::INT) END AS score
  FROM means
), dec AS (
  SELECT device_id, window_start, window_end, score,
         coalesce(lag(CASE WHEN score > 75 THEN 'ON' ELSE 'OFF' END) OVER (PARTITION BY device_id ORDER BY window_start), 'OFF') AS prev_state,
         CASE WHEN score > 75 THEN 'ON' ELSE 'OFF' END AS sprinkler_state
  FROM scores
)
SELECT device_id, window_end, 'iot_command/agri/sprinkler/zone_' || split_part(device_id, '_', -1) AS topic,
       json_object('device_id', device_id, 'timestamp', strftime(timezone('UTC', window_end), '%Y-%m-%d %H:%M:%S'),
                   'sprinkler_state', sprinkler_state, 'request', 'status_change_command')::VARCHAR AS payload
FROM dec WHERE prev_state <> sprinkler_state
