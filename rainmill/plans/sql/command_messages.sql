-- Command message for every changed decision.
WITH rec AS (
  SELECT batch_id, invoked_at, unnest(records) AS r,
         CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS pos
  FROM stream_batches
), txt AS (
  SELECT batch_id, invoked_at, pos, try(decode(from_base64(r.kinesis.data))) AS t FROM rec
), dec AS (
  SELECT batch_id, invoked_at, pos,
         CASE WHEN json_type(t, '$.device_id') = 'VARCHAR' THEN json_extract_string(t, '$.device_id') END AS device_id,
         CASE WHEN json_type(t, '$.soil_moisture') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(t, '$.soil_moisture') AS DOUBLE) END AS soil_moisture,
         CASE WHEN json_type(t, '$.soil_temperature') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(t, '$.soil_temperature') AS DOUBLE) END AS soil_temperature
  FROM txt WHERE t IS NOT NULL AND json_valid(t) AND regexp_matches(t, '^\s*\{')
), reg AS (
  SELECT d.*, p.mapped_sprinkler_id, p.lat, p.lon
  FROM dec d JOIN sensor_provisions p ON p.device_id = d.device_id AND p.ts <= d.invoked_at
  QUALIFY row_number() OVER (PARTITION BY d.batch_id, d.pos ORDER BY p.ts DESC, p.seq DESC) = 1
), wx AS (
  SELECT r.batch_id, r.pos, w.body
  FROM reg r JOIN weather_responses w ON w.lat = r.lat AND w.lon = r.lon AND w.fetched_at <= r.invoked_at
  QUALIFY row_number() OVER (PARTITION BY r.batch_id, r.pos ORDER BY w.fetched_at DESC, w.body DESC) = 1
), wxp AS (
  SELECT batch_id, pos,
         CASE WHEN json_valid(body) AND json_type(body, '$.cod') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(body, '$.cod') AS DOUBLE) END AS cod_d,
         CASE WHEN json_valid(body) AND json_type(body, '$.main.temp') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(body, '$.main.temp') AS DOUBLE) END AS t,
         CASE WHEN json_valid(body) AND json_type(body, '$.main.humidity') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(body, '$.main.humidity') AS DOUBLE) END AS h
  FROM wx
), enriched AS (
  SELECT r.batch_id, r.invoked_at, r.pos, r.device_id, r.mapped_sprinkler_id, r.soil_moisture, r.soil_temperature,
         CASE WHEN x.cod_d = 200 THEN x.t ELSE 0.0 END AS temperature,
         CASE WHEN x.cod_d = 200 THEN x.h ELSE 0.0 END AS humidity
  FROM reg r LEFT JOIN wxp x ON x.batch_id = r.batch_id AND x.pos = r.pos
), means AS (
  SELECT batch_id, invoked_at, mapped_sprinkler_id AS device_id, count(*) AS readings,
         avg(soil_moisture) AS moisture_mean, avg(soil_temperature) AS soil_temp_mean,
         avg(temperature) AS air_temp_mean, avg(humidity) AS humidity_mean
  FROM enriched WHERE mapped_sprinkler_id IS NOT NULL GROUP BY ALL
), scores AS (
  SELECT batch_id, invoked_at, device_id,
         CASE WHEN (moisture_mean IS NOT NULL)::INT + (soil_temp_mean IS NOT NULL)::INT
                   + (air_temp_mean IS NOT NULL)::INT + (humidity_mean IS NOT NULL)::INT > 0
              THEN (coalesce(moisture_mean, 0) + coalesce(soil_temp_mean, 0) + coalesce(air_temp_mean, 0)
                    + coalesce(humidity_mean, 0))
                   / ((moisture_mean IS NOT NULL)::INT + (soil_temp_mean IS NOT NULL)::INT
                      + (air_temp_mean IS NOT NULL)::INT + (humidity_mean IS NOT NULL)::INT) END AS score
  FROM means
), cur AS (
  SELECT s.*, st.sprinkler_state AS prev_state, st.type, st.lat, st.lon
  FROM scores s JOIN sprinkler_states st ON st.device_id = s.device_id AND st.ts <= s.invoked_at
  QUALIFY row_number() OVER (PARTITION BY s.batch_id, s.device_id ORDER BY st.ts DESC, st.seq DESC) = 1
), decisions AS (
  SELECT batch_id, device_id, invoked_at AS as_of, score, prev_state,
         CASE WHEN prev_state = 'OFF' AND coalesce(score > 75, false) THEN 'ON'
              WHEN prev_state = 'ON' AND NOT coalesce(score > 75, false) THEN 'OFF'
              ELSE prev_state END AS sprinkler_state,
         type, lat, lon
  FROM cur
)
SELECT batch_id, device_id, 'iot_command/agri/sprinkler/zone_' || split_part(device_id, '_', -1) AS topic,
       json_object('device_id', device_id, 'timestamp', strftime(timezone('UTC', as_of), '%Y-%m-%d %H:%M:%S'),
                   'sprinkler_state', sprinkler_state, 'request', 'status_change_command')::VARCHAR AS payload
FROM decisions WHERE sprinkler_state IS DISTINCT FROM prev_state
