-- Per cycle and location its registered readings used: age and outcome of the weather in force.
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
)
, places AS (
  SELECT batch_id, invoked_at, lat, lon, count(*) AS readings FROM reg
  WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
), w AS (
  SELECT p.batch_id, p.lat, p.lon, w.fetched_at, w.body
  FROM places p JOIN weather_responses w ON w.lat = p.lat AND w.lon = p.lon AND w.fetched_at <= p.invoked_at
  QUALIFY row_number() OVER (PARTITION BY p.batch_id, p.lat, p.lon ORDER BY w.fetched_at DESC, w.body DESC) = 1
)
SELECT p.batch_id, p.invoked_at, p.lat, p.lon, p.readings, w.fetched_at,
       (epoch_us(p.invoked_at) - epoch_us(w.fetched_at)) / 3.6e9 AS age_hours,
       coalesce(json_valid(w.body) AND json_type(w.body, '$.cod') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
                AND CAST(json_extract(w.body, '$.cod') AS DOUBLE) = 200
                AND json_type(w.body, '$.main.temp') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
                AND json_type(w.body, '$.main.humidity') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT'), false) AS weather_ok
FROM places p LEFT JOIN w ON w.batch_id = p.batch_id AND w.lat = p.lat AND w.lon = p.lon
