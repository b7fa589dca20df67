-- One weather log row per sensor registered at 2026-10-15 12:00:00 UTC.
WITH reg AS (
  SELECT * FROM sensor_provisions WHERE ts <= TIMESTAMPTZ '2026-10-15 12:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC) = 1
), w AS (
  SELECT * FROM weather_responses WHERE fetched_at <= TIMESTAMPTZ '2026-10-15 12:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at DESC, body DESC) = 1
), p AS (
  SELECT lat, lon,
         CASE WHEN json_valid(body) AND json_type(body, '$.cod') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(body, '$.cod') AS DOUBLE) END AS cod_d,
         CASE WHEN json_valid(body) AND json_type(body, '$.main.temp') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(body, '$.main.temp') AS DOUBLE) END AS t,
         CASE WHEN json_valid(body) AND json_type(body, '$.main.humidity') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(body, '$.main.humidity') AS DOUBLE) END AS h
  FROM w
)
SELECT r.device_id, TIMESTAMPTZ '2026-10-15 12:00:00+00' AS ts, r.lat, r.lon,
       CASE WHEN p.cod_d = 200 THEN p.t ELSE 0.0 END AS temperature,
       CASE WHEN p.cod_d = 200 THEN p.h ELSE 0.0 END AS humidity,
       coalesce(p.cod_d = 200 AND p.t IS NOT NULL AND p.h IS NOT NULL, false) AS weather_ok
FROM reg r LEFT JOIN p ON p.lat = r.lat AND p.lon = r.lon
