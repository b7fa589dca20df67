-- Weather in force per location at 2026-10-15 12:00:00 UTC; failures read 0, 0.
WITH w AS (
  SELECT * FROM weather_responses WHERE fetched_at <= TIMESTAMPTZ '2026-10-15 12:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at DESC, body DESC) = 1
), p AS (
  SELECT lat, lon, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body, '$.cod') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(body, '$.cod') AS DOUBLE) END AS cod_d,
         CASE WHEN json_valid(body) AND json_type(body, '$.main.temp') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(body, '$.main.temp') AS DOUBLE) END AS t,
         CASE WHEN json_valid(body) AND json_type(body, '$.main.humidity') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN CAST(json_extract(body, '$.main.humidity') AS DOUBLE) END AS h
  FROM w
)
SELECT lat, lon, fetched_at, CAST(cod_d AS INTEGER) AS cod,
       coalesce(cod_d = 200 AND t IS NOT NULL AND h IS NOT NULL, false) AS weather_ok,
       CASE WHEN coalesce(cod_d = 200 AND t IS NOT NULL AND h IS NOT NULL, false) THEN t ELSE 0.0 END AS temperature,
       CASE WHEN coalesce(cod_d = 200 AND t IS NOT NULL AND h IS NOT NULL, false) THEN h ELSE 0.0 END AS humidity
FROM p
