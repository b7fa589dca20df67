-- Per location: distinct responses, failures, ratio, last success and last failure.
WITH d AS (SELECT DISTINCT * FROM weather_responses), p AS (
  SELECT lat, lon, fetched_at,
         coalesce(json_valid(body) AND json_type(body, '$.cod') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
                  AND CAST(json_extract(body, '$.cod') AS DOUBLE) = 200
                  AND json_type(body, '$.main.temp') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
                  AND json_type(body, '$.main.humidity') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT'), false) AS ok
  FROM d
)
SELECT lat, lon, count(*) AS responses, count(*) FILTER (WHERE NOT ok) AS failures,
       count(*) FILTER (WHERE NOT ok) / count(*) AS failure_ratio,
       max(fetched_at) FILTER (WHERE ok) AS last_ok, max(fetched_at) FILTER (WHERE NOT ok) AS last_failure
FROM p GROUP BY lat, lon
