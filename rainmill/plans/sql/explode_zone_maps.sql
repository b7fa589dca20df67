-- Every map version flattened to one row per listed sensor.
WITH v AS (
  SELECT version_id, saved_at, ss_sp_map FROM zone_maps
  WHERE json_valid(ss_sp_map) AND json_type(ss_sp_map) = 'OBJECT'
), e AS (
  SELECT version_id, saved_at, unnest(json_keys(ss_sp_map)) AS sprinkler_id, ss_sp_map FROM v
), l AS (
  SELECT version_id, saved_at, sprinkler_id,
         CAST(json_extract(ss_sp_map, '$."' || sprinkler_id || '"') AS VARCHAR[]) AS sensors
  FROM e
), x AS (
  SELECT version_id, saved_at, sprinkler_id, sensors,
         CASE WHEN len(sensors) = 0 THEN [NULL] ELSE sensors END AS s2
  FROM l
), rows AS (
  SELECT version_id, saved_at, sprinkler_id, unnest(s2) AS sensor_id,
         CASE WHEN len(sensors) = 0 THEN NULL ELSE CAST(generate_subscripts(s2, 1) - 1 AS INTEGER) END AS pos
  FROM x
), cur AS (
  SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY sprinkler_id ORDER BY saved_at DESC, version_id DESC) = 1
)
SELECT version_id, saved_at, sprinkler_id, pos, sensor_id FROM rows
