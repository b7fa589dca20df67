-- Sensors whose current map sprinkler differs from their latest registration.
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
, m AS (
  SELECT r.sensor_id, r.sprinkler_id, r.saved_at, r.version_id FROM rows r
  JOIN cur c ON c.sprinkler_id = r.sprinkler_id AND c.version_id = r.version_id WHERE r.sensor_id IS NOT NULL
), ms AS (
  SELECT sensor_id, sprinkler_id AS map_sprinkler FROM m
  QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY saved_at DESC, version_id DESC, sprinkler_id) = 1
), rg AS (
  SELECT device_id AS sensor_id, mapped_sprinkler_id AS registry_sprinkler FROM sensor_provisions
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC) = 1
), rs AS (SELECT * FROM rg WHERE registry_sprinkler IS NOT NULL)
SELECT coalesce(ms.sensor_id, rs.sensor_id) AS sensor_id, map_sprinkler, registry_sprinkler,
       CASE WHEN registry_sprinkler IS NULL THEN 'only_map' WHEN map_sprinkler IS NULL THEN 'only_registry' ELSE 'different' END AS status
FROM ms FULL OUTER JOIN rs ON ms.sensor_id = rs.sensor_id WHERE map_sprinkler IS DISTINCT FROM registry_sprinkler
