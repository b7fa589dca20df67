-- State rows that hold latitude twice get the longitude their sprinkler had at that
-- latitude: the last one up to then, else the first one after.
WITH s AS (
  SELECT *, row_number() OVER () AS id,
         coalesce(lat = lon AND NOT isnan(lat), false) AS damaged,
         coalesce(lat <> lon AND NOT isnan(lat) AND NOT isnan(lon), false) AS usable
  FROM sprinkler_states
), found AS (
  SELECT d.id, u.lon AS true_lon
  FROM s d JOIN s u ON d.damaged AND u.usable AND u.device_id = d.device_id AND u.lat = d.lat
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY u.ts <= d.ts DESC,
    CASE WHEN u.ts <= d.ts THEN u.ts END DESC, CASE WHEN u.ts <= d.ts THEN u.seq END DESC, u.ts, u.seq) = 1
)
SELECT seq, device_id, type, ts, lat, coalesce(true_lon, lon) AS lon, sprinkler_state,
       CASE WHEN NOT damaged THEN 'sound' WHEN true_lon IS NULL THEN 'unrepaired' ELSE 'repaired' END AS status
FROM s LEFT JOIN found USING (id)
