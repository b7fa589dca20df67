-- Sprinklers with two or more distinct non-null locations in the state log.
WITH l AS (
  SELECT device_id, lat, lon, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS state_rows
  FROM sprinkler_states WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY device_id, lat, lon
)
SELECT * FROM l WHERE device_id IN (SELECT device_id FROM l GROUP BY device_id HAVING count(*) >= 2)
