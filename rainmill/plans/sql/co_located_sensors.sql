-- Locations shared by two or more sensors' latest registrations.
WITH reg AS (
  SELECT * FROM sensor_provisions
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT lat, lon, count(*) AS sensors, count(DISTINCT mapped_sprinkler_id) AS sprinklers,
       list_sort(list(device_id)) AS device_ids
FROM reg WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY lat, lon HAVING count(*) >= 2
