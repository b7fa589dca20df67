-- Listed sensors with no registration row and sprinklers with no state row.
SELECT thing_name, thing_type_name, created_at FROM things
WHERE (thing_type_name = 'Soil_Sensor' AND thing_name NOT IN (SELECT device_id FROM sensor_provisions))
   OR (thing_type_name = 'Sprinkler' AND thing_name NOT IN (SELECT device_id FROM sprinkler_states))
