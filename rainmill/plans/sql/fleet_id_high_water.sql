-- Greatest all-digit id suffix per kind, 0 when none.
SELECT coalesce(max(CASE WHEN thing_type_name = 'Soil_Sensor' AND regexp_full_match(split_part(thing_name, '_', -1), '[0-9]+')
                         THEN TRY_CAST(split_part(thing_name, '_', -1) AS BIGINT) END), 0)::BIGINT AS max_sensor,
       coalesce(max(CASE WHEN thing_type_name = 'Sprinkler' AND regexp_full_match(split_part(thing_name, '_', -1), '[0-9]+')
                         THEN TRY_CAST(split_part(thing_name, '_', -1) AS BIGINT) END), 0)::BIGINT AS max_sprinkler
FROM things
