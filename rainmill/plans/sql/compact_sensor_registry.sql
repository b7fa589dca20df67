-- One registration per (device_id, ts), highest seq wins.
SELECT device_id, ts, seq, type, lat, lon, mapped_sprinkler_id FROM sensor_provisions
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
