-- One state row per (device_id, ts), highest seq wins.
SELECT device_id, ts, seq, type, lat, lon, sprinkler_state FROM sprinkler_states
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
