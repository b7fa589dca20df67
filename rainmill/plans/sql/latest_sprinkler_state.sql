-- Each sprinkler's newest state row over the whole log.
SELECT device_id, seq, type, ts, lat, lon, sprinkler_state FROM sprinkler_states
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC) = 1
