-- Resolved state rows from 2026-10-01 00:00:00 to 00:15:00 UTC, both inclusive.
SELECT device_id, ts, seq, type, lat, lon, sprinkler_state FROM sprinkler_states
WHERE ts BETWEEN TIMESTAMPTZ '2026-10-01 00:00:00+00' AND TIMESTAMPTZ '2026-10-01 00:15:00+00'
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
