-- Each sprinkler's state at 2026-10-15 12:00:00 UTC, stale beyond 15 minutes.
SELECT device_id, seq, ts, type, lat, lon, sprinkler_state,
       ts < TIMESTAMPTZ '2026-10-15 12:00:00+00' - INTERVAL 15 MINUTE AS is_stale
FROM sprinkler_states WHERE ts <= TIMESTAMPTZ '2026-10-15 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC) = 1
