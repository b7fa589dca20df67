-- Each sensor's newest registration at or before 2026-10-31 00:00:00 UTC.
SELECT device_id, seq, type, ts, lat, lon, mapped_sprinkler_id FROM sensor_provisions
WHERE ts <= TIMESTAMPTZ '2026-10-31 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC) = 1
