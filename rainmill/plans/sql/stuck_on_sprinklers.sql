-- Sprinklers not OFF at 2026-10-31 00:00:00 UTC whose mapped sensors sent nothing since.
WITH cur AS (
  SELECT * FROM sprinkler_states WHERE ts <= TIMESTAMPTZ '2026-10-31 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC) = 1
), reg AS (
  SELECT * FROM sensor_provisions WHERE ts <= TIMESTAMPTZ '2026-10-31 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT c.device_id, c.ts AS state_ts, c.sprinkler_state,
       (SELECT count(*) FROM reg r WHERE r.mapped_sprinkler_id = c.device_id) AS mapped_sensors,
       (epoch_us(TIMESTAMPTZ '2026-10-31 00:00:00+00') - epoch_us(c.ts)) / 3.6e9 AS quiet_hours
FROM cur c
WHERE c.sprinkler_state IS DISTINCT FROM 'OFF'
  AND NOT EXISTS (SELECT 1 FROM reg r JOIN soil_readings s ON s.device_id = r.device_id
                  WHERE r.mapped_sprinkler_id = c.device_id AND s.ts > c.ts
                    AND s.ts <= TIMESTAMPTZ '2026-10-31 00:00:00+00')
