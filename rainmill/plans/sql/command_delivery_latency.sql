-- Per sprinkler: switches, delivered commands and their latency in seconds.
WITH k AS (
  SELECT * FROM (SELECT * FROM sprinkler_states
                 QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1)
  WHERE sprinkler_state IN ('ON', 'OFF')
), s AS (
  SELECT device_id, ts, sprinkler_state FROM k
  QUALIFY sprinkler_state <> coalesce(lag(sprinkler_state) OVER (PARTITION BY device_id ORDER BY ts), 'OFF')
), d AS (
  SELECT received_at, topic, json_extract_string(payload, '$.device_id') AS device_id,
         json_extract_string(payload, '$.sprinkler_state') AS state, json_extract_string(payload, '$.timestamp') AS at
  FROM command_deliveries
  WHERE json_valid(payload) AND regexp_matches(payload, '^\s*\{')
    AND json_extract_string(payload, '$.request') = 'status_change_command'
), m AS (
  SELECT s.device_id, s.ts, min(epoch_us(d.received_at)) - epoch_us(s.ts) AS us
  FROM s LEFT JOIN d ON d.device_id = s.device_id AND d.state = s.sprinkler_state
    AND d.topic = 'iot_command/agri/sprinkler/zone_' || split_part(s.device_id, '_', -1)
    AND d.at = strftime(timezone('UTC', s.ts), '%Y-%m-%d %H:%M:%S')
  GROUP BY s.device_id, s.ts
)
SELECT device_id, count(*) AS switches, count(us) AS delivered, avg(us) / 1e6 AS mean_latency,
       quantile_disc(us, 0.95) / 1e6 AS p95_latency, max(us) / 1e6 AS max_latency
FROM m GROUP BY device_id
