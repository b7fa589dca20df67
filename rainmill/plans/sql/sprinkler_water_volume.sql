-- Litres and unmetered ON seconds of the report window, each interval cut at rate changes.
WITH s AS (
  SELECT *, coalesce(sprinkler_state <> 'OFF', true) AS is_on FROM (
    SELECT * FROM sprinkler_states
    WHERE ts BETWEEN TIMESTAMPTZ '2026-10-01 00:00:00+00' AND TIMESTAMPTZ '2026-10-31 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1)
), c AS (
  SELECT * FROM s QUALIFY is_on <> coalesce(lag(is_on) OVER (PARTITION BY device_id ORDER BY ts), false)
), i AS (
  SELECT device_id, lat, lon, is_on, ts AS b,
         coalesce(lead(ts) OVER (PARTITION BY device_id ORDER BY ts), TIMESTAMPTZ '2026-10-31 00:00:00+00') AS e
  FROM c
), f AS (
  SELECT device_id, valid_from, lead(valid_from) OVER (PARTITION BY device_id ORDER BY valid_from) AS valid_to,
         CASE WHEN NOT isnan(litres_per_second) THEN litres_per_second END AS rate
  FROM (SELECT * FROM sprinkler_flow_rates
        QUALIFY row_number() OVER (PARTITION BY device_id, valid_from ORDER BY seq DESC) = 1)
), pieces AS (
  SELECT i.device_id, i.lat, i.lon, i.b, i.e, f.rate, CASE WHEN f.rate IS NOT NULL
           THEN epoch_us(least(i.e, f.valid_to)) - epoch_us(greatest(i.b, f.valid_from)) END AS us
  FROM i LEFT JOIN f ON f.device_id = i.device_id AND f.rate IS NOT NULL
    AND f.valid_from < i.e AND coalesce(f.valid_to > i.b, true)
  WHERE i.is_on
), per_interval AS (
  SELECT device_id, lat, lon, b, e, sum(rate * us / 1e6) AS litres,
         epoch_us(e) - epoch_us(b) - coalesce(sum(us), 0) AS unmetered
  FROM pieces GROUP BY device_id, lat, lon, b, e
)
SELECT device_id, lat, lon, sum(litres) AS litres, sum(unmetered) / 1e6 AS unmetered_seconds
FROM per_interval GROUP BY device_id, lat, lon
