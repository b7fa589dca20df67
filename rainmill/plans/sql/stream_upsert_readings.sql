-- What each delivered reading did to the store of one reading per device and time.
WITH p AS (
  SELECT *, lag(seq) OVER w AS replaced_seq, lag(type) OVER w AS t,
         lag(soil_moisture) OVER w AS m, lag(soil_temperature) OVER w AS st
  FROM soil_readings WINDOW w AS (PARTITION BY device_id, ts ORDER BY seq)
)
SELECT seq, device_id, ts,
       CASE WHEN replaced_seq IS NULL THEN 'inserted'
            WHEN type IS NOT DISTINCT FROM t AND soil_moisture IS NOT DISTINCT FROM m
                 AND soil_temperature IS NOT DISTINCT FROM st THEN 'repeated'
            ELSE 'changed' END AS effect, replaced_seq
FROM p
