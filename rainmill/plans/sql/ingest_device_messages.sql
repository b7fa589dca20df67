-- Route and outcome of every distinct message.
WITH m AS (
  SELECT * FROM device_messages QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1
), c AS (
  SELECT seq, received_at, topic, client_id, payload,
         CASE WHEN topic = 'iot_data/agri/soil_sensor' OR starts_with(topic, 'iot_data/agri/soil_sensor/') THEN 'readings'
              WHEN topic = 'iot_data/agri/ss/provision' THEN 'sensor_registry'
              WHEN topic = 'iot_data/agri/sp/provision' THEN 'state_log' END AS target,
         coalesce(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), false) AS is_obj
  FROM m
), d AS (
  SELECT *,
         CASE WHEN is_obj AND json_type(payload, '$.device_id') = 'VARCHAR' THEN json_extract_string(payload, '$.device_id') END AS dev,
         CASE WHEN is_obj AND json_type(payload, '$.timestamp') = 'VARCHAR' THEN json_extract_string(payload, '$.timestamp') END AS tstext
  FROM c
), e AS (
  SELECT *, CASE WHEN regexp_full_match(tstext, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN timezone('UTC', try_strptime(tstext, '%Y-%m-%d %H:%M:%S')) END AS tsv
  FROM d
), f AS (
  SELECT *, CASE WHEN target IS NULL THEN NULL WHEN NOT is_obj THEN 'not_json'
                 WHEN dev IS NULL OR dev = '' THEN 'no_device_id' WHEN tsv IS NULL THEN 'bad_timestamp' END AS reason
  FROM e
), g AS (
  SELECT *, CASE WHEN target IS NULL THEN 'unrouted' WHEN reason IS NOT NULL THEN 'rejected' ELSE target END AS route
  FROM f
)
SELECT seq, route, CASE WHEN route NOT IN ('rejected', 'unrouted') THEN dev END AS device_id,
       CASE WHEN route NOT IN ('rejected', 'unrouted') THEN tsv END AS ts, reason FROM g
