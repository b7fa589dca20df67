-- Valid commands per sprinkler in seq order from OFF: applied or no-op.
WITH c AS (
  SELECT seq, received_at, payload, split_part(topic, '_', -1) AS zone,
         coalesce(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), false) AS is_obj
  FROM command_log
), z AS (
  SELECT c.*, t.thing_name AS zone_sprinkler,
         CASE WHEN is_obj AND json_type(payload, '$.device_id') = 'VARCHAR' THEN json_extract_string(payload, '$.device_id') END AS device_id,
         CASE WHEN is_obj AND json_type(payload, '$.sprinkler_state') = 'VARCHAR' THEN json_extract_string(payload, '$.sprinkler_state') END AS st,
         CASE WHEN is_obj AND json_type(payload, '$.response') = 'VARCHAR' THEN json_extract_string(payload, '$.response') END AS resp,
         CASE WHEN is_obj AND json_type(payload, '$.request') = 'VARCHAR' THEN json_extract_string(payload, '$.request') END AS req,
         CASE WHEN is_obj AND json_type(payload, '$.req_topic') = 'VARCHAR' THEN json_extract_string(payload, '$.req_topic') END AS rt,
         CASE WHEN is_obj AND json_type(payload, '$.req_resp_topic') = 'VARCHAR' THEN json_extract_string(payload, '$.req_resp_topic') END AS rrt
  FROM c LEFT JOIN (SELECT DISTINCT thing_name FROM things WHERE thing_type_name = 'Sprinkler') t
    ON t.thing_name = 'SP_' || c.zone
), o AS (
  SELECT *,
         CASE WHEN NOT is_obj THEN 'malformed'
              WHEN device_id IS NULL OR zone_sprinkler IS NULL OR device_id <> zone_sprinkler THEN 'misaddressed'
              WHEN resp = 'provision' THEN 'provision_ack'
              WHEN req = 'status_change_command' THEN CASE WHEN st IN ('ON', 'OFF') THEN 'command' ELSE 'invalid_state' END
              ELSE 'unrecognized' END AS outcome
  FROM z
)
SELECT seq, zone_sprinkler AS device_id, st AS requested_state,
       CASE WHEN st <> coalesce(lag(st) OVER w, 'OFF') THEN 'applied' ELSE 'no_op' END AS effect,
       coalesce(lag(st) OVER w, 'OFF') AS state_before, st AS state_after
FROM o WHERE outcome = 'command' WINDOW w AS (PARTITION BY zone_sprinkler ORDER BY seq)
