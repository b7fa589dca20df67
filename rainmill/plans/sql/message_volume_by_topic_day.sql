-- Messages, distinct client ids and payload bytes per UTC day and topic family.
WITH m AS (
  SELECT * FROM device_messages QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
       CASE WHEN topic = 'iot_data/agri/soil_sensor' OR starts_with(topic, 'iot_data/agri/soil_sensor/') THEN 'reading'
            WHEN topic = 'iot_data/agri/ss/provision' THEN 'sensor_provision'
            WHEN topic = 'iot_data/agri/sp/provision' THEN 'sprinkler_provision' ELSE 'other' END AS family,
       count(*) AS messages, count(DISTINCT client_id) AS devices, sum(octet_length(encode(payload))) AS bytes
FROM m GROUP BY ALL
