-- Every envelope record decoded from base64 JSON; ok false when it does not decode.
WITH rec AS (
  SELECT batch_id, unnest(records) AS r, CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS pos
  FROM stream_batches
), t AS (
  SELECT batch_id, pos, r.kinesis.sequenceNumber AS sequence_number, try(decode(from_base64(r.kinesis.data))) AS t FROM rec
), o AS (
  SELECT *, coalesce(t IS NOT NULL AND json_valid(t) AND regexp_matches(t, '^\s*\{'), false) AS ok FROM t
)
SELECT batch_id, pos, sequence_number,
       CASE WHEN ok AND json_type(t, '$.device_id') = 'VARCHAR' THEN json_extract_string(t, '$.device_id') END AS device_id,
       CASE WHEN ok AND json_type(t, '$.timestamp') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(t, '$.timestamp'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN timezone('UTC', try_strptime(json_extract_string(t, '$.timestamp'), '%Y-%m-%d %H:%M:%S')) END AS ts,
       CASE WHEN ok AND json_type(t, '$.soil_moisture') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
            THEN CAST(json_extract(t, '$.soil_moisture') AS DOUBLE) END AS soil_moisture,
       CASE WHEN ok AND json_type(t, '$.soil_temperature') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
            THEN CAST(json_extract(t, '$.soil_temperature') AS DOUBLE) END AS soil_temperature,
       ok
FROM o
