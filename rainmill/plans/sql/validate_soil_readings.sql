-- Every reading checked against value domains and id format, reasons in check order.
WITH c AS (
  SELECT seq, device_id,
    list_filter([
      CASE WHEN soil_moisture IS NULL OR isnan(soil_moisture) THEN 'moisture_missing' END,
      CASE WHEN NOT (soil_moisture IS NULL OR isnan(soil_moisture)) AND NOT (soil_moisture BETWEEN 0 AND 100) THEN 'moisture_range' END,
      CASE WHEN soil_temperature IS NULL OR isnan(soil_temperature) THEN 'temperature_missing' END,
      CASE WHEN NOT (soil_temperature IS NULL OR isnan(soil_temperature)) AND NOT (soil_temperature BETWEEN -4 AND 158) THEN 'temperature_range' END,
      CASE WHEN type IS DISTINCT FROM 'SS' THEN 'bad_type' END,
      CASE WHEN NOT coalesce(regexp_full_match(device_id, 'SS_[0-9]+'), false) THEN 'bad_device_id' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM soil_readings
)
SELECT seq, device_id, len(reasons) = 0 AS valid, reasons FROM c
