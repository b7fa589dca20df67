-- One stored reading per (device_id, ts), highest seq wins.
SELECT device_id, ts, seq, type, soil_moisture, soil_temperature FROM soil_readings
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
