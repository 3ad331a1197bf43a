SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_readings)) AS duplicate_rows
FROM sensor_readings
