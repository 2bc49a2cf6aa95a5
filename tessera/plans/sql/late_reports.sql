WITH r AS (
  SELECT source_file, line_no, vehicle_id, time_received,
         CAST(regexp_extract(source_file, 'bus_positions_(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date
  FROM position_reports)
SELECT source_file, line_no, vehicle_id, time_received, file_date,
       (epoch_us(CAST(file_date AS TIMESTAMP)) - epoch_us(time_received)) / 3600000000.0 AS lag_hours
FROM r WHERE time_received IS NOT NULL AND time_received < CAST(file_date AS TIMESTAMP)
