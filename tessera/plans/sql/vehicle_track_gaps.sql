WITH t AS (SELECT DISTINCT vehicle_id, time_received FROM position_reports WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0) AND time_received IS NOT NULL),
p AS (SELECT vehicle_id, lag(time_received) OVER (PARTITION BY vehicle_id ORDER BY time_received) AS gap_start, time_received AS gap_end FROM t)
SELECT vehicle_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) > 600000000
