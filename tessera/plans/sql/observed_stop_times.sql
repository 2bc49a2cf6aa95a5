-- Shifting every time by three hours turns the service day into a plain date.
WITH usable AS (
    SELECT vehicle_id, inferred_trip_id AS trip_id, next_scheduled_stop_id AS stop_id, time_received,
        next_scheduled_stop_distance AS distance, CAST(time_received - INTERVAL 3 HOUR AS DATE) AS day
    FROM position_reports
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
        AND time_received IS NOT NULL AND inferred_trip_id IS NOT NULL AND next_scheduled_stop_id IS NOT NULL
        AND next_scheduled_stop_distance IS NOT NULL AND NOT isnan(next_scheduled_stop_distance)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, trip_id, stop_id, day ORDER BY distance, time_received) AS place FROM usable
), arrivals AS (
    SELECT trip_id, stop_id, day, epoch_us(time_received) / 1e6 - epoch_us(CAST(day AS TIMESTAMP)) / 1e6 AS seconds FROM ranked WHERE place = 1
)
SELECT trip_id, stop_id, count(DISTINCT day) AS days, count(*) AS arrivals,
    min(seconds) AS first_seconds, quantile_cont(seconds, 0.5) AS median_seconds, max(seconds) AS last_seconds
FROM arrivals GROUP BY trip_id, stop_id
