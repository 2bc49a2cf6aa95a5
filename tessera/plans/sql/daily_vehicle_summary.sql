WITH c AS (
  SELECT DISTINCT source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id FROM position_reports
  WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0) AND time_received IS NOT NULL)
SELECT vehicle_id, CAST(time_received AS DATE) AS report_date, count(*) AS reports,
       min(time_received) AS first_time, max(time_received) AS last_time,
       count(DISTINCT inferred_route_id) AS routes
FROM c GROUP BY vehicle_id, CAST(time_received AS DATE)
