WITH c AS (
  SELECT DISTINCT source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id FROM position_reports
  WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0) AND time_received IS NOT NULL AND inferred_route_id IS NOT NULL)
SELECT inferred_route_id AS route_id, CAST(time_received AS DATE) AS report_date, count(*) AS reports,
       count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT inferred_trip_id) AS trips
FROM c GROUP BY 1, 2
