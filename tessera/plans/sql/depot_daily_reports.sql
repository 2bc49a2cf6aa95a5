WITH c AS (
  SELECT DISTINCT source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id FROM position_reports
  WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0) AND time_received IS NOT NULL AND inferred_route_id IS NOT NULL),
d AS (SELECT DISTINCT route_id, depot FROM routes WHERE route_id IS NOT NULL)
SELECT d.depot, CAST(c.time_received AS DATE) AS report_date, count(*) AS reports, count(DISTINCT d.route_id) AS routes
FROM c JOIN d ON c.inferred_route_id = d.route_id GROUP BY 1, 2
