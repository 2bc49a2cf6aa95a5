WITH d AS (
  SELECT min(line_no) AS line_no, source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id FROM position_reports
  WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0) AND time_received IS NOT NULL AND inferred_route_id IS NOT NULL GROUP BY source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id),
p AS (
  SELECT vehicle_id, time_received, source_file, line_no,
         lag(inferred_route_id) OVER (PARTITION BY vehicle_id ORDER BY time_received, source_file, line_no) AS from_route,
         inferred_route_id AS to_route
  FROM d)
SELECT * FROM p WHERE from_route IS NOT NULL AND from_route <> to_route
