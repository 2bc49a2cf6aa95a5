WITH c AS (
  SELECT DISTINCT source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id FROM position_reports
  WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0) AND inferred_route_id IS NOT NULL)
SELECT inferred_route_id AS route_id, min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon, count(*) AS reports
FROM c GROUP BY 1
