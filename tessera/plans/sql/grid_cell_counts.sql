WITH c AS (
  SELECT DISTINCT source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id FROM position_reports
  WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0) AND time_received IS NOT NULL)
SELECT CAST(time_received AS DATE) AS report_date, CAST(floor(latitude * 100) AS INTEGER) AS cell_lat,
       CAST(floor(longitude * 100) AS INTEGER) AS cell_lon, count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles
FROM c GROUP BY 1, 2, 3
