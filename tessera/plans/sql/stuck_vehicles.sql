WITH c AS (
  SELECT DISTINCT source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id FROM position_reports
  WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0) AND time_received IS NOT NULL),
d AS (
  SELECT vehicle_id, CAST(time_received AS DATE) AS report_date, count(*) AS reports,
         count(DISTINCT (floor(latitude * 10000), floor(longitude * 10000))) AS spots
  FROM c GROUP BY 1, 2)
SELECT vehicle_id, report_date, reports, spots, true AS stuck FROM d
WHERE reports >= 5 AND spots * 5 <= reports
