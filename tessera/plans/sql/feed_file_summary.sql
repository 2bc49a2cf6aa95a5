WITH r AS (
  SELECT *, CAST(CAST(regexp_extract(source_file, 'bus_positions_(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS TIMESTAMP) AS day_start
  FROM position_reports),
a AS (
  SELECT source_file, count(*) AS rows, count(DISTINCT vehicle_id) AS vehicles,
         min(time_received) AS first_time, max(time_received) AS last_time,
         count(*) FILTER (WHERE time_received IS NOT NULL AND time_received < day_start) AS late,
         count(*) FILTER (WHERE NOT coalesce(latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0), false)) AS rejected
  FROM r GROUP BY 1),
b AS (SELECT source_file, count(*) AS reports FROM (SELECT DISTINCT source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id FROM position_reports) GROUP BY 1)
SELECT a.source_file, rows, reports, vehicles, first_time, last_time, late, rejected FROM a JOIN b USING (source_file)
