WITH d AS (
  SELECT min(line_no) AS line_no, source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id FROM position_reports
  WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0) AND time_received IS NOT NULL GROUP BY source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id),
p AS (
  SELECT vehicle_id, lag(time_received) OVER w AS t1, time_received AS t2,
         lag(latitude) OVER w AS la1, latitude AS la2, lag(longitude) OVER w AS lo1, longitude AS lo2
  FROM d WINDOW w AS (PARTITION BY vehicle_id ORDER BY time_received, source_file, line_no)),
legs AS (
  SELECT vehicle_id, CAST(t2 AS DATE) AS report_date, count(*) AS legs,
         sum(2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin(radians(la2 - la1) / 2), 2)
             + cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2))))) AS metres
  FROM p WHERE t1 IS NOT NULL AND CAST(t1 AS DATE) = CAST(t2 AS DATE) GROUP BY 1, 2),
days AS (SELECT vehicle_id, CAST(time_received AS DATE) AS report_date, count(*) AS reports FROM d GROUP BY 1, 2)
SELECT days.vehicle_id, days.report_date, reports, coalesce(legs, 0) AS legs, round(coalesce(metres, 0.0), 3) AS metres
FROM days LEFT JOIN legs USING (vehicle_id, report_date)
