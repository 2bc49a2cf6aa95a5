WITH d AS (
  SELECT min(line_no) AS line_no, source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id FROM position_reports
  WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0) AND time_received IS NOT NULL GROUP BY source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id),
r AS (
  SELECT * FROM d WHERE inferred_route_id IS NOT NULL AND inferred_trip_id IS NOT NULL AND next_scheduled_stop_id IS NOT NULL
    AND next_scheduled_stop_distance IS NOT NULL AND NOT isnan(next_scheduled_stop_distance)),
v AS (
  SELECT vehicle_id, inferred_trip_id AS trip_id, next_scheduled_stop_id AS stop_id, inferred_route_id AS route_id, time_received AS arrival
  FROM r
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, inferred_trip_id, next_scheduled_stop_id, CAST(time_received AS DATE)
                             ORDER BY next_scheduled_stop_distance, time_received, source_file, line_no) = 1),
h AS (
  SELECT route_id, stop_id, arrival,
         lag(arrival) OVER (PARTITION BY route_id, stop_id ORDER BY arrival, vehicle_id, trip_id) AS prev_arrival
  FROM v)
SELECT route_id, stop_id, strftime(arrival, '%Y-%m-%d %H:00:00') AS hour, count(*) AS arrivals,
       round(avg((epoch_us(arrival) - epoch_us(prev_arrival)) / 60000000.0), 6) AS mean_headway_minutes,
       max((epoch_us(arrival) - epoch_us(prev_arrival)) / 60000000.0) AS max_headway_minutes
FROM h GROUP BY 1, 2, 3
