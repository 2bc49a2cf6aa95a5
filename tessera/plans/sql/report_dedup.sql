SELECT source_file, min(line_no) AS line_no, time_received, vehicle_id, latitude, longitude, distance_along_trip,
       inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id
FROM position_reports GROUP BY source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id
