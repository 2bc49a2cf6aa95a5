SELECT source_file, line_no, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id, strftime(time_received, '%Y-%m-%d %H:00:00') AS report_hour,
       strftime(time_received, '%Y-%m-%d') AS report_date
FROM position_reports WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0)
