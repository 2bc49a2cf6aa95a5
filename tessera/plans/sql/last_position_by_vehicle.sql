SELECT vehicle_id, time_received, latitude, longitude, inferred_route_id, source_file, line_no
FROM position_reports WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0) AND time_received IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY time_received DESC, source_file DESC, line_no DESC) = 1
