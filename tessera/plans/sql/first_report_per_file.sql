SELECT DISTINCT source_file, line_no, time_received, vehicle_id, latitude, longitude
FROM position_reports
QUALIFY line_no = min(line_no) OVER (PARTITION BY source_file)
