SELECT CAST(row_number() OVER (ORDER BY distance_along_trip DESC, source_file, line_no) AS INTEGER) AS pos,
       source_file, line_no, vehicle_id, distance_along_trip
FROM position_reports WHERE distance_along_trip IS NOT NULL
ORDER BY distance_along_trip DESC, source_file, line_no LIMIT 100
