SELECT vehicle_id, count(*) AS n,
       list({'time_received': time_received, 'latitude': latitude, 'longitude': longitude}
            ORDER BY time_received ASC NULLS FIRST, source_file, line_no) AS track
FROM position_reports GROUP BY 1
