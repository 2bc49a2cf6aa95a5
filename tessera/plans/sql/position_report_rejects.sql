SELECT source_file, line_no, vehicle_id, time_received, latitude, longitude,
  CASE WHEN NOT coalesce(latitude BETWEEN -90 AND 90 AND NOT isnan(latitude), false) THEN 'bad_latitude'
       WHEN NOT coalesce(longitude BETWEEN -180 AND 180 AND NOT isnan(longitude), false) THEN 'bad_longitude'
       ELSE 'zero_point' END AS reason
FROM position_reports WHERE NOT coalesce(latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0), false)
