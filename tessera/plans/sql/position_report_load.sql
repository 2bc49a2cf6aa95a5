WITH l AS (
  SELECT source_file, line_no, line, regexp_replace(line, '\r$', '') AS t FROM (SELECT DISTINCT source_file, line_no, line FROM report_lines)
),
f AS (
  SELECT source_file, line_no, line, string_split(t, chr(9)) AS p
  FROM l WHERE t <> '' AND t <> replace('time_received\tvehicle_id\tlatitude\tlongitude\tdistance_along_trip\tinferred_direction_id\tinferred_phase\tinferred_route_id\tinferred_trip_id\tnext_scheduled_stop_distance\tnext_scheduled_stop_id', '\t', chr(9))
),
r AS (
  SELECT source_file, line_no, line, len(p) AS nf,
         CASE WHEN p[1] IN ('null', '') THEN NULL ELSE p[1] END AS t_time,
         CASE WHEN p[2] IN ('null', '') THEN NULL ELSE p[2] END AS t_vehicle,
         CASE WHEN p[3] IN ('null', '') THEN NULL ELSE p[3] END AS t_lat,
         CASE WHEN p[4] IN ('null', '') THEN NULL ELSE p[4] END AS t_lon,
         CASE WHEN p[5] IN ('null', '') THEN NULL ELSE p[5] END AS t_dist,
         CASE WHEN p[6] IN ('null', '') THEN NULL ELSE p[6] END AS t_dir,
         CASE WHEN p[7] IN ('null', '') THEN NULL ELSE p[7] END AS t_phase,
         CASE WHEN p[8] IN ('null', '') THEN NULL ELSE p[8] END AS t_route,
         CASE WHEN p[9] IN ('null', '') THEN NULL ELSE p[9] END AS t_trip,
         CASE WHEN p[10] IN ('null', '') THEN NULL ELSE p[10] END AS t_stopdist,
         CASE WHEN p[11] IN ('null', '') THEN NULL ELSE p[11] END AS t_stop
  FROM f
),
c AS (
  SELECT *,
    CASE
      WHEN nf <> 11 THEN 'field_count'
      WHEN t_time IS NOT NULL AND NOT (regexp_full_match(t_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                       AND try_strptime(t_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'bad_time'
      WHEN NOT (coalesce(t_lat = 'NaN' OR regexp_full_match(t_lat, '[+-]?(\d+\.?\d*|\.\d+)'), true)
            AND coalesce(t_lon = 'NaN' OR regexp_full_match(t_lon, '[+-]?(\d+\.?\d*|\.\d+)'), true)
            AND coalesce(t_dist = 'NaN' OR regexp_full_match(t_dist, '[+-]?(\d+\.?\d*|\.\d+)'), true)
            AND coalesce(t_stopdist = 'NaN' OR regexp_full_match(t_stopdist, '[+-]?(\d+\.?\d*|\.\d+)'), true)
            AND (t_dir IS NULL OR (regexp_full_match(t_dir, '[+-]?\d+') AND TRY_CAST(t_dir AS INTEGER) IS NOT NULL))) THEN 'bad_number'
    END AS reason
  FROM r
),
parsed AS (
  SELECT source_file, line_no,
         CAST(strptime(t_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS time_received,
         t_vehicle AS vehicle_id, CAST(t_lat AS DOUBLE) AS latitude, CAST(t_lon AS DOUBLE) AS longitude,
         CAST(t_dist AS DOUBLE) AS distance_along_trip, CAST(t_dir AS INTEGER) AS inferred_direction_id,
         t_phase AS inferred_phase, t_route AS inferred_route_id, t_trip AS inferred_trip_id,
         CAST(t_stopdist AS DOUBLE) AS next_scheduled_stop_distance, t_stop AS next_scheduled_stop_id
  FROM c WHERE reason IS NULL
)
SELECT source_file, line_no, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id, strftime(time_received, '%Y-%m-%d %H:00:00') AS report_hour, strftime(time_received, '%Y-%m-%d') AS report_date
FROM parsed WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0)
