WITH centres AS (
    SELECT inferred_route_id, median(latitude) AS clat, median(longitude) AS clon FROM position_reports
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
        AND inferred_route_id IS NOT NULL
    GROUP BY inferred_route_id
), given AS (
    SELECT *, CASE WHEN abs(latitude) > 180 THEN latitude / 1000000 ELSE latitude END AS slat,
        CASE WHEN abs(longitude) > 180 THEN longitude / 1000000 ELSE longitude END AS slon
    FROM position_reports JOIN centres USING (inferred_route_id)
    WHERE NOT isnan(latitude) AND NOT isnan(longitude) AND NOT (abs(latitude - clat) <= 1 AND abs(longitude - clon) <= 1)
), named AS (
    SELECT *, CASE WHEN abs(longitude - clat) <= 1 AND abs(latitude - clon) <= 1 THEN 'swapped'
        WHEN abs(slat - clat) <= 1 AND abs(slon - clon) <= 1 THEN 'scaled'
        WHEN abs(slon - clat) <= 1 AND abs(slat - clon) <= 1 THEN 'both' END AS repair
    FROM given
)
SELECT source_file, line_no, vehicle_id, latitude, longitude, repair,
    CASE repair WHEN 'swapped' THEN longitude WHEN 'scaled' THEN slat ELSE slon END AS new_latitude,
    CASE repair WHEN 'swapped' THEN latitude WHEN 'scaled' THEN slon ELSE slat END AS new_longitude
FROM named WHERE repair IS NOT NULL
