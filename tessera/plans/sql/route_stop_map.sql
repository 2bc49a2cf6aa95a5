WITH reports AS (
    SELECT DISTINCT * EXCLUDE (line_no) FROM position_reports
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
        AND inferred_route_id IS NOT NULL AND inferred_direction_id IS NOT NULL AND next_scheduled_stop_id IS NOT NULL
        AND isfinite(distance_along_trip) AND distance_along_trip >= 0
        AND isfinite(next_scheduled_stop_distance) AND next_scheduled_stop_distance >= 0
), stops AS (
    SELECT inferred_route_id AS route_id, inferred_direction_id AS direction_id, next_scheduled_stop_id AS stop_id,
        round(median(distance_along_trip + next_scheduled_stop_distance), 3) AS metres,
        min({'d': next_scheduled_stop_distance, 'lat': latitude, 'lon': longitude}) AS place, count(*) AS reports
    FROM reports GROUP BY ALL
)
SELECT route_id, direction_id, stop_id, row_number() OVER (PARTITION BY route_id, direction_id ORDER BY metres, stop_id) AS stop_no,
    metres, place.lat AS latitude, place.lon AS longitude, reports
FROM stops
