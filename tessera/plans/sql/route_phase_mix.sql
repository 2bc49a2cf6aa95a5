WITH c AS (SELECT DISTINCT source_file, time_received, vehicle_id, latitude, longitude, distance_along_trip, inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id FROM position_reports),
g AS (SELECT inferred_route_id AS route_id, inferred_phase AS phase, count(*) AS reports FROM c GROUP BY 1, 2)
SELECT route_id, phase, reports, reports / sum(reports) OVER (PARTITION BY route_id) AS share FROM g
