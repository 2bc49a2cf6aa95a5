SELECT vehicle_id, coalesce(sum(distance_along_trip), 0) AS total, count(distance_along_trip) AS n
FROM position_reports GROUP BY 1
