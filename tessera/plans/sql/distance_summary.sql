SELECT count(*) AS rows, count(distance_along_trip) AS n, max(distance_along_trip) AS max,
       min(distance_along_trip) AS min, coalesce(sum(distance_along_trip), 0) AS sum, avg(distance_along_trip) AS mean,
       var_pop(distance_along_trip) AS variance, stddev_pop(distance_along_trip) AS stdev
FROM position_reports
