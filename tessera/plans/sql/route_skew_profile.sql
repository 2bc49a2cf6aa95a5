WITH g AS (SELECT inferred_route_id AS route_id, count(*) AS rows FROM position_reports GROUP BY 1)
SELECT route_id, rows, rows / sum(rows) OVER () AS share, rank() OVER (ORDER BY rows DESC) AS rank FROM g
