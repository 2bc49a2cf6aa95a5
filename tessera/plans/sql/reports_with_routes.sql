SELECT p.source_file, p.line_no, p.vehicle_id, p.inferred_route_id AS route_id, r.route_name, r.depot, r.express
FROM position_reports p JOIN routes r ON p.inferred_route_id IS NOT DISTINCT FROM r.route_id
